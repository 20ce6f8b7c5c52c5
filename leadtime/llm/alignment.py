"""Find the minimum-cost edits that make a conversation's roles match the grammar ``(s?(ua)+)?``.

A *signature* encodes each turn as one character: the role's initial (``s``, ``u``, ``a``, or ``x`` for any other),
uppercase if the text is truncated, or ``UNUSABLE``. An *audit* is an edit script of K (keep), R (reassign role),
D (delete) and I (insert). A *state* is the role initial of the last repaired turn, or ``START`` before the first.

Turns are aligned to the grammar's string of each feasible length (Wagner and Fischer, 1974). Lengths and diagonals
that cannot match the best repair so far are pruned (Ukkonen, 1985). This alone takes cubic time, so turns are split
into blocks, each block is solved for every pair of states, and the block repairs are concatenated.
Insertions are attached to the following turn, so no edit script for a block is a prefix of another. Choosing the
lexicographically smallest script per block therefore gives the smallest script overall.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import Any, NamedTuple

START, END = "^", "$"
STATES = (START, "s", "u", "a")
UNUSABLE = "-"
BLOCK_TURNS = 12

_ACCEPTING_STATES = (START, "a")


class EditCosts(NamedTuple):
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` is added per retained truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def check(self) -> None:
        """Validate that every edit has a positive net cost, since free edits would allow unbounded ties."""
        if (
            min(
                self.rerole,
                self.insert,
                self.delete - self.truncated,
                self.truncated + 1,
            )
            < 1
        ):
            raise ValueError(
                f"Every edit must cost something, and deleting more than keeping a cut-off turn: {self}."
            )


class Repair(NamedTuple):
    """An edit script and its cost, ordered by cost and then lexicographically by script."""

    cost: int
    audit: str


def find_min_cost_repair(
    signature: str, costs: EditCosts, entry: str = START, goal: str = END
) -> Repair | None:
    """Return the minimum-cost repair from ``entry`` to ``goal`` (``END`` for any accepting state), or None."""
    usable = signature.replace(UNUSABLE, "")
    blocks = [
        usable[start : start + BLOCK_TURNS]
        for start in range(0, max(len(usable), 1), BLOCK_TURNS)
    ]
    path = find_min_cost_path(blocks, partial(_repair_block, costs=costs), entry, goal)
    if not path:
        return None
    # Delete unusable turns before any adjacent insertion, since D sorts before I.
    edits = iter(re.findall("I*[DKR]|I+", "".join(step.audit for *_, step in path)))
    audit = "".join(
        "D" if turn == UNUSABLE else next(edits) for turn in signature
    ) + "".join(edits)
    return Repair(
        sum(step.cost for *_, step in path)
        + costs.delete * (len(signature) - len(usable)),
        audit,
    )


def find_min_cost_path(
    parts: Sequence,
    transition_fn: Callable[[Any, str, str], tuple | None],
    entry: str = START,
    goal: str = END,
) -> list[tuple[str, str, tuple]]:
    """Return the minimum-cost path as ``(from_state, to_state, step)`` per part; empty if ``goal`` is unreachable.

    ``transition_fn(part, from_state, to_state)`` returns a step ``(cost, *tie_breakers)``, or None if infeasible.
    """
    best_by_part, cost_to_go = [], {goal: 0}
    for index in reversed(range(len(parts))):
        best = {}
        for src in STATES if index else (entry,):
            steps = ((transition_fn(parts[index], src, dst), dst) for dst in cost_to_go)
            if candidates := [
                (step[0] + cost_to_go[dst], step[1:], dst, step)
                for step, dst in steps
                if step
            ]:
                best[src] = min(candidates)
        best_by_part.append(best)
        cost_to_go = {state: candidate[0] for state, candidate in best.items()}
    path = []
    for best in reversed(best_by_part if cost_to_go else []):
        *_, dst, step = best[entry]
        path.append((entry, dst, step))
        entry = dst
    return path


def iter_repaired_turns(
    signature: str, audit: str, state: str = START
) -> Iterator[tuple[str, int | None, str]]:
    """Yield the edit, signature index (None if inserted) and role initial of each repaired turn."""
    index = 0
    for edit in audit:
        if edit != "D":
            state = (
                signature[index].lower()
                if edit == "K"
                else "a" if state == "u" else "u"
            )
            yield edit, None if edit == "I" else index, state
        index += edit != "I"


@lru_cache(maxsize=1 << 16)
def _repair_block(turns: str, entry: str, goal: str, costs: EditCosts) -> Repair | None:
    truncation_cost = costs.truncated * sum(map(str.isupper, turns))
    min_delete_cost = costs.delete - min(costs.truncated, truncation_cost)

    def lower_bound(target: str) -> int:
        length_diff = len(target) - len(turns)
        return truncation_cost + max(
            length_diff * costs.insert, -length_diff * min_delete_cost
        )

    best = None
    for target in sorted(_targets(entry, goal, 2 * len(turns) + 2), key=lower_bound):
        if best and lower_bound(target) > best.cost:
            break
        # Each diagonal beyond those spanning the length difference costs one extra deletion and one extra insertion.
        band_margin = (
            (best.cost - lower_bound(target)) // (costs.insert + min_delete_cost)
            if best
            else len(turns)
        )
        if candidate := _align(turns, target, band_margin, goal == END, costs):
            best = min(best or candidate, candidate)
    return best


@lru_cache(maxsize=1 << 10)
def _targets(entry: str, goal: str, longest: int) -> tuple[str, ...]:
    """Return the valid role sequences from ``entry`` to ``goal`` with at most ``longest`` alternating turns."""
    alternating = ("au" if entry == "u" else "ua") * longest
    prefixes = ("", "s") if entry == START else ("",)
    strings = (
        prefix + alternating[:length]
        for prefix in prefixes
        for length in range(longest + 1)
    )
    return tuple(
        target
        for target in strings
        if (target[-1:] or entry) in (_ACCEPTING_STATES if goal == END else (goal,))
    )


def _align(
    turns: str, target: str, band_margin: int, closing: bool, costs: EditCosts
) -> Repair | None:
    """Compute a banded alignment, filling the matrix backward so a forward traceback picks the smallest edit script."""
    num_rows, num_cols = len(turns), len(target)
    min_diag = min(num_cols - num_rows, 0) - band_margin
    max_diag = max(num_cols - num_rows, 0) + band_margin
    insert_costs = [
        *(math.inf if role == "s" else costs.insert for role in target),
        math.inf,
    ]
    dp = [[math.inf] * (num_cols + 2) for _ in range(num_rows + 1)]
    dp[num_rows][num_cols] = 0
    for j in reversed(range(max(num_rows + min_diag, 0), num_cols) if closing else ()):
        dp[num_rows][j] = insert_costs[j] + dp[num_rows][j + 1]
    for i in reversed(range(num_rows)):
        row, next_row = dp[i], dp[i + 1]
        penalty = costs.truncated * turns[i].isupper()
        role_costs = (
            {"": math.inf, "s": math.inf}
            | dict.fromkeys("ua", penalty + costs.rerole)
            | {turns[i].lower(): penalty}
        )
        for j in range(min(i + max_diag, num_cols), max(i + min_diag, 0) - 1, -1):
            match_cost = role_costs[target[j : j + 1]] + next_row[j + 1]
            row[j] = min(
                costs.delete + next_row[j], insert_costs[j] + row[j + 1], match_cost
            )
    if dp[0][0] == math.inf:
        return None

    audit, i, j = "", 0, 0
    while i < num_rows or j < num_cols:
        if i < num_rows and dp[i][j] == costs.delete + dp[i + 1][j]:
            edit = "D"
        elif dp[i][j] == insert_costs[j] + dp[i][j + 1]:
            edit = "I"
        else:
            edit = "K" if turns[i].lower() == target[j] else "R"
        audit = audit + edit
        i = i + (edit != "I")
        j = j + (edit != "D")
    return Repair(dp[0][0], audit)

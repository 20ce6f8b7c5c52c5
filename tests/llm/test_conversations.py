"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from leadtime.llm import alignment
from leadtime.llm.alignment import EditCosts, find_min_cost_repair
from leadtime.llm.conversations import repair_conversations
from leadtime.sources.tables import create_small_dataframe
from tests.llm.corpora import generate_text

NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def enumerate_repairs(signature, roles="", consecutive_inserts=0):
    """Yield ``(cost, edit script)`` for every valid repair with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not signature and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, ""
    edits = [(2, "I", role) for role in "ua" if consecutive_inserts < 2] + [
        (3, "D", "")
    ] * bool(signature)
    if signature[:1].isalpha():
        is_truncated = signature[0].isupper()
        edits += [
            (is_truncated, "K", signature[0].lower()),
            (2 + is_truncated, "R", "u"),
            (2 + is_truncated, "R", "a"),
        ]
    for cost, edit, role in edits:
        suffix_repairs = enumerate_repairs(
            signature[edit != "I" :],
            roles + role,
            (consecutive_inserts + 1) * (edit == "I"),
        )
        yield from (
            (cost + suffix_cost, edit + suffix_script)
            for suffix_cost, suffix_script in suffix_repairs
        )


def reference_min_cost_repair(signature, costs=EditCosts()):
    """Find the minimum-cost repair by backward dynamic programming over the role grammar's automaton.

    Tracks full edit scripts and does not use sequence alignment.
    """
    best = {
        "": (0, ""),
        "s": (2 * costs.insert, "II"),
        "u": (costs.insert, "I"),
        "a": (0, ""),
    }
    for turn in reversed(signature):
        without_insert = {}
        for state, role in NEXT_ROLE.items():
            edits, truncation_cost = [
                (costs.delete, "D", state)
            ], costs.truncated * turn.isupper()
            if turn != "-":
                edits.append((costs.rerole + truncation_cost, "R", role[0]))
            if turn.lower() == role[0] or (state, turn.lower()) == ("", "s"):
                edits.append((truncation_cost, "K", turn.lower()))
            without_insert[state] = min(
                (cost + best[next_state][0], edit + best[next_state][1])
                for cost, edit, next_state in edits
            )
        with_insert = {
            state: (
                costs.insert + without_insert[role[0]][0],
                "I" + without_insert[role[0]][1],
            )
            for state, role in NEXT_ROLE.items()
        }
        best = {
            state: min(without_insert[state], with_insert[state]) for state in NEXT_ROLE
        }
    return best[""]


def reference_repairs(rows):
    """Return the expected report rows and repaired turns for all conversations."""
    turns_by_conv = defaultdict(list)
    report_rows = []
    turn_rows = []
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    for conv_id in sorted(turns_by_conv.keys() - {None}):
        turns = sorted(
            turns_by_conv[conv_id],
            key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]),
        )
        seen, defects, signature = set(), [], ""
        for _, role, text in turns:
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            defects.append(
                "b"
                if not last_char
                else "d" if (role, text) in seen else "t" * (last_char not in ".!?")
            )
            seen.add((role, text))
            role_code = role[0] if role.startswith(("s", "u", "a")) else "x"
            signature += {"": role_code, "t": role_code.upper()}.get(defects[-1], "-")
        cost, edit_script = reference_min_cost_repair(signature)
        input_turns, repaired = iter(turns), []
        for edit in edit_script:
            turn, role, text = (None, None, "") if edit == "I" else next(input_turns)
            if edit != "D":
                role = (
                    role
                    if edit == "K"
                    else NEXT_ROLE[repaired[-1][0][0] if repaired else ""]
                )
                repaired.append((role, text, edit, turn))
        turn_numbers = {turn for turn, *_ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text, *_ in repaired).encode()
        ).hexdigest()
        report_rows.append(
            (
                conv_id,
                gaps,
                *map(defects.count, "bdt"),
                invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
        turn_rows += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(repaired)
        ]
    return report_rows, turn_rows


def make_conversations_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, Role string, text string"
    )
    conflicting_columns = (
        "turns",
        "section",
        "place",
        "first",
        "count",
        "before",
        "offset",
        "audit",
        "plan",
        "meta.url",
    )
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("extra"))).repartition(
        3
    )


def test_alignment_finds_min_cost_edit_script():
    for signature in (
        "".join(turns)
        for size in range(4)
        for turns in product("suaxSUAX-", repeat=size)
    ):
        assert (
            find_min_cost_repair(signature, EditCosts())
            == min(enumerate_repairs(signature))
            == reference_min_cost_repair(signature)
        ), signature


@pytest.mark.parametrize("block_turns", [1, 3, 12, 100])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(["ua", "ua", *"suaxSUAX-"]), max_size=20).map("".join),
    st.sampled_from(
        [
            EditCosts(),
            EditCosts(1, 1, 1, 0),
            EditCosts(1, 5, 4, 4),
            EditCosts(7, 2, 3, 1),
        ]
    ),
)
def test_banded_block_alignment_preserves_min_cost_and_tie_breaking(
    block_turns, signature, costs
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "BLOCK_TURNS", block_turns)
        assert find_min_cost_repair(signature, costs) == reference_min_cost_repair(
            signature, costs
        )


def test_repairs_very_long_single_role_conversation():
    assert find_min_cost_repair("u" * 200_000, EditCosts()) == (200_000, "KR" * 100_000)


@pytest.mark.parametrize("section_turns", [1024, 4])
def test_edge_case_repairs_match_reference(spark, many_partitions, section_turns):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "admin", "tool", "User", "", None]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "Yes.",
        "Why? \n",
        "cut o",
        "\xa0",
        "é\U0001f600!",
        "a\nuser:b.",
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2 * turn, None]),
            rng.choice(roles),
            text,
        )
        for conv_id in range(-5, 60)
        for turn in range(rng.choice([1, 2, 4, 9, 40]))
        for text in [rng.choice([rng.choice(texts), f"Line {turn}.", f"Line {turn}"])]
    ]
    rows += [
        *rows[:20],
        (None, 0, "user", "No id."),
        (70, 0, "user", generate_text(1, 50_000)),
        *[(71, 3, "user", "Hi.")] * 30,
    ]
    rows += [(72, None, "system", "") for _ in range(9)]
    expected_report, expected_turns = reference_repairs(rows)
    repairs = repair_conversations(
        make_conversations_df(spark, rows), section_turns=section_turns
    )
    assert repairs.report().orderBy("conv_id").collect() == expected_report
    assert repairs.turns().orderBy("conv_id", "turn").collect() == expected_turns


def test_skewed_conversation_is_split_into_bounded_sections(spark, many_partitions):
    rows = [
        (0, n // 3, ("user", "assistant")[n % 5 % 2], f"Line {n % 2500}{'.' * (n % 7)}")
        for n in range(6000)
    ]
    rows += [(0, 5, "user", "The same.")] * 3000 + [(1, 0, "user", "Hello.")]
    repairs = repair_conversations(
        make_conversations_df(spark, rows), section_turns=500
    )
    assert repairs.report().orderBy("conv_id").collect() == reference_repairs(rows)[0]
    assert (
        max(
            len(row.audit.replace("I", ""))
            for row in repairs.sections.select("audit").collect()
        )
        <= 500
    )


def test_report_includes_expected_conversations_for_empty_input(spark):
    repairs = repair_conversations(make_conversations_df(spark, []))
    assert repairs.turns().collect() == repairs.report().collect() == []
    expected_ids_df = create_small_dataframe(
        spark, [(7,), (7,), (None,)], "conv_id int"
    )
    assert repairs.report(expected_ids_df).collect() == [
        (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert repair_conversations(make_conversations_df(spark, rows)).report().select(
        "gaps", "audit"
    ).collect() == [(None, "KK")]


def test_rejects_zero_cost_edits(spark):
    with pytest.raises(ValueError, match="must cost something"):
        repair_conversations(make_conversations_df(spark, []), EditCosts(insert=0))

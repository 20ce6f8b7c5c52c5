"""Suffix automaton over reference bytes, used to greedily parse input into substrings of the reference."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

LANES = 2048

_STEPS_SIDE_BY_SIDE = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """Minimal automaton whose paths from state 0 are the substrings of a text (Blumer et al., 1985)."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, one byte at a time, in linear time."""
        edges: list[dict[int, int]] = [{}]
        links, depths, last = [-1], [0], 0

        def add_state(transitions: dict[int, int], link: int, depth: int) -> int:
            edges.append(transitions)
            links.append(link)
            depths.append(depth)
            return len(edges) - 1

        for byte in text:
            state = last
            last = add_state({}, 0, depths[last] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = edges[state][byte]
            if depths[target] > depths[state] + 1:
                links[last] = links[target] = clone = add_state(
                    dict(edges[target]), links[target], depths[state] + 1
                )
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte] = clone
                    state = links[state]
        edge_list = [
            (source, *edge)
            for source, transitions in enumerate(edges)
            for edge in transitions.items()
        ]
        return cls(*np.array(edge_list, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SuffixAutomaton:
        """Deserialize an automaton written by ``to_bytes``."""
        return cls(*np.frombuffer(serialized, "<i4").reshape(3, -1))

    def to_bytes(self) -> bytes:
        """Serialize the edge sources, labels and targets as little-endian 32-bit integers."""
        return np.array([self.sources, self.labels, self.targets], "<i4").tobytes()

    @property
    def table_bytes(self) -> int:
        """Size in bytes of the transition table, which is built on the first parse and then cached."""
        return (
            4
            * (int(self.targets.max(initial=0)) + 2)
            * (len(np.unique(self.labels)) + 1)
        )

    def phrase_starts(self, data: np.ndarray, lanes: int = LANES) -> np.ndarray:
        """Return a mask of phrase starts. Each phrase is the longest match in the reference, or one unmatched byte.

        The input is split into lanes for vectorized parsing, assuming that each lane starts a new phrase. The true
        parse is then resumed across each lane boundary until it reaches a phrase start that the lane also found.
        """
        symbols, transitions = self._move_table
        num_steps = len(data) // lanes + 1
        stream = np.zeros(lanes * num_steps, symbols.dtype)
        stream[: len(data)] = symbols[data]
        is_start = np.empty((num_steps, lanes), bool)
        rows = np.zeros(lanes, np.intp)
        for step, column in enumerate(stream.reshape(lanes, num_steps).T.copy()):
            next_rows = transitions.take(rows + column)
            np.less(next_rows, 0, out=is_start[step])
            np.abs(next_rows, out=rows)
        is_start = is_start.T.ravel()
        positions = np.arange(num_steps, len(data), num_steps)
        _resume_parses(
            transitions,
            stream[: len(data)],
            is_start,
            positions,
            rows[: len(positions)],
        )
        return is_start[: len(data)]

    @cached_property
    def _move_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte-to-symbol map and transition table of next-row offsets, which are negated where a new phrase starts.

        State ``s`` maps to row ``s + 1``. Row 0, and row 1 after it is reset, always start a new phrase.
        """
        alphabet = np.unique(self.labels)
        symbols = np.zeros(256, np.uint16)
        symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        width = len(alphabet) + 1
        is_root_edge = self.sources == 0
        restarts = np.full(width, -width, np.int32)
        restarts[symbols[self.labels[is_root_edge]]] = (
            -(self.targets[is_root_edge] + 1) * width
        )
        transitions = np.tile(restarts, (self.targets.max(initial=0) + 2, 1))
        transitions[self.sources + 1, symbols[self.labels]] = (self.targets + 1) * width
        transitions[1] = restarts
        return symbols, transitions.ravel()


def _resume_parses(
    transitions: np.ndarray,
    stream: np.ndarray,
    is_start: np.ndarray,
    positions: np.ndarray,
    rows: np.ndarray,
) -> None:
    """Resume each parse from its position and row, correcting ``is_start`` in place until it hits a marked start."""
    for _ in range(_STEPS_SIDE_BY_SIDE):
        next_rows = transitions.take(rows + stream[positions])
        is_active = ~((next_rows < 0) & is_start[positions]) & (
            positions + 1 < len(stream)
        )
        is_start[positions] = next_rows < 0
        positions = positions[is_active] + 1
        rows = np.abs(next_rows[is_active])

    # On periodic text the parses may never converge. One parse then runs to the end, and any it passes are skipped.
    transitions = memoryview(transitions)
    stream = memoryview(stream)
    is_start = memoryview(is_start)
    cursor = -1
    for position, row in zip(positions.tolist(), rows.tolist()):
        if position > cursor:
            for cursor in range(position, len(stream)):
                next_row = transitions[row + stream[cursor]]
                if next_row < 0 and is_start[cursor]:
                    break
                is_start[cursor], row = next_row < 0, abs(next_row)

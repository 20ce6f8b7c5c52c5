"""Cache training examples as binned blocks, and compute the per-node histograms used to choose tree splits.

Only the stored entries of sparse vectors are cached and scanned, so the cost of a pass is independent of category
cardinality. Each task aggregates its own blocks, and Spark merges the partial histograms.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from leadtime.session import add_package_to_worker_path

# Row indices within a block must fit in 16 bits.
_ROWS_PER_BLOCK = 1 << 15
# Use the minimum task size until there are ``_SMALL_FIT_TASKS`` tasks.
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 500_000
_SMALL_FIT_TASKS = 12
# Maximum bytes of partial histograms merged by the driver or by a single task.
_MOST_BYTES_TO_ADD = 64 << 20
# Re-cache margins after this many new boosted trees, or 25% more trees if that is larger, to keep the lineage short.
_TREES_PER_CACHING = 3


class Bins(NamedTuple):
    """Ascending bin thresholds for each feature position. A value's bin is the number of thresholds below it."""

    thresholds: Sequence[np.ndarray]

    @property
    def starts(self) -> np.ndarray:
        """Each feature's first *cell* (global bin index across all features), followed by the total cell count."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.thresholds)])

    @property
    def of_zero(self) -> np.ndarray:
        """Each feature's bin for the value 0, which sparse vectors omit."""
        return np.array(
            [edges.searchsorted(0.0) for edges in self.thresholds], np.uint8
        )


class Branch(NamedTuple):
    """A split of ``node``: rows with bin <= ``last_bin`` go to ``2 * node``, others to ``2 * node + 1``. Root is 1."""

    node: int
    position: int
    last_bin: int


class BoostingStage(NamedTuple):
    """A fitted boosted tree and each node's contribution to the margin."""

    branches: tuple[Branch, ...]
    values: tuple[float, ...]


class LevelRequest(NamedTuple):
    """A request for the histograms of the given open ``nodes`` of a tree being trained.

    If ``earlier`` is None, the target is the label. Otherwise the tree is boosted: the first tree fits the signed
    label, and each later tree fits the negative gradient of the log loss after the ``earlier`` stages.
    """

    earlier: tuple[BoostingStage, ...] | None
    branches: tuple[Branch, ...]
    nodes: tuple[int, ...]


class _Block(NamedTuple):
    """Binned rows: a dense column for each feature common in this block, plus sparse entries sorted by cell.

    ``margins`` holds the summed output of the boosting stages already applied, which a request can then omit.
    """

    labels: np.ndarray
    columns: dict[int, np.ndarray]
    cells: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    of_zero: np.ndarray
    margins: np.ndarray | None = None

    def sums(self, level: LevelRequest) -> np.ndarray:
        """Return the count, sum and sum of squares of the targets by node and cell, for the requested nodes only."""
        n_nodes = len(level.nodes)
        node_to_slot = np.full(2 * max(level.nodes), n_nodes)
        node_to_slot[list(level.nodes)] = range(n_nodes)
        slots = node_to_slot.take(self._nodes(level.branches))
        rows, cells, entry_rows = self._restricted(slots < n_nodes)
        slots, target = slots[rows], self._targets(level.earlier, rows)
        powers = (None, target, target * target)

        def build_histogram(
            bin_indices: np.ndarray,
            size: int,
            entry_rows: np.ndarray | slice = slice(None),
        ) -> np.ndarray:
            keys = slots[entry_rows] * size + bin_indices
            shape = (len(powers), n_nodes, size)
            weights = (None if power is None else power[entry_rows] for power in powers)
            return np.array(
                [np.bincount(keys, weight, n_nodes * size) for weight in weights], float
            ).reshape(shape)

        histogram = build_histogram(cells, self.starts[-1], entry_rows)
        stored_totals = np.add.reduceat(histogram, self.starts[:-1], axis=2)
        histogram[:, :, self.starts[:-1] + self.of_zero] += (
            build_histogram(np.zeros(1, np.intp), 1) - stored_totals
        )
        for position, column in self.columns.items():
            start, end = self.starts[position : position + 2]
            histogram[:, :, start:end] = build_histogram(column[rows], end - start)
        return histogram

    def absorbing(self, stages: Sequence[BoostingStage]) -> _Block:
        """Return a copy of the block with the given boosting stages added to its margins."""
        return self._replace(margins=self._margins(stages, slice(None)))

    def _restricted(
        self, row_mask: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray, np.ndarray]:
        """Return the selected rows, the cells of their entries, and each entry's row index within the selection."""
        if row_mask.all():
            return slice(None), self.cells, self.owners.astype(np.intp)
        entries = np.flatnonzero(row_mask.take(self.owners))
        new_row_indices = row_mask.cumsum() - 1
        return (
            np.flatnonzero(row_mask),
            self.cells.take(entries),
            new_row_indices.take(self.owners.take(entries)),
        )

    def _targets(
        self, earlier: Sequence[BoostingStage] | None, rows: np.ndarray | slice
    ) -> np.ndarray:
        if earlier is None:
            return self.labels[rows].astype(float)
        signs = 2.0 * self.labels[rows] - 1
        if not earlier and self.margins is None:
            return signs
        return 4 * signs / (1 + np.exp(2 * signs * self._margins(earlier, rows)))

    def _margins(
        self, stages: Sequence[BoostingStage], rows: np.ndarray | slice
    ) -> np.ndarray:
        base_margins = 0 if self.margins is None else self.margins[rows]
        return sum(
            (
                np.take(stage.values, self._nodes(stage.branches)[rows])
                for stage in stages
            ),
            base_margins,
        )

    def _nodes(self, branches: Iterable[Branch]) -> np.ndarray:
        nodes = np.ones(len(self.labels), np.uint8)
        for node, position, last_bin in branches:
            goes_right = (self._column(position) > last_bin).view(np.uint8)
            nodes += (nodes == node).view(np.uint8) * (goes_right + node)
        return nodes

    def _column(self, position: int) -> np.ndarray:
        if position in self.columns:
            return self.columns[position]
        entries = slice(
            *self.cells.searchsorted(
                self.starts[position : position + 2].astype(self.cells.dtype)
            )
        )
        column = np.full(len(self.labels), self.of_zero[position])
        column[self.owners[entries]] = self.cells[entries] - self.starts[position]
        return column


@dataclass(eq=False)
class BinnedExamples:
    """Cached blocks of binned examples. Supports a maximum tree depth of 7 and up to 256 bins.

    Reapplying all earlier trees on each pass would make boosting slower with every tree. The leading stages shared by
    all levels of a pass are therefore periodically applied to a ``boosted`` copy and recorded in ``absorbed``.
    """

    blocks: RDD
    cell_count: int
    boosted: RDD | None = None
    absorbed: tuple[BoostingStage, ...] = ()

    def sums(self, levels: Sequence[LevelRequest]) -> list[np.ndarray]:
        """Compute each level's target count, sum and sum of squares by node and cell, in a single pass."""
        prefix = _common_prefix([level.earlier or () for level in levels])
        if prefix[: len(self.absorbed)] != self.absorbed:
            self.forget_margins()
        new_stages = prefix[len(self.absorbed) :]
        stale_rdd = None
        if len(new_stages) >= max(_TREES_PER_CACHING, len(self.absorbed) // 4):
            boosted = (self.boosted or self.blocks).map(
                lambda block: block.absorbing(new_stages)
            )
            stale_rdd, self.boosted, self.absorbed = (
                self.boosted,
                boosted.persist(StorageLevel.MEMORY_AND_DISK),
                prefix,
            )
        requests = [
            level._replace(
                earlier=level.earlier and level.earlier[len(self.absorbed) :]
            )
            for level in levels
        ]
        try:
            return self._summed(self.boosted or self.blocks, requests)
        finally:
            if stale_rdd:
                stale_rdd.unpersist()

    def forget_margins(self) -> None:
        """Unpersist and discard the boosted copy, if any."""
        if self.boosted:
            self.boosted.unpersist()
        self.boosted, self.absorbed = None, ()

    def _summed(
        self, blocks_rdd: RDD, levels: Sequence[LevelRequest]
    ) -> list[np.ndarray]:
        histogram_bytes = (
            3 * 8 * self.cell_count * sum(len(level.nodes) for level in levels)
        )
        depth = math.ceil(
            math.log(
                self.blocks.getNumPartitions(),
                max(2, _MOST_BYTES_TO_ADD // histogram_bytes),
            )
        )

        def sum_blocks(blocks: Iterable[_Block]) -> Iterator[list[np.ndarray]]:
            yield reduce(
                _merge_histograms,
                (map(block.sums, levels) for block in blocks),
                [0.0] * len(levels),
            )

        partials_rdd = blocks_rdd.mapPartitions(sum_blocks)
        return (
            partials_rdd.treeReduce(_merge_histograms, depth)
            if depth > 1
            else partials_rdd.reduce(_merge_histograms)
        )


@contextmanager
def binned_examples(
    examples: DataFrame, bins: Bins, size: int
) -> Iterator[BinnedExamples]:
    """Bin and cache ``(label, features)`` rows. ``size`` is the row count; the vectors may be dense or sparse."""
    add_package_to_worker_path(examples.sparkSession)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            yield pa.record_batch({"block": [pickle.dumps(_build_block(batch, bins))]})

    vectors_df = examples.select("label", unwrap_udt("features").alias("vector"))
    positions_expr = (
        "coalesce(vector.indices, sequence(0, size(vector.values) - 1)) AS positions"
    )
    blocks_df = vectors_df.selectExpr(
        "label", positions_expr, "vector.values"
    ).mapInArrow(serialize_blocks, "block binary")
    n_partitions = max(
        min(_SMALL_FIT_TASKS, math.ceil(size / _MIN_ROWS_PER_TASK)),
        math.ceil(size / _MAX_ROWS_PER_TASK),
    )
    blocks_rdd = blocks_df.repartition(n_partitions).rdd.map(
        lambda row: pickle.loads(row.block)
    )
    binned = BinnedExamples(
        blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK), int(bins.starts[-1])
    )
    try:
        yield binned
    finally:
        binned.forget_margins()
        blocks_rdd.unpersist()


def _common_prefix(
    ensembles: Sequence[tuple[BoostingStage, ...]],
) -> tuple[BoostingStage, ...]:
    return tuple(
        stages[0]
        for stages in takewhile(lambda stages: len(set(stages)) == 1, zip(*ensembles))
    )


def _merge_histograms(
    some: Iterable[np.ndarray], others: Iterable[np.ndarray]
) -> list[np.ndarray]:
    return [left + right for left, right in zip(some, others)]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for chunk in (
        batch.slice(i, _ROWS_PER_BLOCK)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BLOCK)
    ):
        if n_rows + len(chunk) > _ROWS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
        buffer.append(chunk)
        n_rows += len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_block(rows: pa.RecordBatch, bins: Bins) -> _Block:
    positions, values = (
        rows[name].flatten().to_numpy() for name in ("positions", "values")
    )
    entry_rows = np.repeat(
        np.arange(len(rows), dtype=np.uint16),
        pc.list_value_length(rows["values"]).to_numpy(),
    )
    starts, zero_bins = bins.starts, bins.of_zero
    cell_dtype = np.min_scalar_type(starts[-1])
    sort_order = np.argsort(positions.astype(cell_dtype), kind="stable")
    counts = np.bincount(positions)
    columns = {}
    cells = np.zeros(len(values), cell_dtype)
    is_sparse = np.zeros(len(values), bool)
    for position, entries in zip(
        np.flatnonzero(counts).tolist(),
        np.split(sort_order, counts[counts > 0].cumsum()),
    ):
        bin_indices = bins.thresholds[position].searchsorted(values[entries])
        if 2 * len(entries) >= len(rows):
            columns[position] = np.full(len(rows), zero_bins[position])
            columns[position][entry_rows[entries]] = bin_indices
        else:
            cells[entries], is_sparse[entries] = starts[position] + bin_indices, True
    sparse_entries = np.flatnonzero(is_sparse)[
        np.argsort(cells[is_sparse], kind="stable")
    ]
    return _Block(
        rows["label"].to_numpy() > 0,
        columns,
        cells[sparse_entries],
        entry_rows[sparse_entries],
        starts,
        zero_bins,
    )

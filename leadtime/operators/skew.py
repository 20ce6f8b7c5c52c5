"""Data skew mitigation: salt hot join keys and limit the number of aggregation groups per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from leadtime.functions.draws import DEFAULT_SEED, uniform_draw

ROWS_PER_SALT = 50_000
ROWS_PER_TASK = 250_000

# A key outside the 1,000 most frequent holds under 0.1% of the rows, so it can be joined unsalted.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 20_000
# Expected number of sampled rows for a key at the salting threshold when estimating key counts.
_PROBES_PER_SALT = 100

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the hot values of a join key, indexed by each value's hash.

    Salting only affects partitioning; every row is joined whether or not its key is listed.
    """

    keys: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def from_sizes(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        size: str,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> HotKeys:
        """Identify hot keys from a table with one row per key and its row count in the ``size`` column."""
        hot_key_counts = key_counts.filter(col(size) > rows_per_salt).select(
            xxhash64(*keys), size
        )
        top_keys = hot_key_counts.orderBy(desc(size)).limit(_MAX_HOT_KEYS).collect()
        return cls(
            keys,
            {
                key_hash: min(math.ceil(row_count / rows_per_salt), _MAX_SALTS)
                for key_hash, row_count in top_keys
            },
        )

    @classmethod
    def estimate(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_id_col: str,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> HotKeys:
        """Estimate hot keys from a sample of the rows, which avoids shuffling every key.

        Rows are sampled by a hash of ``row_id_col``, a filter that Spark can push down to the scan.
        """
        fraction = min(1.0, _PROBES_PER_SALT / rows_per_salt)
        sample = rows.filter(uniform_draw(row_id_col, DEFAULT_SEED, "probe") < fraction)
        key_counts = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_size"))
        return cls.from_sizes(key_counts, keys, "_size", rows_per_salt)

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of ``scatter`` and ``replicate``."""
        return [*self.keys, _SALT] if self.salts else list(self.keys)

    @property
    def is_listed(self) -> Column:
        """Whether a row has a hot key."""
        return xxhash64(*self.keys).isin(*self.salts)

    def scatter(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Salt each row of the large side by hashing ``spread_by``, a column that varies within a key."""
        return (
            rows.withColumn(_SALT, pmod(F.hash(spread_by), self._salt_count()))
            if self.salts
            else rows
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of the lookup side (one row per key) once for every salt of its key."""
        if not self.salts:
            return lookup
        return lookup.withColumn(
            _SALT, explode(sequence(lit(0), self._salt_count() - 1))
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with one row per key, salting hot keys; ``how`` is "inner" or "left"."""
        return (
            self.scatter(rows, spread_by)
            .join(self.replicate(lookup), self.join_columns, how)
            .drop(_SALT)
        )

    def _salt_count(self) -> Column:
        key_hash = xxhash64(*self.keys)
        salt_counts = expr(
            f"map({', '.join(f'{value}L, {count}' for value, count in self.salts.items())})"
        )
        return when(self.is_listed, salt_counts[key_hash]).otherwise(1)


def reduce_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    even_rows: int | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Apply ``reduce_fn``, an aggregation by high-cardinality ``keys`` where most groups have only a row or two.

    Map-side aggregation saves nothing on such data, and fills a task's memory with every group in its input split.
    Rows are therefore repartitioned by key first, at about ``ROWS_PER_TASK`` per task. Only rows with hot keys are
    aggregated map-side. Sampling the keys costs an extra pass and only affects partitioning. If there are known to
    be no hot keys, pass the approximate row count as ``even_rows`` to skip sampling.

    ``reduce_fn`` may also consist of several per-key steps. These share the single shuffle, and a lower
    ``rows_per_task`` leaves enough memory to run them all in one task.
    """
    if rows.isStreaming:
        return reduce_fn(rows)
    fraction = _PROBES_PER_SALT / ROWS_PER_SALT
    key_counts = (
        rows.select(*keys)
        .sample(fraction, DEFAULT_SEED)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_size"))
    )
    total_rows, max_group_size = (
        key_counts.agg(F.sum("_size"), F.max("_size")).first()
        if even_rows is None
        else (even_rows, 0)
    )
    if (total_rows or 0) <= ROWS_PER_TASK:
        return reduce_fn(rows)
    min_partitions = math.ceil(total_rows / (rows_per_task or ROWS_PER_TASK))
    num_partitions = max(
        min_partitions, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    if max_group_size <= ROWS_PER_SALT:
        return reduce_fn(rows.repartition(num_partitions, *keys))
    is_hot_key = HotKeys.from_sizes(key_counts, keys, "_size").is_listed
    return reduce_fn(
        rows.filter(~is_hot_key).repartition(num_partitions, *keys)
    ).unionByName(reduce_fn(rows.filter(is_hot_key)))

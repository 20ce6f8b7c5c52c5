"""Profile the columns of a table.

Wide tables are unpivoted to ``(column, value)`` rows and partially aggregated within each task, so
the generated code stays small and only one row per column and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    rand,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from leadtime.functions.draws import DEFAULT_SEED
from leadtime.operators.columns import (
    number_array,
    posexplode_numbers,
    numeric_columns,
    nan_to_null_sql,
    quoted,
)
from leadtime.sources.tables import create_small_dataframe

PROFILE_STATISTICS = ("mean_value", "min_value", "max_value", "variance", "std_dev")


def profile(
    df: DataFrame, digits: int = 4, fraction: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per column: name, ``total_rows``, ``sample_rows``, ``PROFILE_STATISTICS`` and ``null_percent``.

    Null and NaN count as missing, and the statistics are null for non-numeric columns. If ``fraction``
    is below 1, statistics are computed on one Bernoulli sample, while the same pass still counts every row.
    """
    numeric_cols = set(numeric_columns(df))
    values = number_array(
        [
            (
                nan_to_null_sql(name)
                if name in numeric_cols
                else f"if({quoted(name)} IS NULL, NULL, 0D)"
            )
            for name in df.columns
        ]
    )
    sampled_values = values if fraction >= 1 else when(rand(seed) < fraction, values)
    # Each unsampled row explodes to a single row with a null column index (place).
    stats_df = (
        df.select(posexplode_outer(sampled_values).alias("place", "value"))
        .groupBy("place")
        .agg(
            F.expr("count(*) AS sample_rows"),
            F.expr("count(value) AS present"),
            F.expr("avg(value) AS mean_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("var_samp(value) AS variance"),
        )
        .withColumn("std_dev", sqrt("variance"))
    )
    columns_df = create_small_dataframe(
        df.sparkSession,
        [(index, name, name in numeric_cols) for index, name in enumerate(df.columns)],
        "place int, column_name string, is_numeric boolean",
    )
    # Only one row per column remains. The counts for place 0 (sampled) and null (unsampled) sum to the total row count.
    report_df = columns_df.join(stats_df, "place", "full").selectExpr(
        "column_name",
        "coalesce(sum(if(place > 0, 0, sample_rows)) OVER (), 0) AS total_rows",
        "coalesce(sample_rows, 0) AS sample_rows",
        *(
            f"if(is_numeric, round({name}, {digits}), NULL) AS {name}"
            for name in PROFILE_STATISTICS
        ),
        "round(100 * (sample_rows - present) / sample_rows, 2) AS null_percent",
    )
    return report_df.filter("column_name IS NOT NULL")


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 15, weight: str | None = None
) -> DataFrame:
    """Return equal-width bin counts ``(column_name, bin, min_value, max_value, row_count)``, including empty bins.

    The last bin includes the maximum, and a constant column falls in the middle bin. Null and NaN are ignored,
    and columns with no values are omitted. ``weight`` names an optional row weight column. ``df`` is scanned twice.
    """
    row_weight = col(weight) if weight else lit(1)
    values_df = df.select(posexplode_numbers(columns), row_weight.alias("weight"))
    values_df = values_df.filter("value IS NOT NULL")
    bounds = values_df.groupBy("place").agg(F.min("value"), F.max("value")).collect()
    ranges_df = create_small_dataframe(
        df.sparkSession,
        [
            (index, columns[index], min_value, max_value)
            for index, min_value, max_value in bounds
        ],
        "place int, column_name string, min_value double, max_value double",
    )
    # Multiply before dividing so that integers exactly on a bin edge are assigned to the correct bin.
    bin_index = F.expr(
        f"if(min_value = max_value, {bins // 2}, "
        f"least(int(floor({bins} * (value - min_value) / (max_value - min_value))), {bins - 1}))"
    )
    # The ranges are safe to broadcast: one row per column, regardless of table size.
    counts_df = (
        values_df.join(broadcast(ranges_df), "place")
        .groupBy("place", bin_index.alias("bin"))
        .agg(F.sum("weight").alias("row_count"))
    )
    all_bins_df = ranges_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins_df.join(counts_df, ["place", "bin"], "left").selectExpr(
        "column_name",
        "bin",
        "min_value",
        "max_value",
        "coalesce(row_count, 0) AS row_count",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair, over the ``pair_rows`` rows where neither value is missing.

    ``r`` is null if either column is constant over those rows.
    """
    sorted_cols = sorted(columns)
    pairs = list(combinations(range(len(sorted_cols)), 2))
    pair_structs = ", ".join(
        f"struct({index} AS place, {a} AS a, {b} AS b)"
        for index, (a, b) in enumerate(pairs)
    )
    stats_df = (
        df.select(
            number_array([nan_to_null_sql(name) for name in sorted_cols]).alias(
                "numbers"
            )
        )
        .selectExpr("numbers", f"inline(array({pair_structs}))")
        .selectExpr("place", "numbers[a] AS x", "numbers[b] AS y")
        .dropna()
        .groupBy("place")
        .agg(
            count("*").alias("pair_rows"),
            # Detect constant columns by min and max, since floating-point error can make their variance non-zero.
            F.expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
            F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS r"),
        )
    )
    pair_names_df = create_small_dataframe(
        df.sparkSession,
        [(index, sorted_cols[a], sorted_cols[b]) for index, (a, b) in enumerate(pairs)],
        "place int, column_a string, column_b string",
    )
    return pair_names_df.join(stats_df, "place", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "if(both_vary AND r IS NOT NULL, greatest(-1D, least(1D, r)), NULL) AS r",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct row ``versions``.

    Only the keys and a 64-bit hash of the other columns are shuffled. Hashes are only compared within a key.
    """
    non_key_cols = [col(quoted(name)) for name in df.drop(*keys).columns]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(
        lit(0), *(expr for column in non_key_cols for expr in (column.isNull(), column))
    )
    versions_df = df.groupBy(*keys, row_hash).agg(count("*").alias("_copies"))
    counts_df = versions_df.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    )
    return counts_df.filter("row_count > 1")


def split_report(df: DataFrame, split_col: str) -> DataFrame:
    """Return the ``row_count`` and ``share`` of each dataset split. Assumes a small number of splits."""
    counts_df = df.groupBy(split_col).agg(count("*").alias("row_count"))
    return counts_df.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy())
    )


def class_balance(df: DataFrame, split_col: str, label_col: str) -> DataFrame:
    """Return ``row_count`` per split and class, the class's share of its split, and the split's share of all rows."""
    counts_df = df.groupBy(split_col, label_col).agg(count("*").alias("row_count"))
    split_count = F.sum("row_count").over(Window.partitionBy(split_col))
    total_count = F.sum("row_count").over(Window.partitionBy())
    return counts_df.withColumns(
        {
            "label_share": col("row_count") / split_count,
            "split_share": split_count / total_count,
        }
    )

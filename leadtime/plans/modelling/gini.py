"""Jobs that evaluate decision tree splits of late and on-time flights by Gini impurity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.flights import LABEL, read_distinct_flights
from leadtime.functions.missing import is_binary
from leadtime.operators.gini import SplitSearch

CATEGORICAL_COLUMNS = ("origin", "dest", "op_unique_carrier")
NUMERIC_COLUMNS = ("crs_dep_time", "crs_elapsed_time", "day_of_month", "distance")

_CLASS_COUNT_COLUMNS = ("left_on_time", "left_late", "right_on_time", "right_late")


def gini_categorical_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every split of the sorted airports and carriers by Gini impurity."""
    search = SplitSearch(LABEL, categorical=CATEGORICAL_COLUMNS)
    candidates = _rename_class_columns(
        search.candidates(_read_labelled_flights(spark, data_dir, search))
    )
    return candidates.select(
        "feature",
        "last_left",
        *_CLASS_COUNT_COLUMNS,
        "left_gini",
        "right_gini",
        "impurity",
    )


def gini_numeric_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every threshold of the numeric schedule columns by Gini impurity."""
    search = SplitSearch(LABEL, numeric=NUMERIC_COLUMNS)
    candidates = _rename_class_columns(
        search.candidates(_read_labelled_flights(spark, data_dir, search))
    )
    return candidates.select(
        "feature", "split_no", "threshold", *_CLASS_COUNT_COLUMNS, "impurity"
    )


def gini_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split with the lowest Gini impurity and return statistics for its two leaves."""
    search = SplitSearch(LABEL, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    leaves = _rename_class_columns(
        search.best_leaves(_read_labelled_flights(spark, data_dir, search))
    )
    return leaves.select(
        "side",
        "feature",
        "last_left",
        "threshold",
        "impurity",
        "on_time",
        "late",
        "prediction",
        "probability",
    )


def gini_tree_growth(
    spark: SparkSession, data_dir: str, max_depth: int = 4
) -> DataFrame:
    """Grow a classification tree using an exact greedy split search at each node."""
    search = SplitSearch(LABEL, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    return _rename_class_columns(
        search.grow_tree(_read_labelled_flights(spark, data_dir, search), max_depth)
    )


def _read_labelled_flights(
    spark: SparkSession, data_dir: str, search: SplitSearch
) -> DataFrame:
    columns = [LABEL, *search.categorical, *search.numeric]
    return read_distinct_flights(spark, data_dir, columns).filter(is_binary(LABEL))


def _rename_class_columns(splits: DataFrame) -> DataFrame:
    return splits.toDF(
        *(
            name.replace("negatives", "on_time").replace("positives", "late")
            for name in splits.columns
        )
    )

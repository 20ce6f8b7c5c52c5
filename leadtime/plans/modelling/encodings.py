"""Feature encoding jobs. Each transform is fitted on the training years and applied to all flights."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadtime.aviation.features import SCHEDULE_CATEGORIES, is_training_year
from leadtime.aviation.flights import (
    KEY,
    KEY_COLUMNS,
    LABEL,
    SCHEDULED_DEPARTURE,
    read_distinct_flights,
)
from leadtime.aviation.training import TrainingData
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.ml.categories import (
    index_categories,
    assign_indicator_positions,
    one_hot_encode,
)
from leadtime.ml.components import (
    COMPONENTS,
    DEFAULT_COMPONENTS,
    explained_variance,
    fit_projection,
    project,
)
from leadtime.ml.encoder import FEATURES, explode_vector_entries
from leadtime.ml.scaling import fill_missing, fit_scaling, scale
from leadtime.ml.validation import FOLD
from leadtime.operators.sampling import assign_blocked_folds
from leadtime.sources.stored import RevisionStore, store
from leadtime.sources.tables import read_table
from leadtime.sources.workspace import resolve_output_dir, scratch_table

SCALED_COLUMNS = ("crs_elapsed_time", "air_time", "taxi_out", "taxi_in", "distance")


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing durations and distances with training means, and scale the columns to unit variance."""
    distinct_flights = read_distinct_flights(spark, data_dir, ["year", *SCALED_COLUMNS])
    flights = scratch_table(distinct_flights.drop(*KEY_COLUMNS), "flights")
    means, std_devs = fit_scaling(flights.filter(is_training_year()), SCALED_COLUMNS)
    scaled_df = scale(fill_missing(flights, means), std_devs)
    return scaled_df.select(KEY, *(f"{name}_scaled" for name in SCALED_COLUMNS))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of each categorical feature by training frequency, and report levels unseen in training."""
    flights = read_distinct_flights(spark, data_dir, ["year", *SCHEDULE_CATEGORIES])
    return index_categories(flights, SCHEDULE_CATEGORIES, is_training_year())


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the one-hot matrix, dropping each feature's lowest level as the reference."""
    raw_flights = read_table(spark, data_dir, "flights", ["year", *SCHEDULE_CATEGORIES])
    positions = assign_indicator_positions(
        raw_flights.filter(is_training_year()), SCHEDULE_CATEGORIES
    )
    return one_hot_encode(
        read_distinct_flights(spark, data_dir, SCHEDULE_CATEGORIES),
        KEY,
        SCHEDULE_CATEGORIES,
        positions,
    )


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Fit and save the feature encoder, and return the non-zero entries of each flight's feature vector."""
    data = TrainingData.from_raw(spark, data_dir, stage_dir=stage_dir)
    RevisionStore(spark, f"{resolve_output_dir(spark, output_dir)}/encoder").add(
        lambda path: data.encoder.save(spark, path)
    )
    return explode_vector_entries(data.encode(data.rows), KEY)


def pca_explained_variance(
    spark: SparkSession,
    data_dir: str,
    components: int = 20,
    stage_dir: str | None = None,
) -> DataFrame:
    """Report the training variance explained by the top principal components, to help choose how many to keep."""
    data = TrainingData.from_raw(spark, data_dir, stage_dir=stage_dir)
    return explained_variance(data.train, data.encoder, components)


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    components: int = DEFAULT_COMPONENTS,
    stage_dir: str | None = None,
) -> DataFrame:
    """Project every flight onto the top principal components of the training vectors."""
    data = TrainingData.from_raw(spark, data_dir, stage_dir=stage_dir)
    projected_df = project(
        fit_projection(data.train, data.encoder, components), data.encode(data.rows)
    )
    coordinates = projected_df.select(
        KEY, "split", LABEL, vector_to_array(col(COMPONENTS)).alias("pc")
    )
    return coordinates.selectExpr(
        KEY,
        "split",
        LABEL,
        *(f"pc[{axis}] AS pc{axis + 1}" for axis in range(components)),
    )


def training_set_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Write the balanced training set (20 time-based folds) and the unbalanced test set, with feature and PCA vectors.

    Returns the saved training set without its two vector columns.
    """
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    output_path = resolve_output_dir(spark, output_dir)
    columns = [KEY, LABEL, SCHEDULED_DEPARTURE, FEATURES, COMPONENTS]
    store(
        data.encode(data.test, with_components=True).select(*columns),
        f"{output_path}/test_set",
    )
    train_df = data.encode(
        assign_blocked_folds(data.balanced, SCHEDULED_DEPARTURE), with_components=True
    )
    return store(train_df.select(*columns, FOLD), f"{output_path}/training_set").drop(
        FEATURES, COMPONENTS
    )

"""Checkpoints and scratch tables on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, set up for ``DataFrame.checkpoint``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadtime-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/leadtime/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with named numeric or string aggregates computed in the same pass."""
    # An Observation object would be simpler, but in Spark 4.1 it leaves the session unserialisable,
    # which breaks every MLlib model that holds a training summary.
    observation_name = f"measured-{uuid.uuid4().hex}"
    observed_df = rows.observe(
        observation_name, *(expr.alias(key) for key, expr in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return checkpointed_df, {key: metrics.get(i) for i, key in enumerate(aggregates)}


def scratch_table(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Truncate lineage via a Parquet table, for large results that benefit from column or partition pruning."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(scratch_dir, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, "output")
    )

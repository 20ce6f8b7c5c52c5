"""Readers for Parquet, CSV and text inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadtime.functions.missing import marker_to_null
from leadtime.operators.columns import lowercase_columns, require_columns
from leadtime.sources.files import list_matching
from leadtime.sources.stored import RevisionStore

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MAX_FOOTERS = 100


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet file, directory or glob, lowercase column names and fail fast on missing required columns.

    If the path contains versioned job output, read the latest committed revision.
    """
    revisions = RevisionStore(spark, path)
    df = lowercase_columns(
        spark.read.parquet(revisions.latest() if revisions.finished() else path)
    )
    require_columns(df, required_columns, source=path)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name), required_columns)


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read headerless CSV with an explicit schema; empty values and ``\\N`` become null.

    ``multi_line`` allows line breaks inside quoted values but limits parallelism to one task per file.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, nullValue="\\N", multiLine=multi_line
    )
    return df.withColumns(
        {
            name: marker_to_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read lines from ``<name>.txt`` in ``data_dir``, falling back to the named table's ``line`` column."""
    if list_matching(spark, str(data_dir), f"{name}.txt"):
        return read_lines(spark, f"{data_dir}/{name}.txt")
    return read_table(spark, data_dir, name, ["line"]).select("line")


def repartition_for_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a raw file scan before expensive parsing if it has too few splits to use most cores.

    Large inputs already have enough splits and are returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() * 4 <= parallelism
        else scan_df
    )


def estimate_row_count(scan_df: DataFrame, max_footers: int = MAX_FOOTERS) -> int:
    """Estimate the row count of a plain Parquet scan from file footers, without reading any rows.

    The count is exact for up to ``max_footers`` files. Otherwise it is extrapolated from a sample of that size.
    """
    spark = scan_df.sparkSession
    files = sorted(scan_df.inputFiles())
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path
    uri = jvm.java.net.URI
    parquet = jvm.org.apache.parquet.hadoop
    open_reader = parquet.ParquetFileReader.open
    input_file = parquet.util.HadoopInputFile.fromPath

    def read_row_count(file: str) -> int:
        with closing(open_reader(input_file(path(uri(file)), hadoop_conf))) as reader:
            return reader.getRecordCount()

    sample_size = min(len(files), max_footers)
    counts = [
        read_row_count(files[i * len(files) // sample_size]) for i in range(sample_size)
    ]
    return sum(counts) * len(files) // max(sample_size, 1)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as fitted parameters, using Arrow to bypass Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )

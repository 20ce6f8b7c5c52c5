from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from leadtime.aviation.airports import load_airport_list
from leadtime.sources import periods, stored
from leadtime.sources.files import list_matching
from leadtime.sources.link_files import parse_link_entries, find_malformed_lines
from leadtime.sources.periods import PeriodPartitionedTable
from leadtime.sources.stored import load, materialize, store
from leadtime.sources.tables import (
    read_line_table,
    read_parquet,
    create_small_dataframe,
    repartition_for_parallelism,
)
from leadtime.sources.workspace import checkpoint_with_metrics, get_checkpoint_dir


def inject_write_failure(df):
    """Return a DataFrame whose write fails after the job has started."""
    return df.repartition(2).filter(expr("raise_error(string(rand())) IS NULL"))


def never_built():
    raise AssertionError("The stage should have been loaded.")


def test_read_parquet_lowercases_and_validates_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS YEAR", "id AS Origin").write.parquet(
        f"{tmp_path}/flights"
    )
    assert read_parquet(spark, f"{tmp_path}/flights", ["year"]).columns == [
        "year",
        "origin",
    ]
    with pytest.raises(
        ValueError, match="flights lacks the needed columns: dest, month"
    ):
        read_parquet(spark, f"{tmp_path}/flights", ["year", "dest", "month"])


def test_airport_csv_preserves_first_record_and_special_characters(spark, tmp_path):
    # Synthetic airport records.
    (tmp_path / "airports.csv").write_text(
        '1," Süd, ""Old"" Field ",\\N,Nowhere,"",A\\B,1.5,-2.5,\\N,-3.5,, spaced ,airport,"\\N"\n'
        '2,"Two\nLines",#Town,Nowhere,BBB,,0,0,12,\\N,U,\\N,airport,user\n',
        encoding="utf-8",
    )
    first, second = sorted(
        load_airport_list(
            spark, f"{tmp_path}/airports.csv", f"{tmp_path}/stored"
        ).collect()
    )
    assert first[:8] == (
        1,
        ' Süd, "Old" Field ',
        None,
        "Nowhere",
        None,
        "A\\B",
        1.5,
        -2.5,
    )
    assert first[8:] == (None, "-3.5", None, " spaced ", "airport", None)
    assert (second.name, second.city) == ("Two\nLines", "#Town")
    assert (
        load_airport_list(spark, f"{tmp_path}/absent.csv", f"{tmp_path}/stored").count()
        == 2
    )


def test_parses_links_from_long_text_lines(spark, tmp_path):
    entries = ", ".join(f"'{target}': 2" for target in range(50_000))
    (tmp_path / "link_lines.txt").write_text(
        f"1\t{{{entries}}}\n2\t{{{entries}\n3\t{{}}\n"
    )
    lines = read_line_table(spark, str(tmp_path), "link_lines")
    totals = parse_link_entries(lines).groupBy("src").agg(count("dst"), F.sum("weight"))
    assert sorted(totals.collect()) == [(1, 50_000, 100_000), (3, 0, None)]
    assert find_malformed_lines(lines).count() == 1


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert repartition_for_parallelism(partitioned_df) is partitioned_df
    assert repartition_for_parallelism(spark.range(100, numPartitions=1)).count() == 100


def test_stage_is_built_once_and_rebuilt_on_refresh(spark, tmp_path):
    assert materialize(spark, tmp_path, lambda: spark.range(3)).action == "built"
    loaded = materialize(spark, tmp_path, never_built)
    assert (loaded.action, loaded.rows.count()) == ("loaded", 3)
    refreshed = materialize(spark, tmp_path, lambda: spark.range(0), refresh=True)
    assert (refreshed.action, load(spark, tmp_path).count()) == ("built", 0)
    assert loaded.rows.count() == 3


def test_read_parquet_resolves_latest_committed_revision(spark, tmp_path):
    for row_count in (5, 3):
        store(spark.range(row_count), tmp_path)
    (tmp_path / "v00000003").mkdir()
    assert read_parquet(spark, str(tmp_path)).count() == 3
    assert stored.RevisionStore(spark, tmp_path).superseded_folders() == [
        f"{tmp_path}/v00000001"
    ]


def test_failed_write_is_not_loaded_and_triggers_rebuild(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(spark, tmp_path)
    store(spark.range(3), tmp_path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        store(inject_write_failure(spark.range(5)), tmp_path)
    assert load(spark, tmp_path).count() == 3
    rebuilt = materialize(spark, tmp_path, lambda: spark.range(5))
    assert (rebuilt.action, rebuilt.rows.count()) == ("built", 5)


class TestPeriodTable:
    SCHEMA = "day date, total bigint"
    JANUARY, FEBRUARY = date(2020, 1, 31), date(2020, 2, 1)

    @pytest.fixture
    def table(self, spark, tmp_path):
        return PeriodPartitionedTable(spark, str(tmp_path), self.SCHEMA, "day", "month")

    def add(self, table, delivery_id, *rows):
        incoming_df = create_small_dataframe(table.spark, rows, self.SCHEMA)
        total = F.sum("total").alias("total")
        table.merge(
            incoming_df,
            lambda update: update.together.groupBy("day").agg(total),
            delivery_id,
        )

    def test_rewrites_only_affected_partitions(self, table):
        self.add(table, "first", (self.JANUARY, 1), (self.FEBRUARY, 2))
        january_files = table.read(["2020-01"]).inputFiles()
        self.add(table, "second", (self.FEBRUARY, 5))
        assert sorted(table.read().collect()) == [(self.JANUARY, 1), (self.FEBRUARY, 7)]
        assert table.read(["2020-01"]).inputFiles() == january_files
        assert table.periods_of("second") == {"2020-02"}
        assert [Path(folder).parts[-3:] for folder in table.superseded_folders()] == [
            ("id-first", "v00000001-1", "period_month=2020-02")
        ]

    def test_merge_is_idempotent_per_delivery_id(self, table):
        for delivery_id in ("week 1/a", "week 1/a", "week-1", "week-1", "1"):
            self.add(table, delivery_id, (self.JANUARY, 1))
        assert table.read().collect() == [(self.JANUARY, 3)]

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(self, spark, table):
        self.add(table, "first", (self.JANUARY, 1))
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.write_periods(inject_write_failure(table.read()), "second")
        assert table.read().collect() == [(self.JANUARY, 1)]
        self.add(table, "second", (self.JANUARY, 1))
        assert table.read().collect() == [(self.JANUARY, 2)]

    def test_files_without_a_manifest_are_ignored(self, table, tmp_path):
        self.add(table, "first", (self.JANUARY, 1))
        orphan_path = (
            f"{tmp_path}/deliveries/id-second/v00000001-2/period_month=2020-01"
        )
        table.read().withColumn("total", lit(99)).write.parquet(orphan_path)
        assert (table.has_delivery("second"), table.superseded_folders()) == (False, [])
        self.add(table, "in between")
        assert (table.has_delivery("second"), table.superseded_folders()) == (
            False,
            [orphan_path],
        )
        self.add(table, "second", (self.JANUARY, 1))
        assert table.read().collect() == [(self.JANUARY, 2)]

    def test_file_listings_do_not_grow_with_table_history(
        self, spark, table, monkeypatch
    ):
        path_counts = []

        def list_and_count_paths(*args):
            paths = list_matching(*args)
            path_counts[-1] += len(paths)
            return paths

        for module in (periods, stored):
            monkeypatch.setattr(module, "list_matching", list_and_count_paths)
        for index in range(7):
            path_counts.append(0)
            self.add(
                PeriodPartitionedTable(spark, table.path, self.SCHEMA, "day"),
                str(index),
                (self.JANUARY, 1),
            )
        assert path_counts == [1] * 7
        assert table.read().collect() == [(self.JANUARY, 7)]

    def test_appends_are_merged_on_read_and_periodically_compacted(self, table):
        def sum_by_day(df):
            return df.groupBy("day").agg(F.sum("total").alias("total"))

        self.add(table, "history", (self.JANUARY, 1), (self.FEBRUARY, 1))
        file_counts = []
        for delivery_id in ("a", "b", "b", "c", "d"):
            table.append(
                create_small_dataframe(table.spark, [(self.JANUARY, 1)], self.SCHEMA),
                sum_by_day,
                delivery_id,
                max_appends=2,
            )
            file_counts.append(len(table.read(["2020-01"]).inputFiles()))
        assert file_counts == [2, 3, 3, 1, 2]
        assert sorted(table.read(fold=sum_by_day).collect()) == [
            (self.JANUARY, 5),
            (self.FEBRUARY, 1),
        ]

    def test_merges_rows_with_null_dates(self, table):
        self.add(table, "first", (None, 1))
        self.add(table, "second", (None, 2))
        assert table.read().collect() == [(None, 3)]

    def test_empty_delivery_is_recorded(self, table):
        self.add(table, "nothing")
        assert table.has_delivery("nothing")
        assert table.read().collect() == []

    def test_rejects_changed_partition_granularity(self, spark, table, tmp_path):
        self.add(table, "first", (self.JANUARY, 1))
        with pytest.raises(ValueError, match="partitioned by period_month"):
            PeriodPartitionedTable(
                spark, str(tmp_path), self.SCHEMA, "day", "day"
            ).read()


def test_checkpoint_reports_metrics_for_empty_and_nonempty_input(spark):
    for size, total in ((4, 6), (0, None)):
        df = spark.range(10).filter(col("id") < size).distinct()
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, size=count("*"), total=F.sum("id")
        )
        assert (checkpointed_df.count(), metrics) == (
            size,
            {"size": size, "total": total},
        )


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [get_checkpoint_dir(configured_session)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )

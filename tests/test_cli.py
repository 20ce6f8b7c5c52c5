from __future__ import annotations

import pytest

from leadtime import cli
from leadtime.plans.catalog import JOBS
from leadtime.sources.stored import load
from leadtime.streaming.flights import CleanFlightTable
from leadtime.streaming.weather import WeatherSummaryTable
from tests.builders import make_flight, report, write_tables


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        JOBS
    )


def test_run_prints_and_saves_job_output(spark, awkward_data, tmp_path, capsys):
    cli.main(
        ["run", "flight_filter_audit", "--data", awkward_data, "--save", str(tmp_path)]
    )
    assert "superseded" in capsys.readouterr().out
    assert load(spark, str(tmp_path)).count() == 10


def test_merge_is_idempotent(spark, tmp_path):
    batch_dir = write_tables(
        tmp_path / "delivery", weather=[report("2018-06-04 15:45")]
    )
    for _ in range(2):
        cli.main(
            [
                "merge",
                "weather",
                batch_dir,
                "--id",
                "week-23",
                "--output",
                f"{tmp_path}/summary",
            ]
        )
    assert (
        WeatherSummaryTable(spark, f"{tmp_path}/summary").read().first().readings == 1
    )


def test_follow_ingests_and_deduplicates_landing_directory(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landing", flights=[make_flight(1), make_flight(1)]
    )
    cli.main(
        [
            "follow",
            "flights",
            landing_dir,
            "--output",
            f"{tmp_path}/clean",
            "--period",
            "month",
        ]
    )
    assert CleanFlightTable(spark, f"{tmp_path}/clean", "month").read().count() == 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run pagerank --data x --seed 1", "pagerank has no setting seed"),
        ("predict --flights x --output y", "Give --data, or all of"),
        ("follow flight-weather x --output y", "needs --data and --reports"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(arguments.split())

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import desc, expr

from leadtime import cli
from leadtime.aviation import weekly
from leadtime.aviation.model import DelayModel
from leadtime.aviation.stages import FlightStages, pin_feature_sources
from leadtime.ml.classifiers import TREE_MODELS
from leadtime.ml.tuning import parameter_grid
from leadtime.plans.modelling.classifiers import (
    delay_feature_importance,
    holdout_scoring,
)
from leadtime.plans.modelling.end_to_end import (
    delay_model_auto_train,
    weekly_retrain,
)
from leadtime.plans.modelling.searches import grid_search
from leadtime.plans.statements import expand_subqueries
from leadtime.sources.stored import RevisionStore, load
from tests.builders import make_airport, make_flight, report, station, write_tables
from tests.comparison import assert_same_rows, fetch_sql_rows

TWO_YEAR_DATES = [
    date(2018, 1, 1) + timedelta(days=offset) for offset in range(0, 730, 5)
]
WINTER_DATES = [date(2018, 11, 1) + timedelta(days=offset) for offset in range(70)]


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    """Limit ensembles to three trees for these integration tests; the model tests cover full-size ensembles."""
    for name in ("random_forest", "boosted_trees"):
        monkeypatch.setitem(TREE_MODELS, name, partial(TREE_MODELS[name], trees=3))


def write_raw_tables(directory, flights) -> str:
    """Write the raw tables for the given flights between two airports at UTC-6."""
    airports = [
        make_airport(1, "AAA", 40.0, -90.0),
        make_airport(2, "BBB", 30.0, -90.0),
    ]
    stations = [station("A1", 40.0, -90.0), station("B1", 30.0, -90.0)]
    return write_tables(
        directory,
        flights=flights,
        airports=airports,
        stations=stations,
        weather=[report("2018-12-01")],
    )


def make_daily_flights(days: list[date], is_delayed) -> list[dict]:
    """Build twelve hourly flights per day, starting at 08:00."""
    return [
        make_flight(hour, str(day), hour * 100, 30.0 * is_delayed(day, hour))
        for day in days
        for hour in range(8, 20)
    ]


def test_predict_learns_synthetic_delay_rule_end_to_end(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path, make_daily_flights(TWO_YEAR_DATES, lambda day, hour: hour >= 16)
    )
    cli.main(
        [
            "predict",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/run",
            "--max-slowdown",
            "inf",
        ]
    )

    predictions_df = load(spark, f"{tmp_path}/run/predictions")
    test_split_query = "SELECT flight_key, crs_dep_datetime_utc, dep_del15 FROM $model_input_table WHERE split = 'test'"
    assert_same_rows(
        [row[:3] for row in predictions_df.collect()],
        fetch_sql_rows(data_dir, expand_subqueries(test_split_query)),
    )
    model = DelayModel.load(spark, f"{tmp_path}/run/model")
    assert (
        predictions_df.filter(
            f"prediction = dep_del15 AND model_name = '{model.name}'"
        ).count()
        >= 0.9 * predictions_df.count()
    )

    rescored_df = model.predict(
        load(spark, f"{tmp_path}/run/features_2019").filter("year = 2019")
    )
    assert_same_rows(
        *(
            df.select("flight_key", "probability").collect()
            for df in (rescored_df, predictions_df)
        )
    )


@pytest.fixture(scope="module")
def stage_dir(spark, tmp_path_factory):
    """Materialize the pipeline stages for flights delayed every evening except Wednesday, and return the directory."""
    base_dir = tmp_path_factory.mktemp("evenings")
    data_dir = write_raw_tables(
        base_dir,
        make_daily_flights(
            TWO_YEAR_DATES, lambda day, hour: hour >= 16 and day.weekday() != 2
        ),
    )
    FlightStages(spark, data_dir, f"{base_dir}/stages").features.count()
    return f"{base_dir}/stages"


class TestStoredStages:
    def test_scoring_and_grid_search_run_without_raw_tables(
        self, spark, stage_dir, tmp_path
    ):
        predictions_df = holdout_scoring(
            spark, f"{tmp_path}/absent", stage_dir=stage_dir
        )
        assert predictions_df.filter("prediction = dep_del15").count() == 73 * 12
        assert (
            grid_search(spark, f"{tmp_path}/absent", stage_dir=stage_dir)
            .filter("is_best")
            .first()
            .mean_score
            > 0.7
        )

    def test_feature_importance_reflects_synthetic_delay_rule(
        self, spark, stage_dir, tmp_path
    ):
        importance_df = delay_feature_importance(
            spark, f"{tmp_path}/absent", stage_dir=stage_dir
        )
        first, second = importance_df.orderBy(desc("importance")).take(2)
        assert (first[:2], second[:2]) == (("dep_minute_of_day", 1), ("day_of_week", 7))
        assert first.importance + second.importance >= 0.95


def test_auto_train_selection_matches_model_comparison(spark, tiny_data):
    rows = delay_model_auto_train(spark, tiny_data).orderBy("position").collect()
    comparison_rows, (tuned_row, test_row) = rows[:4], rows[4:]
    assert [row[:2] for row in rows] == list(
        enumerate(["compare"] * 4 + ["tuned", "test"], start=1)
    )
    assert len({row.feature_set for row in rows}) == 1

    best_row = comparison_rows[0]
    for prev_row, row in zip(comparison_rows, comparison_rows[1:]):
        is_significant = row.p_value_to_prev is not None and row.p_value_to_prev < 0.05
        is_slowdown_justified = (
            is_significant and row.runtime_ms < 2 * prev_row.runtime_ms
        )
        if row.f_beta_score > prev_row.f_beta_score and (
            row.runtime_ms <= prev_row.runtime_ms or is_slowdown_justified
        ):
            best_row = row
    assert tuned_row.model_name == best_row.model_name
    assert tuned_row[2:6] == test_row[2:6]
    assert (
        tuned_row.p_value_to_prev,
        test_row.p_value_to_prev,
        test_row.f_beta_std_dev,
    ) == (None, None, None)


class TestWeeklyRetraining:
    EARLIER, LATER = date(2018, 12, 31), date(2019, 1, 7)

    def test_each_weekly_model_trains_only_on_prior_data(self, spark, tmp_path):
        def is_delayed_with_final_week_inverted(day, hour):
            return (hour >= 16) != (
                datetime(day.year, day.month, day.day, hour) >= datetime(2019, 1, 6, 18)
            )

        data_dir = write_raw_tables(
            tmp_path,
            make_daily_flights(WINTER_DATES, is_delayed_with_final_week_inverted),
        )
        predictions_df = weekly_retrain(spark, data_dir, f"{tmp_path}/run")
        weekly_counts_df = predictions_df.groupBy(
            "week_start", "history_rows", expr("prediction = dep_del15")
        ).count()
        # Sunday's last two flights depart on Monday in UTC. Neither model sees the inverted rule during training.
        assert sorted(weekly_counts_df.collect()) == [
            (self.EARLIER, 60 * 12 - 2, True, 84),
            (self.LATER, 67 * 12 - 2, False, 38),
        ]

        cli.main(
            [
                "retrain",
                "--data",
                data_dir,
                "--output",
                f"{tmp_path}/run",
                "--week",
                str(self.LATER),
            ]
        )
        prediction_paths = [
            f"{tmp_path}/run/weeks/{week}/predictions"
            for week in (self.EARLIER, self.LATER)
        ]
        assert [
            len(RevisionStore(spark, path).finished()) for path in prediction_paths
        ] == [1, 2]
        assert_same_rows(
            load(spark, prediction_paths[1]).collect(),
            predictions_df.filter(f"week_start = '{self.LATER}'").collect(),
        )

    def test_recomputes_previous_flight_only_for_aircraft_days_spanning_cutoff(
        self, spark, tmp_path, monkeypatch
    ):
        return_route = {"origin": "BBB", "dest": "AAA"}
        # Sunday's second leg is scheduled for Monday in UTC but departs before the delayed first leg.
        legs = [
            make_flight(1, "2018-12-29", 900, tail_num="T"),
            make_flight(2, "2018-12-29", 1300, tail_num="T", **return_route),
            make_flight(3, "2018-12-30", 1700, 180.0, tail_num="T"),
            make_flight(4, "2018-12-30", 1900, tail_num="T", **return_route),
        ]
        trainer = weekly.WeeklyTrainer(
            FlightStages(spark, write_raw_tables(tmp_path, legs)), f"{tmp_path}/run"
        )
        materialized_row_counts = []

        def pin_feature_sources_spy(df):
            materialized_row_counts.append(df.count())
            return pin_feature_sources(df)

        monkeypatch.setattr(weekly, "pin_feature_sources", pin_feature_sources_spy)
        train_dfs = [
            trainer._history(week).train.orderBy("flight_key")
            for week in (self.EARLIER, self.LATER)
        ]
        previous_origin_ids = [
            [row.previous_flight_origin_airport_id for row in train_df.collect()]
            for train_df in train_dfs
        ]
        aaa_id, bbb_id = (leg["origin_airport_id"] for leg in legs[:2])
        assert previous_origin_ids == [[-1, aaa_id, -1], [-1, aaa_id, bbb_id, -1]]
        assert materialized_row_counts == [1, 0]

    def test_rejects_non_monday_week_start(self, spark, tmp_path):
        with pytest.raises(ValueError, match="Monday"):
            weekly_retrain(
                spark,
                write_raw_tables(tmp_path, [make_flight(1)]),
                week=date(2018, 6, 5),
            )

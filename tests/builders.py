"""Builders for small test input tables. All airports, flights, reports and malformed lines are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadtime.aviation.airports import AIRPORT_SCHEMA
from leadtime.aviation.weather import REPORT_SCHEMA
from leadtime.streaming.flights import RAW_FLIGHT_SCHEMA
from leadtime.streaming.forecasts import RAW_FORECAST_SCHEMA

NAN = float("nan")

SCHEMAS = {
    "flights": (
        f"{RAW_FLIGHT_SCHEMA}, year int, month int, day_of_month int, day_of_week int, distance double, "
        "taxi_in double, taxi_out double, actual_elapsed_time double, arr_delay_new double, carrier_delay double, "
        "late_aircraft_delay double, nas_delay double, security_delay double, weather_delay double"
    ),
    "weather": f"{REPORT_SCHEMA}, report_type string, rem string",
    "airports": AIRPORT_SCHEMA,
    "stations": "station_id string, lat double, lon double",
    "flight_dictionary": "column_name string, description string, kind string, is_feature boolean",
    "forecasts": f"{RAW_FORECAST_SCHEMA}, probability double",
    "fold_scores": (
        "experiment_id bigint, model_name string, candidate_no int, block_no int, f_beta_score double, "
        "runtime_ms bigint"
    ),
    "link_lines": "line string",
    "title_lines": "line string",
}


def make_flight(
    number: int,
    day: str = "2018-06-04",
    time: int = 1200,
    delay: float | None = 0.0,
    **overrides,
) -> dict:
    """Build a valid flight from AAA to BBB with a tail number unique to its flight number."""
    flight_date = date.fromisoformat(day)
    return {
        "fl_date": day,
        "year": flight_date.year,
        "month": flight_date.month,
        "day_of_month": flight_date.day,
        "day_of_week": flight_date.isoweekday(),
        "op_unique_carrier": "XX",
        "op_carrier_fl_num": str(number),
        "tail_num": f"T{number}",
        "origin": "AAA",
        "origin_airport_id": sum(map(ord, overrides.get("origin", "AAA"))),
        "dest": "BBB",
        "crs_dep_time": time,
        "cancelled": 0.0,
        "diverted": 0.0,
        "arr_time": 1500,
        "air_time": 100.0 + number,
        "crs_elapsed_time": 130.0,
        "distance": 700.0 + number,
        "taxi_out": 12.0,
        "dep_delay": delay,
        "dep_delay_new": None if delay is None else max(delay, 0.0),
        "dep_del15": None if delay is None else float(delay >= 15),
        "arr_delay": 3.0,
    } | overrides


def report(time: str, station: str = "A1", **overrides) -> dict:
    """Build a weather report with a valid value for every measure."""
    return {
        "station": station,
        "date": datetime.fromisoformat(time),
        "report_type": "ROUTINE",
        "wnd": "210,5,N,0036,5",
        "cig": "01380,5,M,N",
        "vis": "011265,1,N,5",
        "tmp": "+0106,5",
        "dew": "-0006,5",
        "slp": "10172,1",
    } | overrides


def make_airport(
    of_id: int,
    iata: str | None,
    lat: float,
    lon: float,
    utc_offset: str | None = "-6",
    **overrides,
) -> dict:
    """Build an airport that passes the eligibility filters."""
    defaults = {
        "name": f"Field {of_id}",
        "country": "United States",
        "type": "airport",
        "timezone": "America/Chicago",
    }
    return (
        {"of_id": of_id, "iata": iata, "lat": lat, "lon": lon, "utc_offset": utc_offset}
        | defaults
        | overrides
    )


def station(station_id: str, lat: float | None, lon: float | None) -> dict:
    return {"station_id": station_id, "lat": lat, "lon": lon}


def make_forecast(
    number: int,
    model_name: str,
    label: float | None,
    probability: float | None,
    day: str = "2019-03-04",
) -> dict:
    prediction = (
        probability
        if probability is None or probability != probability
        else float(probability > 0.5)
    )
    forecast_fields = {
        "model_name": model_name,
        "dep_del15": label,
        "probability": probability,
        "prediction": prediction,
    }
    return make_flight(number, day) | forecast_fields


def make_fits(
    experiment_id: int,
    model_name: str,
    scores: list,
    runtime_ms: int | None = 10,
    candidate: int = 0,
) -> list[dict]:
    """Build the ``fold_scores`` rows for one candidate, one row per score."""
    common_fields = {
        "experiment_id": experiment_id,
        "model_name": model_name,
        "candidate_no": candidate,
        "runtime_ms": runtime_ms,
    }
    return [
        common_fields | {"block_no": block_no, "f_beta_score": score}
        for block_no, score in enumerate(scores)
    ]


def make_lines(*texts: str) -> list[dict]:
    return [{"line": text} for text in texts]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case and boundary-value rows for every input table."""
    return {
        "airports": _make_edge_case_airports(),
        "stations": _make_edge_case_stations(),
        "flights": _make_edge_case_flights(),
        "weather": _make_edge_case_weather(),
        "flight_dictionary": _make_edge_case_dictionary(),
        "forecasts": _make_edge_case_forecasts(),
        "fold_scores": _make_edge_case_fits(),
        "link_lines": _make_edge_case_links(),
        "title_lines": make_lines(
            *(
                "Zebra\t1\t0\t0",
                "Ant\t001",
                " padded \t2\t5",
                "\t3",
                "\U0001f600\t4",
                "～\t4",
                '"a,b"\\\t5\t\t\t',
            ),
            *(
                "",
                "no id",
                "bad id\t6x\t1",
                "spaced id\t 7",
                "long id\t1234567890123456789",
                "shifted\t\t8",
                "9",
            ),
        ),
    }


def _make_edge_case_airports() -> list[dict]:
    return [
        make_airport(1, "AAA", 40.0, -90.0, name=' Quoted "Field", Süd '),
        make_airport(2, "BBB", 47.0, -53.0, " -3.5 ", timezone="America/St_Johns"),
        make_airport(3, "DAT", 52.0, 179.99, "+12", timezone="\\N", icao=""),
        make_airport(4, "AAA", 30.0, -100.0, "-7"),
        make_airport(5, "TWN", 40.001, -90.0),
        make_airport(6, "FAR", 20.0, -80.0),
        make_airport(7, "\\N", 89.99, 10.0, "0"),
        make_airport(8, "CAS", 40.0, -90.0, country="united states"),
        make_airport(9, "PAD", 40.0, -90.0, type="airport "),
        *(
            make_airport(10 + n, "OFF", 40.0, -90.0, offset)
            for n, offset in enumerate(["", "\\N", None, "NaN", "5d", "inf"])
        ),
    ]


def _make_edge_case_stations() -> list[dict]:
    return [
        *[station("A2", 40.01, -90.0), station("A1", 40.01, -90.0)] * 2,
        station("B1", 10.0, 10.0),
        station("B1", 47.04, -53.0),
        station("D1", 52.0, -179.99),
        station("007", 30.0, -100.0),
        station("F1", 20.05, -80.0),
        station("P1", 89.99, -170.0),
        station("N1", None, -90.0),
        station("N2", 40.0, NAN),
        station("Z1", 0.0, 0.0),
    ]


def _make_edge_case_flights() -> list[dict]:
    return_route = {"origin": "BBB", "dest": "AAA"}
    return [
        *[make_flight(1, delay=20.0)] * 3,
        make_flight(2, cancelled=1.0, delay=None),
        make_flight(3, diverted=1.0),
        make_flight(4, arr_time=None),
        make_flight(5, tail_num=None),
        *(
            make_flight(6 + n, air_time=minutes)
            for n, minutes in enumerate([30.0, 31.0, NAN, None])
        ),
        make_flight(10, dep_delay=NAN),
        make_flight(11, arr_delay=NAN, taxi_in=NAN),
        make_flight(12, time=600, tail_num="", delay=200.0),
        make_flight(
            13,
            time=900,
            tail_num="",
            delay=25.0,
            crs_elapsed_time=120.0,
            **return_route,
        ),
        make_flight(14, time=1500, tail_num="", delay=190.0, crs_elapsed_time=121.0),
        make_flight(15, time=1500, tail_num="", delay=190.0, dep_delay_new=NAN),
        make_flight(16, time=2200, tail_num="", origin="TWN", crs_elapsed_time=NAN),
        make_flight(17, time=700, tail_num="t1 "),
        make_flight(18, time=800, tail_num="t1 ", dest="FAR"),
        make_flight(19, "2018-12-31", 2400, delay=-5.0),
        make_flight(20, "2018-03-10", 2015, delay=40.0, crs_elapsed_time=None),
        make_flight(21, "2018-03-11", 230, op_unique_carrier="", dep_del15=NAN),
        make_flight(
            22,
            "2016-12-31",
            5,
            origin="DAT",
            op_unique_carrier="",
            distance=0.0,
            dep_del15=1.0,
        ),
        make_flight(
            23, "2019-01-01", 1210, delay=15.0, op_unique_carrier="NEW", distance=None
        ),
        make_flight(24, "2019-07-01", 1159, dest="DAT", dep_del15=2.0),
        make_flight(25, "2019-07-01", 1200, dest="DAT", taxi_in=4.0),
        make_flight(26, "2020-01-01", **return_route),
        make_flight(27, origin="ZZZ"),
    ]


def _make_edge_case_weather() -> list[dict]:
    invalid_values = [
        "",
        ",",
        "+0100",
        "+0100,",
        "+01x0,1",
        " 0100,1",
        "1.5,1",
        "+0100,1 ",
        "+9999,1",
        "09999,2",
        "١٢,1",
        None,
    ]
    return [
        *[report("2018-06-04 15:30:00")] * 2,
        report("2018-06-04 15:30:00", rem=""),
        report("2018-06-04 15:59:59.999999", tmp="-0056,1,extra", wnd="999,1,C,0000,1"),
        *[
            report(
                "2018-06-04 16:00:00.250000",
                wnd="180,1,N",
                vis="999999,1",
                slp="-99999,5",
            )
        ]
        * 2,
        *[report("2018-03-11 02:30:00", tmp="+0100\n,1")] * 2,
        report("2018-03-10 23:45:00", tmp="0" * 30 + "7,5", cig="22000,2,9,N"),
        report("2019-01-01 15:40:00", tmp="+0300,1", report_type=None),
        *(
            report("2018-06-04 10:05:00", "B1", tmp=value, wnd=value)
            for value in invalid_values
        ),
        report("2018-06-04 10:05:00", "007"),
        report("2018-06-04 10:05:00", "7"),
    ]


def _make_edge_case_dictionary() -> list[dict]:
    entries = [
        ("distance", "numerical", True),
        ("air_time", "numerical", True),
        ("taxi_out", "numerical", True),
        ("taxi_in", "numerical", None),
        ("nas_delay", "numerical", True),
        ("tail_num", "numerical", True),
        ("month", "numercal", True),
        ("origin", "", False),
        ("year", None, True),
        ("DEST", "categorical", True),
        ("gate", "numerical", True),
    ]
    return [
        {"column_name": name, "kind": kind, "is_feature": is_feature}
        for name, kind, is_feature in entries
    ]


def _make_edge_case_forecasts() -> list[dict]:
    label_probability_pairs = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.8),
        (0, 0.8),
        (1, 0.5),
        (1, 0.1),
        (0, 0.0),
        (None, 0.7),
        (NAN, 0.7),
        (1, NAN),
    ]
    return [
        *[
            make_forecast(number, "mixed", *pair)
            for number, pair in enumerate(label_probability_pairs)
        ]
        * 2,
        make_forecast(1, "Mixed ", 0, 0.2, "2019-03-03"),
        make_forecast(1, "always", 1, 1.0, "2019-12-31"),
        make_forecast(1, "failed", 1, None),
    ]


def _make_edge_case_fits() -> list[dict]:
    return [
        *make_fits(1, "constant", [0.1] * 10, None) * 2,
        *make_fits(1, "also_constant", [0.3] * 7),
        *make_fits(
            1, "far_better", [0.9 + block_no / 1e4 for block_no in range(10)], 13
        ),
        *make_fits(2, "tied", [0.5, 0.6], candidate=1),
        *make_fits(2, "tied", [0.6, None, 0.5], candidate=2),
        *make_fits(2, "tied", [NAN, None], 1000),
        *make_fits(2, "single_block", [0.7]),
        *make_fits(2, "equal", [0.4, 0.7]),
        *make_fits(3, "failed", [None]),
        *make_fits(4, "quick", [0.1, 0.11, 0.12]),
        *make_fits(4, "twice_as_slow", [0.8, 0.81, 0.82], 20),
    ]


def _make_edge_case_links() -> list[dict]:
    return make_lines(
        *["1\t{'2': 2, '3': 1, '2': 1}"] * 2,
        *(
            "001\t{'1': 4}",
            "2\t{'123456789012345678': 999999999}",
            "4\t{'5': 1}",
            "5\t{'04': 7}",
            "6\t{}",
            "2\t{}",
        ),
        *("", "7", "7\t", "7 {'1': 1}", "7\t{'1': 0}", "7\t{'1': 01}"),
        *("7\t{'1':1}", "7\t{'1': 1,'2': 1}", "7\t{'1': 1, }"),
        *(
            "7\t{'1': 1} ",
            "7\t{'1': 1}\n",
            "7\t{'1': 1, '2",
            "#7\t{}",
            "7\t{'1234567890123456789': 1}",
            "٧\t{}",
        ),
    )

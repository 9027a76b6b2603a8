import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from waymark.functions.clock import city_timezone, timestamp_or_now, local_time
from waymark.functions.columns import ordered_pair
from waymark.functions.geo import haversine_km
from waymark.functions.parsing import (
    parse_activity_time,
    parse_decimal_comma,
    parse_message_time,
)
from waymark.sources.cities import KNOWN_TIMEZONES


def evaluate(spark, expression, schema: str, rows) -> list:
    indexed_rows = [
        (i, *(row if isinstance(row, tuple) else [row])) for i, row in enumerate(rows)
    ]
    return [
        value
        for _, value in collect_sorted_rows(
            make_df(spark, indexed_rows, f"n int, {schema}").select("n", expression)
        )
    ]


def test_parse_message_time_truncates_to_seconds_and_falls_back_on_invalid_input(spark):
    ten_am = datetime(2022, 5, 1, 10)
    fallback = datetime(2021, 1, 2, 3, 4, 5)
    cases = {
        "2022-05-01 10:00:00.123456789": ten_am,
        "2022-05-01 10:00:00+02:00": ten_am,
        " \t2022-05-01 10:00:00 and more": ten_am,
        "2022-5-1 1:2:3.25": datetime(2022, 5, 1, 1, 2, 3),
        "2022-05-01T10:00:00": fallback,
        "2022-05-01": fallback,
        "2022-02-30 10:00:00": fallback,
        "2022-05-01 24:00:00": fallback,
        "2022-05-01 10:00:60": fallback,
        "22-05-01 10:00:00": fallback,
        "": fallback,
        None: fallback,
    }
    parsed = parse_message_time("text", lit("2021-01-02 03:04:05.9"))
    assert evaluate(spark, parsed, "text string", cases) == list(cases.values())


def test_parse_activity_time_applies_offsets_and_requires_full_date(spark):
    cases = {
        "2022-05-01T10:00:00+02:00": datetime(2022, 5, 1, 8),
        "2022-05-01T10:00:00.123456789Z": datetime(2022, 5, 1, 10, 0, 0, 123456),
        " 2022-5-1 ": datetime(2022, 5, 1),
        "10:00:00": None,
        "2022": None,
        "2022-05-01 25:61:00": None,
        "n/a": None,
    }
    assert evaluate(spark, parse_activity_time("text"), "text string", cases) == list(
        cases.values()
    )


def test_parse_decimal_comma(spark):
    cases = {
        " -33,5 ": -33.5,
        "7.25": 7.25,
        "1,5e1": 15.0,
        "NaN": "NaN",
        "-Infinity": -math.inf,
        "1,234,5": None,
    }
    assert evaluate(spark, parse_decimal_comma("text"), "text string", cases) == list(
        cases.values()
    )


def test_haversine_handles_edge_case_coordinates(spark):
    cases = {
        (0.0, 0.0, 0.0, 1.0): pytest.approx(111.194927),
        (0.0, 179.999, 0.0, -179.999): pytest.approx(0.22239, rel=1e-5),
        (89.999, 0.0, 89.999, 180.0): pytest.approx(0.22239, rel=1e-5),
        (151.2, -33.9, 151.2, -33.9): 0.0,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, None): None,
        (math.nan, 0.0, 0.0, 0.0): "NaN",
        (0.0, math.inf, 0.0, 0.0): "NaN",
    }
    cases |= {
        (lat / 7, 10.0, -lat / 7, -170.0): pytest.approx(20015.086796)
        for lat in range(600)
    }
    distances = evaluate(
        spark, haversine_km(*"abcd"), "a double, b double, c double, d double", cases
    )
    assert distances == list(cases.values())


def test_to_local_time_handles_half_hour_offsets_and_daylight_saving(spark):
    cases = {
        (datetime(2024, 1, 1), "Australia/Adelaide"): datetime(2024, 1, 1, 10, 30),
        (datetime(2022, 4, 2, 15, 30), "Australia/Sydney"): datetime(2022, 4, 3, 2, 30),
        (datetime(2022, 4, 2, 16, 30), "Australia/Sydney"): datetime(2022, 4, 3, 2, 30),
    }
    assert evaluate(
        spark, local_time("time", "zone"), "time timestamp, zone string", cases
    ) == list(cases.values())


def test_naive_datetime_is_treated_as_utc(spark):
    naive = datetime(2024, 1, 1, 3)
    aware = datetime(2024, 1, 1, 5, tzinfo=timezone(timedelta(hours=2)))
    assert collect_sorted_rows(
        spark.range(1).select(
            timestamp_or_now(naive).alias("a"), timestamp_or_now(aware).alias("b")
        )
    ) == [(naive, naive)]


def test_city_timezone_requires_exact_name_match(spark):
    timezones = evaluate(
        spark,
        city_timezone("name", KNOWN_TIMEZONES),
        "name string",
        ["Cairns", "cairns", None],
    )
    assert timezones == ["Australia/Brisbane", "Australia/Sydney", "Australia/Sydney"]


def test_ordered_pair_sorts_ids_lexicographically(spark):
    assert collect_sorted_rows(
        make_df(spark, [("9", "10")], "a string, b string").select(
            *ordered_pair("a", "b")
        )
    ) == [("10", "9")]

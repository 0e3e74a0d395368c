"""Test edge cases of column expressions. The malformed field values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cabtrail import DEFAULT_RULES, Rules
from cabtrail.functions import clock, fields, geo, paths
from cabtrail.plans.frames import literal_table
from cabtrail.schemas import STOPS_TYPE
from cabtrail.session import overriding
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import AIRPORT, INF, NAN, TOWN

TIME_ZONE = DEFAULT_RULES.time_zone
POSITION_TYPE = "struct<lat:double,lon:double>"


def assert_expression_results(spark, input_type, expression, cases):
    """Assert that ``expression`` returns the expected value for each (input, expected) case."""
    input_df = literal_table(
        spark, [(n, case[0]) for n, case in enumerate(cases)], f"n int, x {input_type}"
    )
    actual = input_df.select("n", expression(F.col("x")))
    assert_rows_equal(actual, [(n, case[1]) for n, case in enumerate(cases)])


def test_malformed_or_overflowing_integers_parse_as_zero(spark):
    invalid = [" 7", "7 ", "7.0", "", "x", "٧", "2147483648", "1e3", "--1", None]
    cases = [
        ("7", 7),
        ("+007", 7),
        ("-2147483648", -(2**31)),
        *((text, 0) for text in invalid),
    ]
    assert_expression_results(spark, "string", fields.read_int, cases)
    assert_expression_results(
        spark, "string", fields.read_long, [("2147483648", 2**31), (str(2**63), 0)]
    )


def test_coordinates_allow_padding_and_exact_special_values(spark):
    valid = [
        (" 37.5\t", 37.5),
        ("-.5", -0.5),
        ("5.", 5.0),
        ("+1E2", 100.0),
        ("1e999", INF),
    ]
    special = [("NaN", NAN), ("-NaN", NAN), ("Infinity", INF), ("-Infinity", -INF)]
    invalid = [
        "nan",
        "inf",
        "infinity",
        "",
        ".",
        "1e",
        "37.5°",
        "3 7",
        '"37.5"',
        "NULL",
        None,
    ]
    cases = [*valid, *special, *((text, 0.0) for text in invalid)]
    assert_expression_results(spark, "string", fields.read_coordinate, cases)


def test_occupied_status_requires_exact_flag_match(spark):
    cases = [
        ("M", True),
        ("m", False),
        (" M", False),
        ('"M"', False),
        ("E", False),
        ("", False),
    ]
    assert_expression_results(spark, "string", fields.read_status, cases)


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Los_Angeles", "America/New_York"]
)
def test_local_timestamp_parsing_is_independent_of_session_time_zone(
    spark, session_zone
):
    cases = [
        ("2010-03-01 23:59:00", 1267516740000, "plain"),
        ("  2010-3-1 1:2:3", 1267434123000, "plain"),
        ("2010-03-01 23:59:00.5x", 1267516740000, "plain"),
        ("2010-03-14 01:59:59", 1268560799000, "plain"),
        ("2010-03-14 02:30:00", 1268562600000, "skipped"),
        ("2010-03-14 03:00:00", 1268560800000, "plain"),
        ("2010-11-07 00:59:59", 1289116799000, "plain"),
        ("2010-11-07 01:00:00", 1289120400000, "repeated"),
        ("2010-11-07 01:30:00", 1289122200000, "repeated"),
        ("2010-11-07 02:00:00", 1289124000000, "plain"),
        ("1969-12-31 16:00:00", 0, "plain"),
        ("2010-02-30 00:00:00", 1267516800000, "plain"),
        ("2010-03-01 24:00:00", 1267516800000, "plain"),
        ("2010-03-01 23:59:60", 1267516800000, "plain"),
        ("2009-15-0 48:00:00", 1267516800000, "plain"),
        ("2010-0-92 00:00:00", 1267516800000, "plain"),
        ("2010-03-13 26:30:00", 1268562600000, "skipped"),
        ("2010-11-07 00:90:00", 1289122200000, "repeated"),
    ]
    invalid = ["2010-03-01", "NULL", "", "2010-03-01T23:59:00", "10-03-01 23:59:00"]
    cases += [(text, None, "unreadable") for text in invalid]

    def make_parser(convert):
        return lambda text: convert(fields.parse_wall_clock(text), TIME_ZONE)

    with overriding(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_expression_results(
            spark,
            "string",
            make_parser(clock.instant_ms),
            [(text, ms) for text, ms, _ in cases],
        )
        assert_expression_results(
            spark,
            "string",
            make_parser(clock.clock_kind),
            [(text, kind) for text, _, kind in cases],
        )


def test_half_hour_dst_transition_repeats_only_half_an_hour(spark):
    cases = [("2023-04-02 01:15:00", "plain"), ("2023-04-02 01:45:00", "repeated")]
    time_zone = "Australia/Lord_Howe"
    assert_expression_results(
        spark,
        "string",
        lambda text: clock.clock_kind(fields.parse_wall_clock(text), time_zone),
        cases,
    )


def test_local_dates_and_hours(spark):
    date_cases = [
        (0, date(1969, 12, 31)),
        (1267516799999, date(2010, 3, 1)),
        (1267516800000, date(2010, 3, 2)),
    ]
    out_of_range_cases = [(2**63 - 1, date(9999, 12, 31)), (-(2**63), date(1, 1, 2))]
    assert_expression_results(
        spark,
        "bigint",
        lambda ms: clock.local_date(ms, TIME_ZONE),
        date_cases + out_of_range_cases,
    )
    dst_overlap_cases = [(1289118600000, 1), (1289122200000, 1)]
    assert_expression_results(
        spark,
        "bigint",
        lambda ms: clock.local_hour(ms, TIME_ZONE),
        [(-1, 15), *dst_overlap_cases],
    )


def test_distances(spark):
    origin = geo.Point(F.lit(0.0), F.lit(0.0))
    cases = [
        ((1.0, 0.0), 111.19508372419),
        ((0.0, 0.0), 0.0),
        ((INF, 0.0), NAN),
        ((0.0, NAN), NAN),
    ]
    assert_expression_results(
        spark, POSITION_TYPE, lambda position: geo.distance_km(origin, position), cases
    )


def test_airport_geofence_is_strict_and_handles_invalid_coordinates(spark):
    pole_wrapped_airport = (180 - AIRPORT[0], AIRPORT[1] + 180)
    inside = [AIRPORT, (37.6303, -122.37896), pole_wrapped_airport]
    outside = [
        (37.63031, -122.37896),
        (NAN, AIRPORT[1]),
        (AIRPORT[0], -INF),
        (95.0, AIRPORT[1]),
    ]
    cases = [(position, position in inside) for position in inside + outside]
    assert_expression_results(
        spark,
        POSITION_TYPE,
        lambda position: geo.at_airport(position, DEFAULT_RULES),
        cases,
    )


def test_path_lengths(spark):
    round_trip_km = 2 * brute_force.km(AIRPORT, TOWN)
    cases = [
        (None, 0.0),
        ([], 0.0),
        ([(NAN, NAN)], 0.0),
        ([TOWN, TOWN], 0.0),
        ([AIRPORT, TOWN, AIRPORT], round_trip_km),
        ([TOWN, (INF, 0.0)], NAN),
        ([None, (1.0, None)], 111.19508372419),
    ]
    assert_expression_results(
        spark,
        STOPS_TYPE,
        lambda stops: paths.path_km(paths.fill_path_nulls(stops)),
        cases,
    )


@pytest.mark.parametrize(
    "setting", [{"base_fare": NAN}, {"max_speed_kmh": -1}, {"airport_lat": 91}]
)
def test_invalid_rules_raise_value_error(setting):
    with pytest.raises(ValueError):
        Rules(**setting)

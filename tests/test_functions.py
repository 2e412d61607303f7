from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcarbon.functions import time
from gridcarbon.functions.parsing import parse_decimal, parse_hour
from gridcarbon.schemas import MEGAWATTS, TEXT, UTC_TIME, build_schema
from gridcarbon.session import create_local_df
from tests.awkward_tables import INVALID_FIELDS

NEW_YORK_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15, 123456)


def evaluate_column(spark, column, values, data_type=TEXT):
    df = create_local_df(
        spark, [(value,) for value in values], build_schema(x=data_type)
    )
    return [row[0] for row in df.select(column).collect()]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    expected = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        " 7 ": "7",
        "4500e-2": "45",
        "+.5": "0.5",
        "9999999999999.994": "9999999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    parsed = evaluate_column(spark, parse_decimal("x", MEGAWATTS), expected)
    assert parsed == [Decimal(text) for text in expected.values()]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.decimals(-(10**14), 10**14, places=4), min_size=20, max_size=50))
def test_parse_decimal_matches_python_decimal(spark, numbers):
    texts = [f"{number:{format_spec}}" for number in numbers for format_spec in "fe"]
    rounded = [Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in texts]
    expected = [number if abs(number) < 10**13 else None for number in rounded]
    assert evaluate_column(spark, parse_decimal("x", MEGAWATTS), texts) == expected


def test_parse_decimal_returns_null_for_invalid_input(spark):
    texts = [*INVALID_FIELDS["value"], "1e99999999999", "0x10", ".", "e5", None]
    assert set(evaluate_column(spark, parse_decimal("x", MEGAWATTS), texts)) == {None}


def test_parse_hour_requires_valid_timestamp_in_exact_format(spark):
    valid = ["2024-02-29T23", "2024-03-10T02"]
    assert evaluate_column(spark, parse_hour("x"), valid) == [
        datetime.fromisoformat(text) for text in valid
    ]
    invalid = [*INVALID_FIELDS["period"], "2024-03-01 01", "2024-03-01T01\n", "", None]
    assert set(evaluate_column(spark, parse_hour("x"), invalid)) == {None}


def test_time_functions_ignore_session_timezone(spark):
    earlier = time.utc_literal(NEW_YORK_DST_GAP_TIME - timedelta(hours=2.5))
    expected = [
        (time.hour_floor("x"), datetime(2024, 3, 10, 2)),
        (time.format_iso_timestamp("x"), "2024-03-10T02:30:15+00:00"),
        (time.run_stamp("x"), "20240310T023015Z"),
        (time.hours_between(earlier, "x"), 2.5),
        (time.whole_hours_between(earlier, "x"), 2),
        (time.epoch_micros("x"), 1_710_037_815_123_456),
        (time.epoch_hours("x"), 475_010),
    ]
    for column, value in expected:
        assert evaluate_column(spark, column, [NEW_YORK_DST_GAP_TIME], UTC_TIME) == [
            value
        ]


def test_hourly_steps_excludes_both_bounds(spark):
    start = datetime(2024, 3, 10, 1)
    two_am = datetime(2024, 3, 10, 2)
    three_am = datetime(2024, 3, 10, 3)
    end_times = [two_am, three_am, three_am + timedelta(microseconds=1)]
    steps = evaluate_column(
        spark, time.hourly_steps(time.utc_literal(start), "x"), end_times, UTC_TIME
    )
    assert steps == [None, [two_am], [two_am, three_am]]


def test_as_utc_converts_timezone_aware_datetime():
    aware_datetime = datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert time.as_utc(aware_datetime) == datetime(2023, 12, 31, 23)

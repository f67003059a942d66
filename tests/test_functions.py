"""Tests for column expressions and periods."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pulsemart import periods
from pulsemart.functions import clock, labels, numbers, text
from pulsemart.schemas import DOUBLE, INT, TIMESTAMP, make_schema
from tests.events import RUN_DATE, parse_timestamp, make_df, january


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = make_df(spark, [(value,) for value in values], make_schema(x=data_type))
        return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()

    return evaluate


def test_age_groups_include_upper_bound(apply):
    groups = apply(labels.age_group, INT, [None, -1, 0, 1, 18, 19, 55, 56, 100, 101])
    assert groups == [
        None,
        None,
        None,
        "До 18",
        "До 18",
        "18-25",
        "45-55",
        "55+",
        "55+",
        None,
    ]


def test_unmapped_gender_codes_are_cast_to_strings(apply):
    actual = apply(labels.gender_label, INT, [1, 0, 2, -1, None])
    assert actual == ["male", "female", "2", "-1", None]


def test_rounding_matches_numpy_for_small_fractions(apply):
    fractions = [
        numerator / denominator
        for denominator in range(1, 81)
        for numerator in range(100)
    ]
    rounded = apply(lambda x: numbers.round_half_even(x, 2), DOUBLE, fractions)
    assert rounded == np.round(fractions, 2).tolist()


def test_undefined_ratios_are_null(apply):
    actual = apply(
        lambda x: numbers.abs_relative_change(lit(3), x), INT, [0, None, 4, 2]
    )
    assert actual == [None, None, 0.25, 0.5]


def test_fixed_and_trimmed_decimal_formatting(apply):
    values = [0.125, 2.0, 0.00004, 0.0001, 12345678.9, None]
    fixed = apply(lambda x: text.format_fixed_decimals(x, 2), DOUBLE, values)
    trimmed = apply(lambda x: text.format_trimmed_decimals(x, 4), DOUBLE, values)
    assert fixed == ["0.12", "2.00", "0.00", "0.00", "12345678.90", None]
    assert trimmed == ["0.125", "2.0", "0.0", "0.0001", "12345678.9", None]


def test_template_renders_placeholder_for_null_field(apply):
    assert apply(lambda x: text.render_template("[{x}%]", x=x), INT, [5, None]) == [
        "[5%]",
        "[n/a%]",
    ]


def test_dates_and_buckets_use_utc_before_and_after_epoch(apply):
    timestamps = [
        parse_timestamp("23:59:59.999999"),
        parse_timestamp("00:15"),
        parse_timestamp("1969-12-31 23:59:59.5"),
        None,
    ]
    days = [january(8), january(8), date(1969, 12, 31), None]
    floors = [
        parse_timestamp("23:45"),
        parse_timestamp("00:15"),
        parse_timestamp("1969-12-31 23:45"),
        None,
    ]
    ceilings = [
        parse_timestamp("2024-01-09"),
        parse_timestamp("00:15"),
        parse_timestamp("1970-01-01"),
        None,
    ]
    assert apply(clock.utc_date, TIMESTAMP, timestamps) == days
    assert apply(clock.floor_time, TIMESTAMP, timestamps) == floors
    assert apply(clock.ceil_time, TIMESTAMP, timestamps) == ceilings
    assert apply(clock.hour_minute, TIMESTAMP, timestamps) == [
        "23:59",
        "00:15",
        "23:59",
        None,
    ]


def test_last_week_ends_at_start_of_run_date():
    week = periods.last_week(RUN_DATE)
    assert week.days() == [january(day) for day in range(2, 9)]
    assert week.end == parse_timestamp("2024-01-09")


@pytest.mark.parametrize(
    ("poll_time", "start", "end"),
    [
        (datetime(2024, 1, 9, 16, 52), "2024-01-08", "2024-01-09 16:45"),
        (datetime(2024, 1, 9, 16, 45), "2024-01-08", "2024-01-09 16:45"),
        (
            datetime(2024, 1, 9, 2, tzinfo=timezone(timedelta(hours=3))),
            "2024-01-07",
            "23:00",
        ),
    ],
)
def test_poll_window_covers_complete_buckets_since_yesterday(poll_time, start, end):
    assert periods.poll_window(poll_time) == periods.Period(
        parse_timestamp(start), parse_timestamp(end)
    )

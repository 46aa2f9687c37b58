"""Tests for the date, currency conversion and label formatting helpers."""

from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import hour, lit

from tallyhouse.functions import labels
from tallyhouse.functions.dates import DateWindow, at_hour, day_of, seconds_between
from tallyhouse.functions.money import convert_currency
from tests.support import assert_rows, make_df, collect_tuples

TOTAL_STRATEGY = st.decimals(-(10**19), 10**19, places=4)
RATE_STRATEGY = st.decimals(-(10**4), 10**4, places=8)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(TOTAL_STRATEGY, RATE_STRATEGY), min_size=20, max_size=50))
@example([(Decimal("0.0001"), Decimal("0.49999999"))])
def test_convert_currency_preserves_precision(spark, pairs):
    df = make_df(spark, pairs, "total decimal(28,4), rate decimal(18,8)")
    with localcontext() as context:
        context.prec = 50
        expected = [(total * rate,) for total, rate in pairs]
    assert collect_tuples(df.select(convert_currency(df.total, df.rate))) == expected


def test_date_window_bounds_are_inclusive():
    window = DateWindow.of("2024-02-28", datetime(2024, 3, 1, 5))
    assert window.days() == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert date(2024, 3, 1) in window
    assert date(2024, 3, 2) not in window
    assert None not in window


@pytest.mark.parametrize(
    "bounds", [("2024-01-02", "2024-01-01"), ("2024-02-30",), ("soon",)]
)
def test_date_window_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        DateWindow.of(*bounds)


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [("2024-03-10 01:00:00", "2024-03-10 02:30:00.5")]
    df = make_df(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")
    hour_start = at_hour(day_of("b"), hour("b"))
    actual = df.select(seconds_between("a", "b"), seconds_between("b", "a"), hour_start)
    assert_rows(actual, [(5400, -5401, "2024-03-10 02:00:00")])


def test_display_rounding_is_half_to_even(spark):
    amounts = [("1234.505",), ("1234.515",), ("-7",), ("120.5",), (None,)]
    df = make_df(spark, amounts, "amount decimal(18,4)")
    actual = df.select(
        labels.format_usd(df.amount), labels.percent_of(df.amount, lit(200))
    )
    assert_rows(
        actual,
        [
            ("$1,234.50", "617.3"),
            ("$1,234.52", "617.3"),
            ("$-7.00", "-3.5"),
            ("$120.50", "60.2"),
            (None, None),
        ],
    )
    assert set(collect_tuples(df.select(labels.percent_of(df.amount, lit(0))))) == {
        (None,)
    }

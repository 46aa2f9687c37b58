"""Tests for the mart's business rules, using small variations on two days of valid data."""

import pytest
from tallyhouse.plans.mart import compute_daily_metrics
from tallyhouse.plans.rates import current_rates, filter_by_quote_currency
from tests.support import (
    MART_ROWS,
    RATE_VERSION_ROWS,
    assert_rows,
    staged,
    make_rate_version,
)

SECOND_QUOTE = make_rate_version(9, 978, "2024-05-01", "0.86", quote=826)


def test_quote_currency_filter_prevents_double_counting(spark):
    transactions, versions = staged(spark, versions=[*RATE_VERSION_ROWS, SECOND_QUOTE])
    assert_rows(
        compute_daily_metrics(
            transactions, current_rates(filter_by_quote_currency(versions, 840))
        ),
        MART_ROWS,
    )

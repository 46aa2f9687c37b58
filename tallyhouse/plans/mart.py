"""The daily mart: value processed per day and currency, in native units and in USD.

A rate applies to a whole day, so transactions are aggregated to daily totals before the join
to rates. The large table is scanned once and never shuffled: partial aggregation emits one row
per day and currency from each task, regardless of skew.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import DateWindow, day_literal, day_of
from tallyhouse.functions.money import convert_currency
from tallyhouse.schemas import MART_KEY, MONEY


def with_transaction_date(transactions: DataFrame) -> DataFrame:
    """Add ``date_update`` if missing. Staged tables already have it, enabling partition pruning."""
    if "date_update" in transactions.columns:
        return transactions
    return transactions.withColumn("date_update", day_of("transaction_dt"))


def filter_by_date_window(
    transactions: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Return transactions with a non-null date, restricted to ``window`` if given."""
    date_filter = (
        window.covers("date_update") if window else col("date_update").isNotNull()
    )
    return with_transaction_date(transactions).where(date_filter)


def filter_by_dates(transactions: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the transactions on the given dates."""
    return with_transaction_date(transactions).where(
        col("date_update").isin(*map(day_literal, sorted(dates)))
    )


def collect_distinct_dates(df: DataFrame) -> set[date | None]:
    """Collect the distinct ``date_update`` values, which are few enough to fit on the driver."""
    return {row.date_update for row in df.select("date_update").distinct().collect()}


def compute_date_bounds(transactions: DataFrame) -> DataFrame:
    """Return one row with the first and last transaction dates; both null if there are none."""
    return with_transaction_date(transactions).agg(
        F.min("date_update").alias("start_date"), F.max("date_update").alias("end_date")
    )


def compute_daily_totals(
    transactions: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Sum native amounts and count transactions per day and currency. Supports streaming input."""
    return (
        filter_by_date_window(transactions, window)
        .groupBy("date_update", col("currency_code").alias("currency_from"))
        .agg(
            F.sum("amount").alias("amount_total"), count("*").alias("transaction_count")
        )
    )


def align_rates_to_mart_key(rates: DataFrame) -> DataFrame:
    """Rename the base currency column of ``rates`` to match the mart's join key."""
    return rates.withColumnRenamed("currency_code", "currency_from")


def convert_totals_to_usd(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert daily totals into mart rows at the current ``rates``.

    A rate must match on currency and day, even for USD itself; otherwise the USD total is null.
    The quote currency is not part of the join key, so two quotes double-count a day. The quality
    checks report both problems, and ``rates.filter_by_quote_currency`` prevents the second. USD
    totals are computed exactly and rounded once, half away from zero.
    """
    quotes = align_rates_to_mart_key(rates).select(*MART_KEY, "currency_with_div")
    usd_amount = convert_currency(col("amount_total"), col("currency_with_div"))
    return (
        totals.join(quotes, MART_KEY, "left")
        .groupBy(*MART_KEY)
        .agg(
            F.sum("amount_total").cast(MONEY).alias("amount_total"),
            F.sum(usd_amount).cast(MONEY).alias("amount_usd_total"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def compute_daily_metrics(
    transactions: DataFrame, rates: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Compute mart rows for all dates or for ``window``, without filtering on status or sign."""
    return convert_totals_to_usd(compute_daily_totals(transactions, window), rates)


def filter_outside_window(mart: DataFrame, window: DateWindow) -> DataFrame:
    """Return mart rows unaffected by a refresh of ``window``, including those with a null date."""
    return mart.where(~window.covers("date_update") | col("date_update").isNull())

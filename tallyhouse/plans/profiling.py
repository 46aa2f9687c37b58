"""Exact profiling and monitoring metrics for the staged data."""

from datetime import timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    length,
    lit,
    row_number,
    trim,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from tallyhouse.functions.dates import DateWindow, day_of, seconds_between
from tallyhouse.operators.calendar import count_daily_with_zero_fill
from tallyhouse.operators.compare import row_hash
from tallyhouse.operators.keys import join_null_safe, filter_not_null
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.plans.mart import filter_by_date_window
from tallyhouse.schemas import MART_KEY, MONEY, TRANSACTIONS

# The smallest positive amount that the money type can represent.
MONEY_UNIT = Decimal("0.0001")


def profile_columns(**tables: DataFrame) -> DataFrame:
    """Profile nulls, cardinality, skew, blanks and maximum length per column of the named tables.

    Each column is scanned and aggregated separately in its native type. On columnar storage
    this amounts to one full read of each table.
    """

    def profile_column(table_name: str, df: DataFrame, field: StructField) -> DataFrame:
        value = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        blank_count = zeroifnull(F.sum(when(trim(value) == "", col("count"))))
        return (
            df.groupBy(value)
            .count()
            .agg(
                lit(table_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                zeroifnull(F.sum("count")).alias("row_count"),
                zeroifnull(F.sum(when(value.isNull(), col("count")))).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                zeroifnull(F.max(when(value.isNotNull(), col("count")))).alias(
                    "top_count"
                ),
                (blank_count if is_string else lit(None))
                .cast("long")
                .alias("blank_count"),
                F.max(length(value if is_string else lit(None))).alias("max_length"),
            )
        )

    profiles = [
        profile_column(name, df, field)
        for name, df in tables.items()
        for field in df.schema
    ]
    return reduce(DataFrame.union, profiles)


def compute_daily_counts(transactions: DataFrame, window: DateWindow) -> DataFrame:
    """Count transactions per currency for every day of ``window``, filling gaps with zero."""
    valid_df = filter_not_null(filter_by_date_window(transactions), "currency_code")
    counts = count_daily_with_zero_fill(
        valid_df, ["currency_code"], "date_update", window, transaction_count=lit(True)
    )
    return counts.withColumnRenamed("currency_code", "currency_from")


def flag_volume_anomalies(transactions: DataFrame, window: DateWindow) -> DataFrame:
    """Flag days with under half or over twice the row count of the same weekday a week earlier."""
    window_with_lookback = DateWindow(window.start - timedelta(days=7), window.end)
    lag_window = Window.partitionBy("currency_from").orderBy("date_update")
    count = col("transaction_count")
    prev_week_count = col("week_before_count")
    signal = (
        when(count * 2 < prev_week_count, "drop")
        .when(count > prev_week_count * 2, "spike")
        .otherwise("ok")
    )
    return (
        compute_daily_counts(transactions, window_with_lookback)
        .select(
            *MART_KEY, count, lag(count, 7).over(lag_window).alias("week_before_count")
        )
        .where(window.covers("date_update"))
        .withColumn("signal", signal)
    )


def compute_arrival_lags(changes: DataFrame) -> DataFrame:
    """Compute lag statistics and the oldest transaction date to refresh for each arrival date."""
    arrivals = (
        filter_not_null(changes.where(~col("withdrawn")), "transaction_dt")
        .select(
            "change_id",
            day_of("received_at").alias("received_day"),
            day_of("transaction_dt").alias("transaction_day"),
            seconds_between("transaction_dt", "received_at").alias("lag"),
        )
        .distinct()
    )
    daily_stats = arrivals.groupBy("received_day").agg(
        F.count("*").alias("change_count"),
        count_if(col("transaction_day") < col("received_day")).alias("late_count"),
        F.min("transaction_day").alias("oldest_day"),
    )
    percentiles = {
        "median_lag_seconds": 50,
        "p95_lag_seconds": 95,
        "max_lag_seconds": 100,
    }
    lags = exact_percentiles(arrivals, ["received_day"], "lag", percentiles)
    return daily_stats.join(lags.drop("value_count"), "received_day")


def convert_amounts_to_units(transactions: DataFrame) -> DataFrame:
    """Return the date, currency and amount scaled to integer ``units`` for exact arithmetic."""
    return filter_not_null(filter_by_date_window(transactions), "amount").select(
        "date_update",
        col("currency_code").alias("currency_from"),
        (col("amount") * int(1 / MONEY_UNIT)).cast("long").alias("units"),
    )


def compute_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact amount percentiles per month and currency, without interpolation."""
    percentiles = {"min_amount": 0, "p50": 50, "p90": 90, "p99": 99, "max_amount": 100}
    amounts = convert_amounts_to_units(transactions).withColumn(
        "month_start", trunc("date_update", "month")
    )
    return (
        exact_percentiles(
            amounts, ["month_start", "currency_from"], "units", percentiles
        )
        .withColumnRenamed("value_count", "amount_count")
        .withColumns(
            {name: (col(name) * MONEY_UNIT).cast(MONEY) for name in percentiles}
        )
    )


def sample_for_audit(
    transactions: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct transactions for each mart row.

    Rows are ranked by a seeded content hash, so the sample is deterministic regardless of input
    order. Spark applies the rank limit within each task before the shuffle.
    """
    group_keys = ["date_update", "currency_code"]
    population = filter_by_date_window(
        transactions.select(*TRANSACTIONS.names).distinct()
    )
    sample_window = Window.partitionBy(*group_keys).orderBy(
        "ticket", *TRANSACTIONS.names
    )
    sampled = (
        population.withColumn("ticket", row_hash(population, seed))
        .withColumn("draw_number", row_number().over(sample_window))
        .where(col("draw_number") <= sample_size)
    )
    group_sizes = population.groupBy(*group_keys).agg(F.count("*").alias("group_rows"))
    return join_null_safe(sampled, group_sizes, group_keys, "inner").select(
        "date_update", "draw_number", "group_rows", *TRANSACTIONS.names
    )

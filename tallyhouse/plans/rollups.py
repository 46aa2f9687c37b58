"""USD aggregates by calendar period, by dimension and over rolling windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from tallyhouse.operators.keys import filter_not_null
from tallyhouse.plans.mart import (
    compute_daily_totals,
    filter_by_date_window,
    with_transaction_date,
)
from tallyhouse.plans.valuation import with_usd_value
from tallyhouse.schemas import MART_KEY, TOTAL

GRAINS = ("week", "month", "quarter")
DIMENSIONS = ("country", "status", "transaction_type")


def rollup_by_period(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute weekly, monthly and quarterly totals, per currency and across all currencies.

    Periods are summed from unrounded daily values, so each total is rounded only once.
    """
    daily = (
        aggregate_to_daily_grain(filter_by_date_window(transactions))
        .transform(with_usd_value, versions)
        .withColumn(
            "converted", when(isnull("usd_rate"), 0).otherwise(col("amount_count"))
        )
    )
    period_structs = [
        struct(
            lit(grain).alias("grain"), trunc("date_update", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    period_key = ["grain", "period_start"]
    measures = ["transaction_count", "unconverted_count", "amount_usd_total"]
    return (
        daily.select("*", inline(array(*period_structs)))
        .groupingSets(
            [[*period_key, "currency_from"], period_key], *period_key, "currency_from"
        )
        .agg(
            (grouping("currency_from") == 1).alias("all_currencies"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum(col("transaction_count") - col("converted")).alias(
                "unconverted_count"
            ),
            F.sum("usd").cast(TOTAL).alias("amount_usd_total"),
        )
        .select(*period_key, "all_currencies", "currency_from", *measures)
    )


def cube_by_dimensions(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Cube totals by country, status and type, naming each grouping set in ``grouped_by``.

    Pre-aggregates to daily grain so the cube's 8x row expansion does not apply to raw transactions.
    """
    daily = aggregate_to_daily_grain(with_transaction_date(transactions), *DIMENSIONS)
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in DIMENSIONS)
    )
    return (
        with_usd_value(daily, versions)
        .cube(*DIMENSIONS)
        .agg(
            when(grouped_by == "", "all").otherwise(grouped_by).alias("grouped_by"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("usd").cast(TOTAL).alias("amount_usd_total"),
        )
        .select("grouped_by", *DIMENSIONS, "transaction_count", "amount_usd_total")
    )


def compute_rolling_totals(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute daily, seven-day and month-to-date USD totals and day-over-day change per currency.

    Window frames are measured in calendar days and run over one row per currency and day.
    """
    total = col("amount_usd_total")
    day_window = Window.partitionBy("currency_from").orderBy(unix_date("date_update"))
    month_window = Window.partitionBy("currency_from", trunc("date_update", "month"))
    rolling_metrics = {
        "day_change": total - F.max(total).over(day_window.rangeBetween(-1, -1)),
        "usd_7_days": F.sum(total).over(day_window.rangeBetween(-6, 0)),
        "usd_month_to_date": F.sum(total).over(month_window.orderBy("date_update")),
    }
    return (
        with_usd_value(
            compute_daily_totals(filter_not_null(transactions, "currency_code")),
            versions,
        )
        .select(*MART_KEY, col("usd").cast(TOTAL).alias("amount_usd_total"))
        .withColumns(
            {name: value.cast(TOTAL) for name, value in rolling_metrics.items()}
        )
    )


def aggregate_to_daily_grain(transactions: DataFrame, *dimensions: str) -> DataFrame:
    """Sum native amounts by day, currency and ``dimensions``, the coarsest grain with one rate."""
    return transactions.groupBy(
        "date_update", col("currency_code").alias("currency_from"), *dimensions
    ).agg(
        F.sum("amount").alias("amount_total"),
        count("amount").alias("amount_count"),
        count("*").alias("transaction_count"),
    )

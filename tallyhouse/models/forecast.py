"""Forecast each currency's daily transaction count from its trend and weekly seasonality.

The model is (level + slope x day) x weekday factor. It is fitted with window aggregates over
one row per currency and day, so the transactions are read once and only counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    regr_avgx,
    regr_count,
    regr_r2,
    regr_slope,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import DateWindow
from tallyhouse.plans.profiling import compute_daily_counts
from tallyhouse.schemas import MART_KEY

# Weight of the global seasonality prior, in transactions per currency and weekday.
# It stabilizes the weekday factors of low-volume currencies.
SEASONALITY_PRIOR_WEIGHT = 400


def forecast_volume(
    transactions: DataFrame, train_window: DateWindow, horizon_days: int
) -> DataFrame:
    """Forecast the days after ``train_window`` for each currency seen in it.

    ``actual_count`` and ``baseline_count`` (the training mean) are included for comparison;
    only training days influence ``forecast_count``.
    """
    full_window = DateWindow(
        train_window.start, train_window.end + timedelta(days=horizon_days)
    )
    in_training = train_window.covers("date_update")
    return (
        compute_daily_counts(transactions, full_window)
        .withColumns(
            {
                "day": datediff("date_update", lit(train_window.start)),
                "weekday": weekday("date_update"),
                "observed": when(in_training, col("transaction_count")),
            }
        )
        .withColumn(
            "baseline_count", avg("observed").over(Window.partitionBy("currency_from"))
        )
        .where(col("baseline_count") > 0)
        .transform(_mask_outlier_days)
        .transform(_with_weekday_factor)
        .transform(_with_trend)
        .where(~in_training)
        .select(
            *MART_KEY,
            col("transaction_count").alias("actual_count"),
            "baseline_count",
            # Round off noise that depends on floating-point summation order.
            F.round(greatest(col("trend") * col("factor"), lit(0.0)), 4).alias(
                "forecast_count"
            ),
        )
    )


def _mask_outlier_days(days: DataFrame) -> DataFrame:
    """Set counts far from their weekday's median, such as outages and spikes, to null."""
    median = F.median("observed").over(Window.partitionBy("currency_from", "weekday"))
    tolerance = greatest(median / 2, 4 * sqrt(median + 1))
    observed = col("observed")
    return days.withColumn(
        "observed", when(F.abs(observed - median) <= tolerance, observed)
    )


def _with_weekday_factor(days: DataFrame) -> DataFrame:
    """Add the observed-to-expected ratio per weekday, shrunk towards the all-currency ratio."""
    by_currency_weekday = Window.partitionBy("currency_from", "weekday")
    by_weekday = Window.partitionBy("weekday")
    level = avg("observed").over(Window.partitionBy("currency_from"))
    global_factor = try_divide(
        F.sum("observed").over(by_weekday), F.sum("expected").over(by_weekday)
    )
    prior = SEASONALITY_PRIOR_WEIGHT * coalesce(global_factor, lit(1.0))
    factor = (zeroifnull(F.sum("observed").over(by_currency_weekday)) + prior) / (
        zeroifnull(F.sum("expected").over(by_currency_weekday))
        + SEASONALITY_PRIOR_WEIGHT
    )
    expected = when(col("observed").isNotNull(), level)
    return days.withColumn("expected", expected).withColumn("factor", factor)


def _with_trend(days: DataFrame) -> DataFrame:
    """Fit a linear trend to seasonally adjusted counts, shrinking noisy slopes towards zero."""
    by_currency = Window.partitionBy("currency_from")
    adjusted = try_divide("observed", "factor")
    r_squared = regr_r2(adjusted, "day").over(by_currency)
    f_numerator = r_squared * (regr_count(adjusted, "day").over(by_currency) - 2)
    slope_weight = try_divide(f_numerator, f_numerator + 1 - r_squared)
    slope = zeroifnull(slope_weight * regr_slope(adjusted, "day").over(by_currency))
    centered_day = col("day") - regr_avgx(adjusted, "day").over(by_currency)
    return days.withColumn(
        "trend", avg(adjusted).over(by_currency) + slope * centered_day
    )

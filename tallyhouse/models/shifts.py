"""Attribute large week-over-week changes in the daily USD total to their top contributors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    median,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import day_literal
from tallyhouse.functions.money import convert_currency
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.accounts import ACCOUNT_COLUMN
from tallyhouse.plans.mart import (
    compute_daily_totals,
    compute_date_bounds,
    filter_by_dates,
)
from tallyhouse.plans.valuation import with_usd_value
from tallyhouse.schemas import CURRENCY_DAY, TOTAL

CATEGORIES = ("currency_code", "country", "transaction_type")
RATE_CHANGE = "rate_change"
LAG_DAYS = 7


def explain_shifts(
    transactions: DataFrame,
    versions: DataFrame,
    min_shift: float = 0.25,
    min_share: float = 0.05,
    top_n: int = 3,
) -> DataFrame:
    """Return the top contributing dimension members for each day whose USD total shifted.

    The week-over-week change is relative to the larger of the two totals. It counts as a shift
    if it reaches both ``min_shift`` and twice the median change (the latter capped at 0.75).

    Within a ``dimension`` the contributions of all members sum to the day's change; the
    ``top_n`` that account for at least ``min_share`` of it are reported. The ``rate_change``
    dimension is the part of each currency's contribution caused by its exchange rate alone.
    A missing rate counts as zero, as it does in the USD total.

    Only shift days and their baseline days are read at transaction level.
    """
    daily = checkpoint(with_usd_value(compute_daily_totals(transactions), versions))
    shifts = checkpoint(_find_shift_days(daily, min_shift))
    shift_days = [row.shift_day for row in shifts.select("shift_day").collect()]
    detail_df = filter_by_dates(
        transactions,
        {*shift_days, *(day - timedelta(days=LAG_DAYS) for day in shift_days)},
    )
    contributions = _compute_member_contributions(
        detail_df, daily, shift_days
    ).unionByName(_compute_rate_contributions(daily))
    change = col("usd_total") - col("baseline_usd_total")
    rank_window = Window.partitionBy("shift_day", "dimension").orderBy(
        desc("share_of_change"), "member"
    )
    return (
        lookup_join(contributions, shifts, ["shift_day"], "inner")
        .withColumn("share_of_change", col("usd_change").cast("double") / change)
        .where(col("share_of_change") >= min_share)
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            col("shift_day").alias("date_update"),
            date_sub("shift_day", LAG_DAYS).alias("baseline_date"),
            "usd_total",
            "baseline_usd_total",
            "dimension",
            "position",
            "member",
            "usd_change",
            "share_of_change",
        )
    )


def _stack_current_and_baseline(daily: DataFrame) -> DataFrame:
    """Emit each row twice: for its own day (sign 1) and as the baseline a week later (sign -1)."""
    offset_days = when(col("sign") < 0, LAG_DAYS).otherwise(0)
    return daily.withColumn("sign", explode(lit([1, -1]))).withColumn(
        "shift_day", date_add("date_update", offset_days)
    )


def _find_shift_days(daily: DataFrame, min_shift: float) -> DataFrame:
    """Return shift days with current and baseline totals. Days with no transactions can qualify."""
    first_day, last_day = map(day_literal, compute_date_bounds(daily).first())
    total = col("usd_total")
    baseline = col("baseline_usd_total")
    sums = [
        zeroifnull(F.sum(when(col("sign") == sign, col("usd")))).cast(TOTAL).alias(name)
        for name, sign in (("usd_total", 1), ("baseline_usd_total", -1))
    ]
    totals_df = (
        _stack_current_and_baseline(daily)
        .where(
            (date_sub("shift_day", LAG_DAYS) >= first_day)
            & (col("shift_day") <= last_day)
        )
        .groupBy("shift_day")
        .agg(*sums)
    )
    rel_change = try_divide(
        F.abs(total - baseline), greatest(F.abs(total), F.abs(baseline))
    )
    # Cap the threshold so that a fourfold rise or drop is flagged even in volatile data.
    threshold = least(2 * totals_df.agg(median(rel_change)).scalar(), lit(0.75))
    return totals_df.where(
        (rel_change >= min_shift) & (rel_change >= threshold) & (rel_change > 0)
    )


def _compute_member_contributions(
    transactions: DataFrame, daily: DataFrame, shift_days: list[date]
) -> DataFrame:
    """Compute the USD change from baseline for each category and account on each shift day."""
    rates = (
        _stack_current_and_baseline(daily.where(col("usd_rate").isNotNull()))
        .where(col("shift_day").isin(*map(day_literal, shift_days)))
        .withColumnRenamed("currency_from", "currency_code")
        .select(*CURRENCY_DAY, "shift_day", _signed_rate())
    )
    usd_df = lookup_join(transactions, rates, CURRENCY_DAY, "inner").withColumn(
        "usd", col("amount") * col("signed_rate")
    )
    usd_change = F.sum("usd").cast(TOTAL).alias("usd_change")
    by_category = (
        usd_df.groupBy("shift_day", *CATEGORIES)
        .agg(F.sum("usd").alias("usd"))
        .withColumn("currency_code", col("currency_code").cast("string"))
        .unpivot(["shift_day", "usd"], CATEGORIES, "dimension", "member")
        .groupBy("shift_day", "dimension", "member")
        .agg(usd_change)
    )
    by_account = usd_df.groupBy(
        "shift_day",
        lit(ACCOUNT_COLUMN).alias("dimension"),
        col(ACCOUNT_COLUMN).alias("member"),
    ).agg(usd_change)
    return by_category.union(by_account)


def _compute_rate_contributions(daily: DataFrame) -> DataFrame:
    """Multiply each currency's daily native total by its rate change since the baseline."""
    current_amount = F.max(when(col("sign") > 0, col("amount_total")))
    return (
        _stack_current_and_baseline(daily)
        .select("*", _signed_rate())
        .groupBy("shift_day", col("currency_from").cast("string").alias("member"))
        .agg(
            convert_currency(current_amount, F.sum("signed_rate"))
            .cast(TOTAL)
            .alias("usd_change")
        )
        .withColumn("dimension", lit(RATE_CHANGE))
    )


def _signed_rate() -> Column:
    rate = col("usd_rate")
    return when(col("sign") > 0, rate).otherwise(-rate).alias("signed_rate")

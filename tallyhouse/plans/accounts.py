"""Activity per account, including pooled accounts that hold a large share of all rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.cluster import materialize
from tallyhouse.functions.dates import epoch_micros
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.mart import filter_by_date_window
from tallyhouse.plans.valuation import with_usd_rate
from tallyhouse.schemas import MART_KEY, TOTAL

ACCOUNT_COLUMN = "account_number_from"
ACCOUNT_CURRENCY_KEY = [ACCOUNT_COLUMN, "currency_code"]
STATEMENT_COLUMNS = ["operation_id", *ACCOUNT_CURRENCY_KEY, "transaction_dt", "amount"]
TRAILING_PERIOD = timedelta(hours=24)


def compute_daily_activity(transactions: DataFrame) -> DataFrame:
    """Count active and new accounts per day and currency.

    Each account is aggregated to one row per day and currency before its first date is computed.
    """
    first_seen_date = F.min("date_update").over(Window.partitionBy(ACCOUNT_COLUMN))
    return (
        filter_not_null(filter_by_date_window(transactions), ACCOUNT_COLUMN)
        .groupBy(
            ACCOUNT_COLUMN, "date_update", col("currency_code").alias("currency_from")
        )
        .count()
        .withColumn("is_new", col("date_update") == first_seen_date)
        .groupBy(*MART_KEY)
        .agg(
            F.sum("count").alias("transaction_count"),
            count("*").alias("active_accounts"),
            count_if("is_new").alias("new_accounts"),
            (F.sum("count") / count("*")).alias("transactions_per_account"),
        )
    )


def rank_top_accounts_by_month(
    transactions: DataFrame, rate_versions: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each month's ``top_n`` accounts by USD value, with their share of the monthly total.

    Spark applies the rank limit before the shuffle, so no task has to receive a whole month.
    """
    converted = with_usd_rate(
        filter_not_null(transactions, ACCOUNT_COLUMN, "amount"), rate_versions
    )
    account_totals = materialize(
        filter_not_null(converted, "usd_rate")
        .groupBy(trunc("date_update", "month").alias("month_start"), ACCOUNT_COLUMN)
        .agg(
            F.sum(col("amount") * col("usd_rate"))
            .cast(TOTAL)
            .alias("amount_usd_total"),
            count("*").alias("transaction_count"),
        ),
        "account-months",
    )
    month_totals = account_totals.groupBy("month_start").agg(
        F.sum("amount_usd_total").alias("month_usd")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("amount_usd_total"), ACCOUNT_COLUMN
    )
    usd_share = try_divide(col("amount_usd_total").cast("double"), "month_usd")
    return (
        account_totals.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .join(month_totals, "month_start")
        .select(
            "month_start",
            "position",
            ACCOUNT_COLUMN,
            "amount_usd_total",
            "transaction_count",
            usd_share.alias("usd_share"),
        )
    )


def compute_running_totals(transactions: DataFrame) -> DataFrame:
    """Return each transaction with running and trailing 24-hour totals per account and currency.

    Transactions with the same timestamp get the same totals. Null amounts count as zero.
    """
    valid_df = filter_not_null(
        transactions.select(*STATEMENT_COLUMNS), *ACCOUNT_CURRENCY_KEY, "transaction_dt"
    )
    hot_keys = HotKeys.of(valid_df, ACCOUNT_CURRENCY_KEY)
    statements = _compute_windowed_totals(valid_df.where(~hot_keys.is_hot))
    if hot_keys:
        statements = statements.unionByName(
            _compute_hot_account_totals(valid_df.where(hot_keys.is_hot), hot_keys)
        )
    return statements.withColumns(
        {name: col(name).cast(TOTAL) for name in ("running_total", "amount_24h")}
    )


def _compute_windowed_totals(df: DataFrame) -> DataFrame:
    """Compute totals for non-skewed accounts with window functions in one shuffle.

    Spark recomputes a sliding frame for every row, so trailing totals are calculated as the
    difference between two cumulative frames, which it updates incrementally.
    """
    time_window = Window.partitionBy(*ACCOUNT_CURRENCY_KEY).orderBy("micros")
    cumulative_frame = time_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_frame = time_window.rangeBetween(
        Window.unboundedPreceding, -(TRAILING_PERIOD // timedelta(microseconds=1))
    )
    running_total = zeroifnull(F.sum("amount").over(cumulative_frame))
    return df.withColumn("micros", epoch_micros("transaction_dt")).select(
        *STATEMENT_COLUMNS,
        running_total.alias("running_total"),
        (running_total - zeroifnull(F.sum("amount").over(expired_frame))).alias(
            "amount_24h"
        ),
        (count("*").over(cumulative_frame) - count("*").over(expired_frame)).alias(
            "count_24h"
        ),
    )


def _compute_hot_account_totals(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute hot account totals as running sums that can be split even within tied timestamps.

    Each transaction emits three events: one adds it to the trailing period, one removes it 24
    hours later, and one reads the totals after all updates at the transaction's timestamp.
    """

    def make_event(event_time: Column, delta: int) -> Column:
        return struct(
            event_time.alias("at"),
            lit(delta == 0).alias("reads"),
            lit(delta).alias("step"),
        )

    timestamp = col("transaction_dt")
    delta = col("step")
    amount = zeroifnull("amount")
    events = array(
        make_event(timestamp, 1),
        make_event(timestamp + lit(TRAILING_PERIOD), -1),
        make_event(timestamp, 0),
    )
    events_df = df.select("*", inline(events)).withColumn(
        "operation_id", when(col("reads"), col("operation_id"))
    )
    return (
        OrderedGroups.of(events_df, ACCOUNT_CURRENCY_KEY, ["at", "reads"], hot_keys)
        .running_sum(
            running_total=when(delta > 0, amount).otherwise(0),
            amount_24h=when(delta > 0, amount).when(delta < 0, -amount).otherwise(0),
            count_24h=delta,
        )
        .to_frame()
        .where("reads")
        .drop("at", "reads", "step")
    )

"""Approximate profiles for staging tables that are too large for exact aggregation.

Each profile scans the transactions once and shuffles only fixed-size sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.keys import filter_not_null
from tallyhouse.plans.accounts import ACCOUNT_COLUMN
from tallyhouse.plans.mart import filter_by_date_window, with_transaction_date
from tallyhouse.plans.profiling import MONEY_UNIT, convert_amounts_to_units
from tallyhouse.schemas import MART_KEY, MONEY

# 2**14 HyperLogLog registers: 16 KiB at most, with a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error of about 0.1 percent.
KLL_SIZE = 2400
# A frequent-items sketch of this size has a count error below 0.1 percent of the rows.
MAX_ITEMS_TRACKED = 4096


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, HLL_LOG_REGISTERS)


def estimate_daily_profile(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct operation IDs and accounts, per day and overall."""
    daily = (
        with_transaction_date(transactions)
        .groupBy("date_update")
        .agg(
            count("*").alias("row_count"),
            _build_hll_sketch("operation_id").alias("ids"),
            _build_hll_sketch(ACCOUNT_COLUMN).alias("accounts"),
        )
        .withColumn("scope", lit("day"))
    )
    overall = daily.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        hll_union_agg("ids").alias("ids"),
        hll_union_agg("accounts").alias("accounts"),
        lit("all").alias("scope"),
    )
    return daily.unionByName(overall, allowMissingColumns=True).select(
        "scope",
        "date_update",
        "row_count",
        hll_sketch_estimate("ids").alias("approx_operation_ids"),
        hll_sketch_estimate("accounts").alias("approx_accounts"),
    )


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of active accounts per day and currency."""
    return (
        filter_not_null(
            filter_by_date_window(transactions), "currency_code", ACCOUNT_COLUMN
        )
        .groupBy("date_update", col("currency_code").alias("currency_from"))
        .agg(
            count("*").alias("transaction_count"),
            _build_hll_sketch(ACCOUNT_COLUMN).alias("accounts"),
        )
    )


def estimate_trailing_active_accounts(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct accounts over trailing windows by merging daily sketches."""
    day_window = Window.partitionBy("currency_from").orderBy(unix_date("date_update"))
    merged = {
        f"accounts_{days}_days": hll_union_agg("accounts").over(
            day_window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()
    ]
    return sketches.select(*MART_KEY, "transaction_count", *estimates)


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per day and currency.

    The sketch stores integer units, so each estimate exactly matches an amount in its group.
    """
    ranks = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("units", KLL_SIZE), lit(list(ranks.values()))
    )
    return (
        convert_amounts_to_units(transactions)
        .groupBy(*MART_KEY)
        .agg(count("*").alias("amount_count"), quantiles.alias("found"))
        .withColumns(
            {
                name: (col("found")[i] * MONEY_UNIT).cast(MONEY)
                for i, name in enumerate(ranks)
            }
        )
        .drop("found")
    )


def find_heavy_hitter_accounts(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find accounts with at least ``min_share`` of a currency's rows, with estimated counts.

    The threshold is 75 percent of ``min_share``, so sketch error can neither exclude a
    qualifying account nor include one with less than half of ``min_share``.
    """
    threshold = 0.75 * min_share
    max_candidates = int(1 / threshold) + 1
    sketch_size = max(MAX_ITEMS_TRACKED, 30 * max_candidates)
    top_k = call_function(
        "approx_top_k", col(ACCOUNT_COLUMN), lit(max_candidates), lit(sketch_size)
    )
    return (
        filter_not_null(transactions, "currency_code", ACCOUNT_COLUMN)
        .groupBy("currency_code")
        .agg(count("*").alias("currency_rows"), top_k.alias("leaders"))
        .select("*", inline("leaders").alias(ACCOUNT_COLUMN, "approx_count"))
        .where(col("approx_count") >= threshold * col("currency_rows"))
        .select("currency_code", ACCOUNT_COLUMN, "currency_rows", "approx_count")
    )

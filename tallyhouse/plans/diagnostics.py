"""Data quality drill-downs that identify failing rows and quantify their impact."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from tallyhouse.functions.money import convert_currency
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.mart import align_rates_to_mart_key, compute_daily_totals
from tallyhouse.schemas import CURRENCY_DAY, MART_KEY, TOTAL, TRANSACTIONS, USD


def find_failing_rows(transactions: DataFrame) -> DataFrame:
    """Return transactions with a missing id or a negative amount, one row per failed check."""
    df = transactions.select(*TRANSACTIONS.names)
    missing_id_rows = df.where(isnull("operation_id"))
    negative_amount_rows = df.where(col("amount") < 0)
    return missing_id_rows.select(
        lit("missing_operation_ids").alias("check_name"), "*"
    ).union(negative_amount_rows.select(lit("negative_amounts"), "*"))


def find_outdated_rows(mart: DataFrame, rates: DataFrame) -> DataFrame:
    """Return mart rows whose USD total differs from their native total at the current ``rates``.

    Detects the effect of late and corrected rates without scanning transactions. Adds
    ``expected_usd_total``, the ``usd_gap`` that a refresh would add, and a ``reason``:
    ``rate_differs``, ``rate_arrived`` (the row was stored unconverted), ``rate_withdrawn`` (the
    current version has no value), ``no_amount``, or ``no_rate_held``. The last only means that
    the total cannot be verified, e.g. for dates before the earliest staged rate.
    """
    quotes = (
        align_rates_to_mart_key(rates)
        .groupBy(*MART_KEY)
        .agg(
            count("*").alias("quotes"), F.sum("currency_with_div").alias("summed_rate")
        )
    )
    # Undo the join fan-out: the mart counts a day's native total once per quote.
    native_total = (col("amount_total") / col("quotes")).cast(TOTAL)
    expected_usd = convert_currency(native_total, col("summed_rate")).cast(TOTAL)
    stored_usd = col("amount_usd_total")
    reason = (
        when(isnull("quotes"), "no_rate_held")
        .when(isnull("summed_rate"), "rate_withdrawn")
        .when(isnull("amount_total"), "no_amount")
        .when(stored_usd.isNull(), "rate_arrived")
        .otherwise("rate_differs")
    )
    return (
        mart.join(quotes, MART_KEY, "left")
        .where(~expected_usd.eqNullSafe(stored_usd))
        .select(
            *mart.columns,
            expected_usd.alias("expected_usd_total"),
            (expected_usd - zeroifnull(stored_usd)).cast(TOTAL).alias("usd_gap"),
            reason.alias("reason"),
        )
    )


def compute_fanout_by_key(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return currency-days with multiple current rates and how much they overstate the mart."""
    duplicate_keys = (
        filter_not_null(rates, *CURRENCY_DAY)
        .groupBy(*CURRENCY_DAY)
        .agg(count("*").alias("current_rates"))
        .where(col("current_rates") > 1)
    )
    totals = compute_daily_totals(transactions).withColumnRenamed(
        "currency_from", "currency_code"
    )
    extra_rate_count = col("current_rates") - 1
    return duplicate_keys.join(totals, CURRENCY_DAY, "left").select(
        *CURRENCY_DAY,
        "current_rates",
        zeroifnull("transaction_count").alias("transaction_count"),
        zeroifnull(col("transaction_count") * extra_rate_count).alias("fanout_rows"),
        zeroifnull(col("amount_total") * extra_rate_count)
        .cast(TOTAL)
        .alias("overstated_amount"),
    )


def find_rate_coverage_gaps(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return currency-days without a positive USD rate, with the reason and amount affected."""
    is_usd_quote = col("currency_code_with") == USD
    coverage = (
        align_rates_to_mart_key(rates)
        .groupBy(*MART_KEY)
        .agg(
            count_if(is_usd_quote).alias("usd_quotes"),
            count_if(is_usd_quote & (col("currency_with_div") > 0)).alias(
                "usable_quotes"
            ),
        )
    )
    reason = (
        when(col("currency_from").isNull(), "no_currency")
        .when(col("usd_quotes").isNull(), "no_rate")
        .when(col("usd_quotes") == 0, "other_quote_only")
        .when(col("usable_quotes") == 0, "unusable_rate")
    )
    return (
        compute_daily_totals(transactions)
        .join(coverage, MART_KEY, "left")
        .select(*MART_KEY, reason.alias("reason"), "transaction_count", "amount_total")
        .where(col("reason").isNotNull())
    )


def reconcile(transactions: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare a stored mart with control totals of the transactions, per day and currency."""
    staged = compute_daily_totals(transactions).withColumnsRenamed(
        {"amount_total": "staged_amount", "transaction_count": "staged_rows"}
    )
    stored = filter_not_null(mart, "date_update").withColumn("is_stored", lit(True))
    amount_diff = zeroifnull(F.sum("amount_total")) - zeroifnull(F.sum("staged_amount"))
    status = (
        when(col("mart_rows") == 0, "not_in_mart")
        .when(col("staged_count") == 0, "not_in_staging")
        .when(col("staged_count") != col("mart_count"), "differs")
        .when(col("amount_gap") != 0, "differs")
        .otherwise("agrees")
    )
    return (
        staged.unionByName(stored, allowMissingColumns=True)
        .groupBy(*MART_KEY)
        .agg(
            zeroifnull(F.sum("staged_rows")).alias("staged_count"),
            zeroifnull(F.sum("transaction_count")).alias("mart_count"),
            amount_diff.cast("decimal(29,4)").alias("amount_gap"),
            count("is_stored").alias("mart_rows"),
        )
        .withColumn("finding", status)
        .drop("mart_rows")
    )


def find_duplicate_postings(
    transactions: DataFrame, max_interval: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find likely duplicate payments: same account, currency and amount within ``max_interval``.

    Each posting is compared only with the previous one, which avoids enumerating all pairs.
    """
    payment_key = ["account_number_from", "currency_code", "amount"]
    columns = ["operation_id", *payment_key, "transaction_dt"]
    postings = filter_not_null(transactions.select(*columns), *columns)
    hot_keys = HotKeys.of(postings, payment_key)
    # A redelivered row sorts directly after its original and is never flagged, so only hot keys
    # are worth deduplicating first.
    postings = postings.where(~hot_keys.is_hot).union(
        postings.where(hot_keys.is_hot).distinct()
    )
    return (
        OrderedGroups.of(
            postings, payment_key, ["transaction_dt", "operation_id"], hot_keys
        )
        .previous(
            previous_operation_id=col("operation_id"), previous_dt=col("transaction_dt")
        )
        .to_frame()
        .where(col("operation_id") != col("previous_operation_id"))
        .where(col("transaction_dt") - col("previous_dt") <= lit(max_interval))
    )

"""Exchange rate version deduplication and revision history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    max_by,
    struct,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.operators.keys import (
    join_null_safe,
    get_latest_per_key,
    filter_not_null,
)
from tallyhouse.operators.ordered import OrderedGroups, with_row_number
from tallyhouse.operators.skew import HotKeys
from tallyhouse.schemas import CURRENCY_DAY, CURRENCY_PAIR, RATE_KEY, RATE_VERSIONS, USD

VERSION_ORDER = ["rate_updated_at", "source_row_number"]


def current_rates(
    versions: DataFrame, order_by: Sequence[str] = VERSION_ORDER, **aggregates: Column
) -> DataFrame:
    """Return the latest rate version per base currency, quote currency and day.

    Null update times sort as oldest, and ties go to the highest source row number. The latest
    version is kept even if its rate is null, so that quality checks can detect the missing rate.
    """
    return get_latest_per_key(versions, RATE_KEY, order_by, **aggregates)


def filter_by_quote_currency(rates: DataFrame, quote_currency: int) -> DataFrame:
    """Filter to one quote currency to prevent fan-out when joining to transactions."""
    return rates.where(col("currency_code_with") == quote_currency)


def get_current_usd_rates(versions: DataFrame) -> DataFrame:
    """Return the current ``usd_rate`` per currency and day. The rate may be null."""
    rates = current_rates(filter_by_quote_currency(versions, USD))
    return rates.select(*CURRENCY_DAY, col("currency_with_div").alias("usd_rate"))


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Keep positive rates with a non-null base currency, quote currency and date."""
    return filter_not_null(rates, *RATE_KEY).where(col("currency_with_div") > 0)


def number_versions(versions: DataFrame) -> DataFrame:
    """Assign consecutive row numbers, in sorted order, to versions loaded without them.

    The rate is the last sort key, so the highest rate becomes current when update times tie.
    """
    sort_cols = [*RATE_KEY, "rate_updated_at", "currency_with_div"]
    numbered = with_row_number(
        versions.select(*sort_cols), sort_cols, "source_row_number"
    )
    return numbered.select(*RATE_VERSIONS.names)


def get_first_and_current_rates(versions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``first_rate``, ``current_rate`` and any extra aggregates per rate key."""
    version = struct(*VERSION_ORDER, "currency_with_div")
    return versions.groupBy(*RATE_KEY).agg(
        F.min(version)["currency_with_div"].alias("first_rate"),
        F.max(version)["currency_with_div"].alias("current_rate"),
        *aggregates,
    )


def summarize_revisions(versions: DataFrame) -> DataFrame:
    """Summarize the value range, version count and late revisions of each daily rate."""
    summary = get_first_and_current_rates(
        versions,
        F.min("currency_with_div").alias("low_rate"),
        F.max("currency_with_div").alias("high_rate"),
        count("*").alias("version_count"),
    )
    # A distinct count shuffles every value, so compute it separately from the wide aggregates.
    revision_counts = versions.groupBy(*RATE_KEY).agg(
        count_distinct("currency_with_div").alias("distinct_rates"),
        count_if(day_of("rate_updated_at") > col("date_update")).alias("late_versions"),
    )
    return join_null_safe(summary, revision_counts, RATE_KEY, "inner")


def build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each daily rate, with half-open validity intervals.

    Versions with a null key column or update time are ignored. Consecutive versions with the
    same value are merged into one interval.
    """
    valid_versions = filter_not_null(versions, *RATE_KEY, "rate_updated_at")
    deduplicated = valid_versions.groupBy(
        *RATE_KEY, col("rate_updated_at").alias("valid_from")
    ).agg(max_by("currency_with_div", "source_row_number").alias("currency_with_div"))
    rate_struct = struct("currency_with_div")
    return (
        OrderedGroups.of(
            deduplicated, RATE_KEY, ["valid_from"], HotKeys.of(valid_versions, RATE_KEY)
        )
        .previous(value_before=rate_struct)
        .where(~rate_struct.eqNullSafe(col("value_before")))
        .reversed()
        .previous(valid_to=col("valid_from"))
        .to_frame()
        .select(*RATE_KEY, "valid_from", "valid_to", "currency_with_div")
        .withColumn("is_current", isnull("valid_to"))
    )


def find_rate_jumps(rates: DataFrame, percent: int = 2) -> DataFrame:
    """Find rates that changed by more than ``percent`` since the pair's previous quoted day."""
    pair_window = Window.partitionBy(*CURRENCY_PAIR).orderBy("date_update")
    rate = col("currency_with_div")
    previous_rate = col("previous_rate")
    return (
        filter_valid_rates(rates)
        .select(
            *RATE_KEY,
            rate,
            lag("date_update").over(pair_window).alias("previous_date"),
            lag(rate).over(pair_window).alias("previous_rate"),
        )
        .where(F.abs(rate - previous_rate) * 100 > previous_rate * percent)
        .withColumn(
            "change_ratio", rate.cast("double") / previous_rate.cast("double") - 1
        )
    )

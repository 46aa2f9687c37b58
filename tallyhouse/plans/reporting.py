"""DataFrames for the dashboard panels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.labels import (
    currency_label,
    format_money,
    percent_of,
    to_title_case,
    format_usd,
)
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.schemas import MART_KEY


def compute_kpis(mart: DataFrame) -> DataFrame:
    """Aggregate the mart to one row of KPIs. An empty mart gives zero counts and null amounts."""
    return mart.agg(
        F.sum("amount_usd_total").alias("total_usd"),
        zeroifnull(F.sum("transaction_count")).alias("transaction_count"),
        count_distinct("date_update").alias("active_days"),
        count_distinct("currency_from").alias("currencies"),
        F.max("amount_usd_total").alias("max_usd"),
    )


def format_mart_rows(mart: DataFrame) -> DataFrame:
    """Number and format mart rows for display, with each USD total as a percent of the maximum."""
    checkpointed = checkpoint(mart)
    max_usd = checkpointed.agg(F.max("amount_usd_total")).scalar()
    return with_row_number(checkpointed, MART_KEY, "position").select(
        "position",
        "date_update",
        currency_label(col("currency_from")).alias("currency_label"),
        format_money(col("amount_total")).alias("native_text"),
        format_usd(col("amount_usd_total")).alias("usd_text"),
        "transaction_count",
        percent_of(col("amount_usd_total"), max_usd).alias("percent_of_max"),
    )


def _unpivot_to_panel(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Unpivot expressions over a single-row DataFrame into ``label`` and string ``value`` rows."""
    entries = [
        struct(lit(label).alias("label"), value.cast("string").alias("value"))
        for label, value in metrics.items()
    ]
    return df.select(inline(array(*entries)))


def build_kpi_panel(mart: DataFrame) -> DataFrame:
    """Build the panel of four KPIs shown at the top of the dashboard."""
    return _unpivot_to_panel(
        compute_kpis(mart),
        {
            "Total USD equivalent": format_usd(zeroifnull("total_usd")),
            "Transactions": col("transaction_count"),
            "Active days": col("active_days"),
            "Currencies": col("currencies"),
        },
    )


def build_metrics_panel(
    spark: SparkSession, metrics: Mapping[str, object]
) -> DataFrame:
    """Build a panel from precomputed job metrics."""
    literals = {
        label: lit(None if v is None else str(v)) for label, v in metrics.items()
    }
    return _unpivot_to_panel(spark.range(1, numPartitions=1), literals)


def build_quality_panel(spark: SparkSession, checks: Mapping[str, int]) -> DataFrame:
    """Evaluated checks as ``Negative Amounts`` and ``0 failures``."""
    counts = {name: f"{count} failures" for name, count in sorted(checks.items())}
    return build_metrics_panel(spark, counts).withColumn(
        "label", to_title_case(col("label"))
    )

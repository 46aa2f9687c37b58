"""Streaming jobs that maintain the daily mart and the data quality counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, isnull, lit, struct, when

from tallyhouse.functions.dates import at_hour, day_of
from tallyhouse.functions.money import convert_currency
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.plans.mart import (
    align_rates_to_mart_key,
    compute_daily_totals,
    filter_by_date_window,
    convert_totals_to_usd,
)
from tallyhouse.plans.rates import VERSION_ORDER, filter_by_quote_currency
from tallyhouse.schemas import (
    COUNT,
    CURRENCY_DAY,
    MART,
    MART_KEY,
    MONEY,
    TIME,
    USD,
    schema,
)
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.warehouse import TableSpec, Warehouse

RESTATED_METRICS = TableSpec(
    "dwh",
    "restated_metrics",
    schema(MART, source_row_number=COUNT),
    partition="date_update",
)
# One row per hour: a decade fits in one small file, so the table is not partitioned.
QUALITY_COUNTERS = TableSpec(
    "ops",
    "hourly_quality_counters",
    schema(
        hour_start=TIME,
        transaction_count=COUNT,
        missing_operation_ids=COUNT,
        missing_amounts=COUNT,
        negative_amounts=COUNT,
        missing_rates=COUNT,
    ),
)


def maintain_mart(warehouse: Warehouse, transactions: DataFrame) -> StreamJob:
    """Upsert the daily currency totals changed by each batch, converted at the current rates.

    The state holds one source-currency total per day and currency, so the stream must receive
    every transaction for the days it maintains.
    """
    mart = warehouse.mart
    rates = warehouse.current_rates

    def upsert_batch(totals_df: DataFrame, _batch_id: int) -> None:
        warehouse.spark.catalog.refreshTable(rates.name)
        mart.upsert(convert_totals_to_usd(totals_df, rates.read()), MART_KEY)

    writer = (
        compute_daily_totals(transactions)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(warehouse, "mart", writer)


def maintain_restated_metrics(
    warehouse: Warehouse, transactions: DataFrame, rate_versions: DataFrame
) -> StreamJob:
    """Maintain daily USD totals regardless of whether transactions or rates arrive first.

    Both streams feed one aggregation that holds the source-currency total and the highest-ranked
    rate version per day and currency. Unlike a stream-stream join, it buffers no input rows.
    """
    table = warehouse.table(RESTATED_METRICS)
    postings_df = filter_by_date_window(transactions).select(
        *CURRENCY_DAY, "amount", lit(True).alias("is_posting")
    )
    usd_rates_df = filter_not_null(
        filter_by_quote_currency(rate_versions, USD), *CURRENCY_DAY
    ).select(
        *CURRENCY_DAY, struct(*VERSION_ORDER, "currency_with_div").alias("version")
    )
    usd_total = convert_currency(col("amount_total"), col("version.currency_with_div"))
    metrics_df = (
        align_rates_to_mart_key(
            postings_df.unionByName(usd_rates_df, allowMissingColumns=True)
        )
        .groupBy(*MART_KEY)
        .agg(
            F.sum("amount").alias("amount_total"),
            count("is_posting").alias("transaction_count"),
            F.max("version").alias("version"),
        )
        .where(col("transaction_count") > 0)
        .select(
            *MART_KEY,
            col("amount_total").cast(MONEY),
            usd_total.cast(MONEY).alias("amount_usd_total"),
            "transaction_count",
            "version.source_row_number",
        )
    )
    writer = metrics_df.writeStream.outputMode("update")
    writer.foreachBatch(lambda batch_df, _batch_id: table.upsert(batch_df, MART_KEY))
    return StreamJob(warehouse, "restated_metrics", writer)


def maintain_quality_counters(
    warehouse: Warehouse, transactions: DataFrame, usd_rates: DataFrame
) -> StreamJob:
    """Count data quality issues per clock hour, checking rates against a static table.

    ``usd_rates`` is the stored output of ``get_current_usd_rates``. The state holds a few
    counters per hour and currency. Only these aggregates are joined to the rates, and each batch
    rebuilds the output table from them.
    """
    table = warehouse.table(QUALITY_COUNTERS)
    counters = {
        "transaction_count": count("*"),
        "missing_operation_ids": count_if(isnull("operation_id")),
        "missing_amounts": count_if(isnull("amount")),
        "negative_amounts": count_if(col("amount") < 0),
    }

    def write_batch(counts_df: DataFrame, _batch_id: int) -> None:
        missing_rate_count = when(
            isnull("usd_rate"), col("transaction_count")
        ).otherwise(0)
        table.replace(
            counts_df.join(usd_rates, CURRENCY_DAY, "left")
            .withColumn("missing_rates", missing_rate_count)
            .groupBy(at_hour(col("date_update"), col("hour")).alias("hour_start"))
            .agg(*(F.sum(name).alias(name) for name in [*counters, "missing_rates"]))
        )

    hourly_counts_df = transactions.groupBy(
        "currency_code",
        day_of("transaction_dt").alias("date_update"),
        hour("transaction_dt").alias("hour"),
    ).agg(*(counter.alias(name) for name, counter in counters.items()))
    writer = hourly_counts_df.writeStream.outputMode("complete").foreachBatch(
        write_batch
    )
    return StreamJob(warehouse, "quality_counters", writer)

"""Streaming jobs that maintain current exchange rates and detect gaps in the rate feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit

from tallyhouse.functions.dates import day_of, seconds_between
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.plans.rates import current_rates
from tallyhouse.schemas import CODE, COUNT, CURRENCY_PAIR, RATE_KEY, TIME, schema
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.warehouse import TableSpec, Warehouse

RATE_FEED_GAPS = TableSpec(
    "ops",
    "rate_feed_silences",
    schema(
        currency_code=CODE,
        currency_code_with=CODE,
        silent_from=TIME,
        silent_until=TIME,
        silent_seconds=COUNT,
    ),
)


def maintain_current_rates(warehouse: Warehouse, rate_versions: DataFrame) -> StreamJob:
    """Upsert each rate's current version. A late-arriving older version never overwrites it.

    The state holds the current version, so the stream must receive every version of the rates
    it maintains.
    """
    table = warehouse.current_rates
    writer = current_rates(
        rate_versions, version_count=count("*")
    ).writeStream.outputMode("update")
    writer.foreachBatch(lambda batch_df, _batch_id: table.upsert(batch_df, RATE_KEY))
    return StreamJob(warehouse, "current_rates", writer)


def monitor_rate_feed_gaps(warehouse: Warehouse, rate_versions: DataFrame) -> StreamJob:
    """Maintain a table of gaps longer than 24 hours between a currency pair's updates.

    These gaps always cross a day boundary, so the state holds only each pair's first and last
    update per day. Late data can split or close a gap, so each batch recomputes all gaps.
    """
    table = warehouse.table(RATE_FEED_GAPS)
    daily_bounds_df = (
        filter_not_null(rate_versions, *CURRENCY_PAIR, "rate_updated_at")
        .groupBy(*CURRENCY_PAIR, day_of("rate_updated_at").alias("day"))
        .agg(
            F.min("rate_updated_at").alias("first"),
            F.max("rate_updated_at").alias("last"),
        )
    )
    writer = daily_bounds_df.writeStream.outputMode("complete")
    writer.foreachBatch(
        lambda batch_df, _batch_id: table.replace(_find_feed_gaps(batch_df))
    )
    return StreamJob(warehouse, "rate_feed_silences", writer)


def _find_feed_gaps(daily_bounds_df: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(*CURRENCY_PAIR).orderBy("day")
    return (
        daily_bounds_df.select(
            *CURRENCY_PAIR,
            lag("last").over(pair_window).alias("silent_from"),
            col("first").alias("silent_until"),
        )
        .where(col("silent_until") - col("silent_from") > lit(timedelta(hours=24)))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )

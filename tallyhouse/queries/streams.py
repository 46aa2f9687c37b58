"""Queries that replay the extracts through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import checkpoint, run_concurrently, new_scratch_location
from tallyhouse.jobs.refresh import store_current_rates
from tallyhouse.operators.keys import split_by_key
from tallyhouse.plans.rates import get_current_usd_rates
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.archive import restore_files
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming import files, metrics, rates, transactions
from tallyhouse.streaming.replay import ReplayedDataset
from tallyhouse.warehouse import Warehouse


def stream_ingest_files(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Ingest all files in batches, restarting the stream for each; return the ingestion ledger."""
    lines = Dataset(spark, data_dir).transaction_lines()
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_scratch_location(spark, "landing")
    for batch_df in split_by_key(lines, "file_name", num_batches):
        restore_files(batch_df, landing_dir)
        files.ingest_files(warehouse, landing_dir).run()
    return warehouse.table(files.INGESTION_LEDGER).read().drop("batch_id")


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart built from the transaction stream using the stored current rates."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    versions = Dataset(spark, data_dir).rate_versions()
    stream, _ = run_concurrently(
        spark, replay.transactions, lambda: store_current_rates(warehouse, versions)
    )
    metrics.maintain_mart(warehouse, stream).run()
    return warehouse.mart.read()


def stream_restated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily USD totals from two streams, restated for late or corrected rates."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    streams = run_concurrently(spark, replay.transactions, replay.rate_versions)
    metrics.maintain_restated_metrics(warehouse, *streams).run()
    return warehouse.table(metrics.RESTATED_METRICS).read()


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of data quality violations in the transaction stream."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    versions = Dataset(spark, data_dir).rate_versions()
    inputs = run_concurrently(
        spark, replay.transactions, lambda: checkpoint(get_current_usd_rates(versions))
    )
    metrics.maintain_quality_counters(warehouse, *inputs).run()
    return warehouse.table(metrics.QUALITY_COUNTERS).read()


def stream_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-rate table built from the stream of rate versions."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rates.maintain_current_rates(warehouse, replay.rate_versions()).run()
    return warehouse.current_rates.read()


def stream_rate_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than a day in the rate stream for each currency pair."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rates.monitor_rate_feed_gaps(warehouse, replay.rate_versions()).run()
    return warehouse.table(rates.RATE_FEED_GAPS).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream and return the resulting staging table."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions.drop_redeliveries(warehouse, replay.transactions()).run()
    return warehouse.transactions.read().select(*TRANSACTIONS.names)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to an empty table and return each operation's latest state."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions.apply_change_stream(warehouse, replay.transaction_changes()).run()
    return warehouse.transactions.read().select(*TRANSACTIONS.names, "change_id")


def stream_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for accounts that posted five or more transactions within ten minutes."""
    replay = ReplayedDataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    transactions.alert_on_bursts(warehouse, replay.transactions()).run()
    return warehouse.table(transactions.VELOCITY_ALERTS).read().drop("date_update")

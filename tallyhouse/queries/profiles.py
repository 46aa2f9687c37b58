"""Exact and approximate queries for profiling and monitoring the extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateWindow, Day
from tallyhouse.jobs.summaries import store_account_sketches
from tallyhouse.plans import profiling, sketches
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string lengths for every column of both sources."""
    transactions, versions = Dataset(spark, data_dir).staged()
    return profiling.profile_columns(
        bank_transactions=transactions, rate_versions=versions
    )


def daily_volume_monitor(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2024-01-08",
    end: Day = "2024-03-31",
) -> DataFrame:
    """Flag drops and spikes in each currency's daily row count."""
    transactions = Dataset(spark, data_dir).transactions()
    return profiling.flag_volume_anomalies(transactions, DateWindow.of(start, end))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of transactions and corrections."""
    return profiling.compute_arrival_lags(
        Dataset(spark, data_dir).transaction_changes()
    )


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per month and currency."""
    return profiling.compute_amount_percentiles(Dataset(spark, data_dir).transactions())


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of transactions, stratified by mart key."""
    return profiling.sample_for_audit(
        Dataset(spark, data_dir).transactions(), sample_size, seed
    )


def approx_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct operation IDs and accounts, per day and overall."""
    return sketches.estimate_daily_profile(Dataset(spark, data_dir).transactions())


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and monthly active accounts from stored daily sketches."""
    transactions = Dataset(spark, data_dir).transactions()
    daily_sketches = store_account_sketches(Warehouse.scratch(spark), transactions)
    return sketches.estimate_trailing_active_accounts(daily_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per day and currency."""
    return sketches.estimate_amount_quantiles(Dataset(spark, data_dir).transactions())


def heavy_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find each currency's heavy-hitter accounts by transaction count."""
    return sketches.find_heavy_hitter_accounts(
        Dataset(spark, data_dir).transactions(), min_share
    )

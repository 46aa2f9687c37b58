"""Data quality checks and diagnostic queries for the extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.verify import create_extract_view
from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.plans import cleansing, diagnostics, quality
from tallyhouse.plans.rates import current_rates
from tallyhouse.schemas import MART_KEY, RATE_KEY
from tallyhouse.sources.dataset import Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six default checks and register the session view ``quality_check_results``."""
    dataset = Dataset(spark, data_dir)
    create_extract_view(dataset, "quality_check_results")
    rates = current_rates(dataset.rate_versions())
    return quality.report(dataset.transactions(), rates, dataset.prior_mart())


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both sources and register the session view ``profiling_results``."""
    dataset = Dataset(spark, data_dir)
    create_extract_view(dataset, "profiling_results")
    transactions, versions = dataset.staged()
    return quality.profile(transactions, versions, current_rates(versions))


def source_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that IDs, amounts and rates are present and that amounts are non-negative."""
    return quality.required_fields(*Dataset(spark, data_dir).staged())


def failing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions with a missing ID or a negative amount, by failed check."""
    return diagnostics.find_failing_rows(Dataset(spark, data_dir).transactions())


def outdated_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored mart rows whose USD total is inconsistent with current rates, with the reason."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.find_outdated_rows(
        dataset.prior_mart(), current_rates(dataset.rate_versions())
    )


def duplicate_rate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rates with multiple versions and count how many of those are distinct."""
    versions = Dataset(spark, data_dir).rate_versions()
    return find_duplicate_keys(versions.drop("source_row_number"), RATE_KEY)


def duplicate_operation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate operation IDs in staging, distinguishing redeliveries from conflicts."""
    return cleansing.repeated_operation_ids(Dataset(spark, data_dir).transactions())


def duplicate_mart_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (day, currency) keys in the stored mart."""
    return find_duplicate_keys(Dataset(spark, data_dir).prior_mart(), MART_KEY)


def join_fanout_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out for each join key where transactions match multiple quotes."""
    transactions, versions = Dataset(spark, data_dir).staged()
    return diagnostics.compute_fanout_by_key(transactions, current_rates(versions))


def missing_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and currencies that lack a valid USD rate, with the reason."""
    transactions, versions = Dataset(spark, data_dir).staged()
    return diagnostics.find_rate_coverage_gaps(transactions, current_rates(versions))


def reconcile_mart_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored mart against transaction control totals."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.reconcile(dataset.transactions(), dataset.prior_mart())


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments posted under different IDs."""
    return diagnostics.find_duplicate_postings(Dataset(spark, data_dir).transactions())

"""Transaction value queries: the daily mart, its reports and its variants."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import accounts, mart, reporting, rollups, valuation
from tallyhouse.plans.rates import current_rates
from tallyhouse.sources.dataset import Dataset


def daily_currency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction totals per day and currency, in native currency and USD."""
    transactions, versions = Dataset(spark, data_dir).staged()
    return mart.compute_daily_metrics(transactions, current_rates(versions))


def source_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last transaction dates, which define the default refresh window."""
    return mart.compute_date_bounds(Dataset(spark, data_dir).transactions())


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over the whole mart."""
    return reporting.compute_kpis(daily_currency_metrics(spark, data_dir))


def report_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart rows numbered, labelled, formatted and scaled for the dashboard."""
    return reporting.format_mart_rows(daily_currency_metrics(spark, data_dir))


def attach_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its applied rate as an audit trail for the mart."""
    transactions, versions = Dataset(spark, data_dir).staged()
    return valuation.rate_audit_trail(transactions, current_rates(versions))


def convert_at_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to USD using the rate known as of the transaction time."""
    return valuation.value_as_known(*Dataset(spark, data_dir).staged())


def metrics_in_reporting_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics in USD and EUR using only USD quotes."""
    return valuation.metrics_in_usd_and_eur(*Dataset(spark, data_dir).staged())


def metrics_with_carried_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics, forward-filling the last valid rate over weekends and outages."""
    return valuation.metrics_at_carried_rates(*Dataset(spark, data_dir).staged())


def rate_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of rate corrections on each day's USD total."""
    return valuation.restatement_impact(*Dataset(spark, data_dir).staged())


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD totals and counts by week, month and quarter."""
    return rollups.rollup_by_period(*Dataset(spark, data_dir).staged())


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD totals for every combination of country, status and transaction type."""
    return rollups.cube_by_dimensions(*Dataset(spark, data_dir).staged())


def rolling_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's day-over-day change, seven-day total and month-to-date total."""
    return rollups.compute_rolling_totals(*Dataset(spark, data_dir).staged())


def daily_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and first-time accounts per day and currency."""
    return accounts.compute_daily_activity(Dataset(spark, data_dir).transactions())


def top_accounts_by_month(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each month's top accounts by USD transaction value."""
    return accounts.rank_top_accounts_by_month(
        *Dataset(spark, data_dir).staged(), top_n
    )


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's running total and trailing 24-hour activity."""
    return accounts.compute_running_totals(Dataset(spark, data_dir).transactions())

"""Exchange rate queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.refresh import store_current_rates
from tallyhouse.jobs.summaries import store_rate_history
from tallyhouse.plans import rates
from tallyhouse.plans.rate_chains import find_shortest_paths_to_usd
from tallyhouse.plans.rate_consensus import compute_rate_consensus
from tallyhouse.schemas import LEGACY_RATES
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse, layout


def rebuild_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current-rate table with one version per base currency, quote currency and day."""
    versions = Dataset(spark, data_dir).rate_versions()
    return store_current_rates(Warehouse.scratch(spark), versions).drop("version_count")


def number_rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber rate versions in sorted order and return the staged rate table."""
    table = Warehouse.scratch(spark).rate_versions
    table.replace(rates.number_versions(Dataset(spark, data_dir).rate_versions()))
    return table.read()


def evolve_rate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a legacy rate table, evolve its schema in place and append the new rate versions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(replace(layout.RATE_VERSIONS, schema=LEGACY_RATES)).replace(
        dataset.legacy_rates()
    )
    # Opening the table with the current definition adds any missing columns.
    evolved_table = warehouse.table(layout.RATE_VERSIONS)
    evolved_table.append(dataset.rate_versions())
    return evolved_table.read()


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 rate history, used to trace a report to the rate valid at the time."""
    return store_rate_history(
        Warehouse.scratch(spark), Dataset(spark, data_dir).rate_versions()
    )


def rate_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the revisions of each daily rate."""
    return rates.summarize_revisions(Dataset(spark, data_dir).rate_versions())


def rate_jump_alerts(spark: SparkSession, data_dir: str, percent: int = 2) -> DataFrame:
    """Find current rates that changed by over ``percent`` since the pair's previous quoted day."""
    return rates.find_rate_jumps(
        rates.current_rates(Dataset(spark, data_dir).rate_versions()), percent
    )


def cross_rate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each currency's USD cross rate from the shortest path through that day's quotes."""
    return find_shortest_paths_to_usd(
        rates.current_rates(Dataset(spark, data_dir).rate_versions())
    )


def clipped_rate_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily rate's consensus, excluding outliers, to detect mistyped current rates."""
    return compute_rate_consensus(Dataset(spark, data_dir).rate_versions())

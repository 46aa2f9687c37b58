"""Warehouse acceptance test, and SQL views for ongoing data quality monitoring."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.functions.dates import DateWindow
from tallyhouse.jobs.refresh import recompute
from tallyhouse.plans import quality
from tallyhouse.plans.rates import number_versions
from tallyhouse.schemas import MART_KEY, RATE_KEY
from tallyhouse.sources.dataset import Dataset, MartInputs
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEWS = {
    "quality_check_results": quality.QUALITY_REPORT_SQL,
    "profiling_results": quality.PROFILE_SQL,
}


@dataclass(frozen=True)
class VerificationResult:
    """The evaluated ``assertions``, the sorted ``mart``, and the first failure, if any."""

    assertions: DataFrame
    mart: DataFrame
    first_failure: dict[str, int]


def verify(
    warehouse: Warehouse,
    source: MartInputs,
    window: DateWindow,
    expected_mart_rows: int,
) -> VerificationResult:
    """Empty the warehouse, bulk-load ``source`` unchecked, build ``window`` and assert on it.

    This erases the four core tables, so run it on a warehouse kept for the purpose.
    """
    warehouse.reset()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.transactions.replace(source.transactions),
        lambda: warehouse.rate_versions.replace(number_versions(source.rate_versions)),
    )
    staged = warehouse.staged()
    warehouse.mart.replace(recompute(warehouse, staged, window), window)
    mart = warehouse.mart.read()
    rates = warehouse.current_rates.read()
    results = checkpoint(
        quality.assertions(staged.transactions, rates, mart, expected_mart_rows)
    )
    first_failure = dict(
        results.where("first_failure").select("check_name", "observed").collect()
    )
    if first_failure:
        log.warning("First failed assertion: %s", quality.describe(first_failure))
    return VerificationResult(results, mart.orderBy(*MART_KEY), first_failure)


def create_views(warehouse: Warehouse) -> list[str]:
    """Create the quality and profiling views in the mart's namespace, and return their names."""
    tables = {
        "transactions": warehouse.transactions.name,
        "rate_versions": warehouse.rate_versions.name,
        "current_rates": warehouse.current_rates.name,
        "mart": warehouse.mart.name,
    }
    namespace = warehouse.mart.name.split(".")[0]
    return [_create_view(warehouse.spark, name, tables, namespace) for name in VIEWS]


def create_extract_view(dataset: Dataset, name: str) -> str:
    """Create one of ``VIEWS`` as a temporary view over a folder of extracts."""
    rate_versions = dataset.in_sql("rate_versions")
    tables = {
        "transactions": dataset.in_sql("bank_transactions"),
        "rate_versions": rate_versions,
        "current_rates": f"(SELECT DISTINCT {', '.join(RATE_KEY)} FROM {rate_versions})",
        "mart": dataset.in_sql("prior_metrics"),
    }
    return _create_view(dataset.spark, name, tables)


def _create_view(
    spark: SparkSession,
    name: str,
    tables: Mapping[str, str],
    namespace: str | None = None,
) -> str:
    """Create a view from SQL text, so every query reads the current contents of ``tables``."""
    view_type, full_name = (
        ("VIEW", f"{namespace}.{name}") if namespace else ("TEMPORARY VIEW", name)
    )
    spark.sql(
        f"CREATE OR REPLACE {view_type} {full_name} AS {VIEWS[name].format(**tables)}"
    )
    return full_name

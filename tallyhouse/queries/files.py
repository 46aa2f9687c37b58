"""Queries that ingest source CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import run_concurrently, new_scratch_location
from tallyhouse.functions.dates import Day
from tallyhouse.jobs import batch, load, publish
from tallyhouse.plans.quality import QualityGateError
from tallyhouse.plans.reporting import build_metrics_panel
from tallyhouse.schemas import MART, RATE_RECORDS, RATE_VERSIONS, TRANSACTIONS
from tallyhouse.sources.archive import restore_files
from tallyhouse.sources.csv_files import SourceFiles, read_files
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def _restore_to_scratch(lines: DataFrame) -> str:
    return restore_files(lines, new_scratch_location(lines.sparkSession, "delivery"))


def _restore_source_files(spark: SparkSession, data_dir: str) -> SourceFiles:
    dataset = Dataset(spark, data_dir)
    source_dirs = run_concurrently(
        spark,
        lambda: _restore_to_scratch(dataset.transaction_lines()),
        lambda: _restore_to_scratch(dataset.rate_lines()),
    )
    return SourceFiles(*source_dirs)


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed transaction records as typed rows with their file name and line number."""
    source_dir = _restore_to_scratch(Dataset(spark, data_dir).transaction_lines())
    return (
        read_files(spark, source_dir, TRANSACTIONS)
        .well_formed()
        .drop("source_row_number")
    )


def scan_rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed rate records with row numbers. Malformed records leave numbering gaps."""
    files = read_files(
        spark, _restore_to_scratch(Dataset(spark, data_dir).rate_lines()), RATE_RECORDS
    )
    return files.well_formed().select("file_name", *RATE_VERSIONS.names)


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of each source file to detect schema drift before loading."""
    return _restore_source_files(spark, data_dir).infer_columns(spark)


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that would fail the load and list their invalid fields."""
    return load.quarantine_malformed(
        Warehouse.scratch(spark), _restore_source_files(spark, data_dir)
    )


def load_sources_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid files into staging and return the load status of every file."""
    source_files = _restore_source_files(spark, data_dir)
    return load.load_staging(
        Warehouse.scratch(spark), source_files, strict=False
    ).ledger


def preview_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mart from the source files, or return no rows if the rate join would fan out."""
    try:
        preview = load.preview(spark, _restore_source_files(spark, data_dir))
    except QualityGateError as error:
        log.warning("Preview refused. %s", error)
        return spark.range(0).to(MART)
    return preview.mart


def run_warehouse_batch(
    spark: SparkSession, data_dir: str, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Run the batch end to end and return its summary, checks and profile as name/value rows."""
    warehouse = Warehouse.scratch(spark)
    source_files = _restore_source_files(spark, data_dir)
    summary = batch.run_batch(
        warehouse, source_files, start, end, strict=False, enforce=False
    )
    return build_metrics_panel(spark, summary.figures()).withColumnRenamed(
        "label", "name"
    )


def scheduled_catchup(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = "2024-01-01",
    last_day: Day = "2024-01-14",
) -> DataFrame:
    """Backfill a range of logical dates from the source files and return the mart."""
    warehouse = Warehouse.scratch(spark)
    source_files = _restore_source_files(spark, data_dir)
    batch.backfill(
        warehouse, source_files, first_day, last_day, strict=False, enforce=False
    )
    return warehouse.mart.read()


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch and publish the dashboard if it passes; return headline and refresh panels."""
    warehouse = Warehouse.scratch(spark)
    source_files = _restore_source_files(spark, data_dir)
    summary = batch.run_batch(warehouse, source_files, strict=False, enforce=False)
    publish.publish_panels(warehouse, summary)
    panels = publish.build_summary_panels(warehouse.mart.read(), summary)
    return panels["headline"].union(panels["refresh"])

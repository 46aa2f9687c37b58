"""Publish the dashboard tables and detect stale mart snapshots."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.jobs.batch import BatchSummary
from tallyhouse.operators.compare import differences
from tallyhouse.plans import reporting
from tallyhouse.schemas import MART
from tallyhouse.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

SNAPSHOT = TableSpec("report", "mart_snapshot", MART)


@dataclass(frozen=True)
class SnapshotCheck:
    """Whether the published snapshot is stale, and the rows found on one ``side`` only."""

    is_stale: bool
    differences: DataFrame


def build_summary_panels(
    mart: DataFrame, summary: BatchSummary
) -> dict[str, DataFrame]:
    """Build the dashboard's three summary panels, keyed by table name."""
    spark = mart.sparkSession
    refresh_metrics = {
        "Inclusive window": summary.window,
        "Refreshed mart rows": summary.refreshed_rows,
        "Superseded rates": summary.profile["currencies.superseded_versions"],
    }
    return {
        "headline": reporting.build_kpi_panel(mart),
        "refresh": reporting.build_metrics_panel(spark, refresh_metrics),
        "quality": reporting.build_quality_panel(spark, summary.checks),
    }


def publish_panels(warehouse: Warehouse, summary: BatchSummary) -> None:
    """Publish the dashboard's five panels as tables if the batch passed its quality gate.

    Tables are written to the ``report`` namespace. The mart snapshot is truncated first and
    written last, so a partially published report is detected as stale.
    """
    if not summary.passed:
        log.warning("The batch failed its gate; the report is not published")
        return
    mart = checkpoint(warehouse.mart.read())
    formatted_rows = checkpoint(reporting.format_mart_rows(mart))
    panels = build_summary_panels(mart, summary) | {
        "bar_series": formatted_rows.drop("native_text", "transaction_count"),
        "mart_rows": formatted_rows.drop("percent_of_max"),
    }
    writes = []
    for name, panel in panels.items():
        table = warehouse.table(TableSpec("report", name, panel.schema.toNullable()))
        writes.append(partial(table.replace, panel))
    snapshot = warehouse.table(SNAPSHOT)
    snapshot.truncate()
    run_concurrently(warehouse.spark, *writes)
    snapshot.replace(mart)


def check_snapshot(warehouse: Warehouse, fresh_mart: DataFrame) -> SnapshotCheck:
    """Compare the published snapshot with a fresh mart. A missing snapshot is treated as stale."""
    is_published = warehouse.holds(SNAPSHOT)
    snapshot = warehouse.table(SNAPSHOT).read() if is_published else fresh_mart.limit(0)
    diff = checkpoint(differences(snapshot, fresh_mart, sides=("snapshot", "fresh")))
    is_stale = not (is_published and diff.isEmpty())
    log.info("The published snapshot is %s", "stale" if is_stale else "up to date")
    return SnapshotCheck(is_stale, diff)

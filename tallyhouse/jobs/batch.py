"""End-to-end batch pipeline from CSV files to a validated mart, as a single run or a backfill."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, zeroifnull

from tallyhouse.functions.dates import DateWindow, Day, parse_day
from tallyhouse.jobs.load import load_staging
from tallyhouse.jobs.refresh import (
    EmptyStagingError,
    GatedRefresher,
    Refresh,
    checked_refresh,
    resolve_window,
    store_current_rates,
)
from tallyhouse.plans import quality
from tallyhouse.schemas import COUNT, DATE, TEXT, TIME, schema
from tallyhouse.sources.csv_files import SourceFiles
from tallyhouse.warehouse import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

DAY_OUTCOMES = TableSpec(
    "ops",
    "day_outcomes",
    schema(
        logical_date=DATE,
        state=TEXT,
        refreshed_rows=COUNT,
        failed_checks=TEXT,
        recorded_at=TIME,
    ),
)


@dataclass(frozen=True)
class BatchSummary:
    """Batch row counts and check results. ``window`` is ``None`` if no transaction had a date."""

    transactions_rows: int
    currencies_rows: int
    window: DateWindow | None
    refreshed_rows: int
    mart_rows: int
    checks: dict[str, int]
    profile: dict[str, str | None]

    @property
    def passed(self) -> bool:
        """Whether a window was refreshed and all quality checks passed."""
        return self.window is not None and not any(self.checks.values())

    def figures(self) -> dict[str, object]:
        """Return all metrics as a flat dictionary."""
        return {
            "transactions_rows": self.transactions_rows,
            "currencies_rows": self.currencies_rows,
            "refresh_start": self.window and self.window.start,
            "refresh_end": self.window and self.window.end,
            "refreshed_rows": self.refreshed_rows,
            "mart_rows": self.mart_rows,
            **{f"quality_check.{name}": count for name, count in self.checks.items()},
            **{f"profile.{name}": value for name, value in self.profile.items()},
            "gate": "passed" if self.passed else "failed",
        }


def run_batch(
    warehouse: Warehouse,
    source_files: SourceFiles,
    start: Day | None = None,
    end: Day | None = None,
    strict: bool = True,
    enforce: bool = True,
) -> BatchSummary:
    """Load staging, refresh and validate a date range of the mart, and profile the stored tables.

    ``strict`` is passed to ``load_staging`` and ``enforce`` to ``checked_refresh``. If ``enforce``
    is false, empty staging produces a failed summary instead of raising.
    """
    # Validate the date bounds before loading anything.
    if start:
        DateWindow.of(start, end)
    elif end:
        parse_day(end)
    load_result = load_staging(warehouse, source_files, strict)
    staged = warehouse.staged()
    try:
        window = resolve_window(staged.transactions, start, end)
    except EmptyStagingError:
        if enforce:
            raise
        log.warning("Staging holds no dated transactions; the mart is left as it is")
        rates = store_current_rates(warehouse, staged.rate_versions)
        mart = warehouse.mart.read()
        metrics = (
            None,
            0,
            mart.count(),
            quality.run_checks(staged.transactions, rates, mart),
        )
    else:
        result = checked_refresh(warehouse, window, staged, enforce)
        metrics = (window, result.refreshed_rows, result.mart_rows, result.checks)
    profile = dict(quality.profile(*staged, warehouse.current_rates.read()).collect())
    return BatchSummary(
        load_result.transactions_rows, load_result.currencies_rows, *metrics, profile
    )


def backfill(
    warehouse: Warehouse,
    source_files: SourceFiles,
    start: Day,
    end: Day,
    days_per_window: int = 31,
    strict: bool = True,
    enforce: bool = True,
) -> list[Refresh]:
    """Load the source files and publish every unpublished logical date in the range.

    Dates are independent, so the files are loaded once and consecutive dates are refreshed and
    validated as one window. After each window is written, its outcome is recorded per date in
    ``ops.day_outcomes``. An interrupted backfill therefore resumes at its last window, whose
    refresh is idempotent. Dates published despite failed checks are marked
    ``published_with_faults`` and retried on the next run.
    """
    date_range = DateWindow.of(start, end)
    outcomes_table = warehouse.table(DAY_OUTCOMES)
    published = outcomes_table.read().where(
        date_range.covers("logical_date") & (col("state") == "published")
    )
    published_days = {
        row.logical_date
        for row in published.select("logical_date").distinct().collect()
    }
    windows = _group_consecutive_days(
        [day for day in date_range.days() if day not in published_days], days_per_window
    )
    if not windows:
        return []
    load_staging(warehouse, source_files, strict)
    refresher = GatedRefresher(warehouse, warehouse.staged(), enforce)
    results = []
    for window in windows:
        try:
            result = refresher.refresh(window)
        except quality.QualityGateError as error:
            _record_day_outcomes(outcomes_table, window, error.failures, published=None)
            raise
        _record_day_outcomes(
            outcomes_table, window, quality.failures(result.checks), result.rows
        )
        results.append(result)
    return results


def _group_consecutive_days(days: list[date], max_days: int) -> list[DateWindow]:
    """Group sorted dates into windows of at most ``max_days`` consecutive days."""
    windows: list[DateWindow] = []
    for day in days:
        is_consecutive = windows and day - windows[-1].end == timedelta(days=1)
        if is_consecutive and (day - windows[-1].start).days < max_days:
            windows[-1] = DateWindow(windows[-1].start, day)
        else:
            windows.append(DateWindow(day, day))
    return windows


def _record_day_outcomes(
    outcomes_table: Table,
    window: DateWindow,
    failures: dict[str, int],
    published: DataFrame | None,
) -> None:
    """Record each date in the window as either published, with its row count, or rejected."""
    dates_df = window.calendar(outcomes_table.spark, "date_update")
    state = "refused"
    if published is not None:
        state = "published_with_faults" if failures else "published"
        dates_df = dates_df.join(
            published.groupBy("date_update").count(), "date_update", "left"
        )
    outcomes_table.append(
        dates_df.select(
            col("date_update").alias("logical_date"),
            lit(state).alias("state"),
            (lit(None) if published is None else zeroifnull("count")).alias(
                "refreshed_rows"
            ),
            lit(quality.describe(failures)).alias("failed_checks"),
            localtimestamp().alias("recorded_at"),
        )
    )

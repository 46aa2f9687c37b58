"""Queries over the scheduler's logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateWindow, Day
from tallyhouse.jobs.audit import audit_runs
from tallyhouse.plans import run_logs
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse import Warehouse


def audit_run_completeness(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2024-01-01",
    end: Day = "2024-03-31",
    required_tasks: Sequence[str] = run_logs.DAILY_TASKS,
) -> DataFrame:
    """Find dates without a successful run, and missing or unexpected tasks."""
    dataset = Dataset(spark, data_dir)
    window = DateWindow.of(start, end)
    logs = dataset.job_runs(), dataset.task_attempts()
    return audit_runs(Warehouse.scratch(spark), *logs, window, required_tasks).gaps


def job_completeness(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2024-01-01",
    end: Day = "2024-03-31",
    required_tasks: Sequence[str] = run_logs.DAILY_TASKS,
) -> DataFrame:
    """Return each job's completeness status with its counts of successful tasks and gaps."""
    dataset = Dataset(spark, data_dir)
    window = DateWindow.of(start, end)
    logs = dataset.job_runs(), dataset.task_attempts()
    return audit_runs(Warehouse.scratch(spark), *logs, window, required_tasks).jobs


def plan_backfill_ranges(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2024-01-01",
    end: Day = "2024-03-31",
) -> DataFrame:
    """Merge each job's missing or failed days into contiguous date ranges to backfill."""
    return run_logs.compute_backfill_ranges(
        Dataset(spark, data_dir).job_runs(), DateWindow.of(start, end)
    )


def run_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's mart freshness and number of late days."""
    return run_logs.compute_freshness(Dataset(spark, data_dir).job_runs())


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping runs of the same job, which violate the single-writer rule."""
    return run_logs.find_overlapping_runs(Dataset(spark, data_dir).job_runs())


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, outcomes and durations per job and task."""
    return run_logs.summarize_task_reliability(Dataset(spark, data_dir).task_attempts())

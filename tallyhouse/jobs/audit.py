"""Audit the scheduler logs and persist the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import DateWindow
from tallyhouse.plans import run_logs
from tallyhouse.schemas import COUNT, DATE, FLAG, TEXT, schema
from tallyhouse.warehouse import TableSpec, Warehouse

RUN_GAPS = TableSpec(
    "ops",
    "run_gaps",
    schema(dag_id=TEXT, logical_date=DATE, gap=TEXT, run_id=TEXT, task_id=TEXT),
)
JOB_COMPLETENESS = TableSpec(
    "ops",
    "job_completeness",
    schema(dag_id=TEXT, successful_tasks=COUNT, gaps=COUNT, complete=FLAG),
)


@dataclass(frozen=True)
class AuditResult:
    """Persisted audit results: one row per gap and one completeness status per job."""

    gaps: DataFrame
    jobs: DataFrame


def audit_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    attempts: DataFrame,
    window: DateWindow,
    required_tasks: Sequence[str] = run_logs.DAILY_TASKS,
) -> AuditResult:
    """Check that each job succeeded on every day of ``window`` with exactly the required tasks."""
    gaps_table = warehouse.table(RUN_GAPS)
    jobs_table = warehouse.table(JOB_COMPLETENESS)
    outcomes_df = checkpoint(
        run_logs.compute_task_outcomes(runs, attempts, window, required_tasks)
    )
    gaps_table.replace(run_logs.gaps(runs, outcomes_df, window))
    jobs_table.replace(
        run_logs.summarize_completeness(runs, outcomes_df, gaps_table.read())
    )
    return AuditResult(gaps_table.read(), jobs_table.read())

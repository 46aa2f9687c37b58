"""Audits of the scheduler's logs: gaps, backfill plans, freshness, overlaps and retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import DateWindow, day_of, seconds_between
from tallyhouse.operators.calendar import count_daily_with_zero_fill
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.quantiles import exact_percentiles

RUN_KEY = ["dag_id", "run_id"]

# Scheduler task IDs of the daily job.
DAILY_TASKS = ("load_sources_to_staging", "build_global_metrics_mart")


def _is_successful() -> Column:
    return col("state").eqNullSafe("success")


def find_incomplete_days(runs: DataFrame, window: DateWindow) -> DataFrame:
    """Find each job's days in ``window`` with no successful run, with the run count in ``runs``."""
    daily_counts = count_daily_with_zero_fill(
        runs,
        ["dag_id"],
        "logical_date",
        window,
        runs=lit(True),
        successes=_is_successful(),
    )
    return daily_counts.where(col("successes") == 0).drop("successes")


def compute_task_outcomes(
    runs: DataFrame,
    attempts: DataFrame,
    window: DateWindow,
    required_tasks: Sequence[str] = DAILY_TASKS,
) -> DataFrame:
    """Return one row per required or successful task for each run dated within ``window``."""
    task_key = [*RUN_KEY, "logical_date", "task_id"]
    audited_runs = runs.where(window.covers("logical_date")).select(
        *RUN_KEY, "logical_date"
    )
    expected = audited_runs.withColumn(
        "task_id", explode(lit(list(required_tasks)).cast("array<string>"))
    )
    successes = attempts.where(_is_successful()).select(*RUN_KEY, "task_id").distinct()
    observed = successes.join(audited_runs, RUN_KEY).withColumn("succeeded", lit(True))
    return (
        expected.unionByName(observed, allowMissingColumns=True)
        .groupBy(*task_key)
        .agg((count("succeeded") > 0).alias("succeeded"))
        .withColumn("required", col("task_id").isin(*required_tasks))
    )


def gaps(runs: DataFrame, outcomes: DataFrame, window: DateWindow) -> DataFrame:
    """Find days without a successful run, and missing or unexpected tasks within each run."""
    missing_dates = find_incomplete_days(runs, window).select(
        "dag_id", "logical_date", lit("missing_date").alias("gap")
    )
    gap_type = when(col("required"), "missing_task").otherwise("unexpected_task")
    task_gaps = outcomes.where(col("required") != col("succeeded")).select(
        "dag_id", "logical_date", gap_type.alias("gap"), "run_id", "task_id"
    )
    return missing_dates.unionByName(task_gaps, allowMissingColumns=True)


def summarize_completeness(
    runs: DataFrame, outcomes: DataFrame, detected_gaps: DataFrame
) -> DataFrame:
    """Count successful tasks and gaps per job, and mark jobs with no gaps as ``complete``."""
    facts = (
        runs.select("dag_id", lit("run").alias("fact"))
        .union(outcomes.where("succeeded").select("dag_id", lit("success")))
        .union(detected_gaps.select("dag_id", lit("gap")))
    )
    return (
        facts.groupBy("dag_id")
        .agg(
            count_if(col("fact") == "success").alias("successful_tasks"),
            count_if(col("fact") == "gap").alias("gaps"),
        )
        .withColumn("complete", col("gaps") == 0)
    )


def compute_backfill_ranges(runs: DataFrame, window: DateWindow) -> DataFrame:
    """Merge each job's consecutive incomplete days into inclusive date ranges."""
    job_window = Window.partitionBy("dag_id").orderBy("logical_date")
    # Gaps and islands: date minus row number is constant across consecutive days.
    island_id = unix_date("logical_date") - row_number().over(job_window)
    return (
        find_incomplete_days(runs, window)
        .withColumn("stretch", island_id)
        .groupBy("dag_id", "stretch")
        .agg(
            F.min("logical_date").alias("start_date"),
            F.max("logical_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("runs").alias("unsuccessful_runs"),
        )
        .drop("stretch")
    )


def compute_freshness(runs: DataFrame) -> DataFrame:
    """Compute each job's lag behind the latest logical date and its number of late days.

    A logical date is late if its first successful run ended after the following calendar day.
    """
    latest_date = runs.agg(F.max("logical_date")).scalar()
    daily_completions = runs.groupBy(
        "dag_id", when(_is_successful(), col("logical_date")).alias("day")
    ).agg(F.min("ended_at").alias("first_ended"))
    return (
        daily_completions.groupBy("dag_id")
        .agg(
            F.max("day").alias("last_success_date"),
            count("day").alias("successful_days"),
            count_if(datediff(day_of("first_ended"), "day") > 1).alias("late_days"),
        )
        .withColumn("days_behind", datediff(latest_date, "last_success_date"))
        .select(
            "dag_id", "last_success_date", "days_behind", "successful_days", "late_days"
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs of the same job were still active.

    Uses a sweep line over each job's start and end events to avoid a self-join. The forward
    pass counts active runs, and the backward pass finds the oldest run that is still active.
    """

    def build_event(ts: Column, is_start: bool) -> Column:
        return struct(
            ts.isNull().alias("never"), ts.alias("at"), lit(is_start).alias("starts")
        )

    start = col("started_at")
    end = col("ended_at")
    is_start_event = col("starts")
    has_duration = end.isNull() | (end > start)
    events = filter_not_null(runs, "started_at").select(
        *RUN_KEY,
        start,
        has_duration.cast("int").alias("weight"),
        inline(array(build_event(start, True), build_event(end, False))),
    )
    weight = col("weight")
    return (
        OrderedGroups.of(events, ["dag_id"], ["never", "at", "starts", "run_id"])
        .running_sum(running=when(is_start_event, weight).otherwise(-weight))
        .reversed()
        .running_min(oldest=when(~is_start_event, struct(start, "run_id")))
        .to_frame()
        .where(is_start_event & (col("running") > weight))
        .select(
            *RUN_KEY,
            start,
            (col("running") - weight).alias("active_runs"),
            col("oldest.run_id").alias("oldest_active_run_id"),
        )
    )


def summarize_task_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize retries, final outcomes and durations per job and task."""
    task_key = ["dag_id", "task_id"]
    duration = when(_is_successful(), seconds_between("started_at", "ended_at"))
    final_attempts = checkpoint(
        attempts.groupBy(*task_key, "run_id")
        .agg(
            count("*").alias("attempts"),
            max_by(_is_successful(), "try_number").alias("succeeded"),
            max_by(duration, "try_number").alias("seconds"),
        )
        .drop("run_id")
    )
    counts = final_attempts.groupBy(*task_key).agg(
        count("*").alias("run_count"),
        F.sum("attempts").alias("attempt_count"),
        count_if(col("attempts") > 1).alias("retried_runs"),
        count_if("succeeded").alias("succeeded_runs"),
    )
    durations = exact_percentiles(
        final_attempts, task_key, "seconds", {"median_seconds": 50, "max_seconds": 100}
    )
    return counts.join(durations.drop("value_count"), task_key, "left")

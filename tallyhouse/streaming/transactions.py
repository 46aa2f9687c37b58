"""Row-level jobs on the transaction and CDC streams, backed by tables instead of a state store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    rank,
    row_number,
    struct,
    window,
    xxhash64,
)

from tallyhouse.cluster import (
    checkpoint,
    materialize,
    short_lived_scratch,
    shuffles_sized_for,
)
from tallyhouse.functions.dates import day_of, seconds_between
from tallyhouse.jobs.changes import merge_changes
from tallyhouse.operators.keys import join_null_safe, filter_not_null
from tallyhouse.operators.skew import is_broadcastable, lookup_join
from tallyhouse.plans.accounts import ACCOUNT_COLUMN
from tallyhouse.plans.mart import collect_distinct_dates, with_transaction_date
from tallyhouse.schemas import COUNT, DATE, TEXT, TIME, TRANSACTIONS, schema
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.warehouse import TableSpec, Warehouse

SLOT_DURATION = timedelta(minutes=5)
COUNTER_COLUMNS = ["transaction_count", "declined_count"]

# Per-batch counts for each account and five-minute slot. A replayed batch appends duplicate rows.
SLOT_COUNTS = TableSpec(
    "ops",
    "account_slot_counts",
    schema(
        account_number_from=TEXT,
        slot_start=TIME,
        batch_id=COUNT,
        transaction_count=COUNT,
        declined_count=COUNT,
        date_update=DATE,
    ),
    partition="date_update",
    day_from="slot_start",
)
VELOCITY_ALERTS = TableSpec(
    "ops",
    "velocity_alerts",
    schema(
        account_number_from=TEXT,
        window_start=TIME,
        transaction_count=COUNT,
        declined_count=COUNT,
        date_update=DATE,
    ),
    partition="date_update",
    day_from="window_start",
)


def drop_redeliveries(warehouse: Warehouse, transactions: DataFrame) -> StreamJob:
    """Deduplicate incoming transactions and append those that are not already staged.

    A duplicate has the same date as its original, so each batch is compared only with its own
    date partitions, however late it arrives. Hashes are compared first: rows with a unique hash
    are new, and only the remaining rows are compared on all columns.
    """
    staging = warehouse.transactions
    columns = TRANSACTIONS.names
    digest = xxhash64(*columns).alias("digest")

    def stage_batch(batch_df: DataFrame, _batch_id: int) -> None:
        staging.recover()
        incoming_df = materialize(batch_df.select(*columns), "arrived").select(
            *columns, digest
        )
        partitions_df = staging.read().where(
            staging.in_partitions(
                collect_distinct_dates(with_transaction_date(incoming_df))
            )
        )
        staged_df = partitions_df.select(*columns, digest)
        with shuffles_sized_for(
            batch_df.sparkSession, incoming_df.union(staged_df).count()
        ):
            staging.append(_deduplicate_against_staged(incoming_df, staged_df))

    return _build_foreach_batch_job(
        warehouse, "first_deliveries", transactions, stage_batch
    )


def _deduplicate_against_staged(
    incoming_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Return distinct incoming rows that are not yet staged. Both inputs need a ``digest``."""
    duplicate_digests_df = materialize(
        _find_duplicate_digests(incoming_df, staged_df), "repeated"
    )
    candidates_df, existing_df = (
        lookup_join(df, duplicate_digests_df, ["digest"], "left_semi").distinct()
        for df in (incoming_df, staged_df)
    )
    unmatched_df = materialize(
        join_null_safe(candidates_df, existing_df, incoming_df.columns, "left_anti"),
        "cleared",
    )
    return lookup_join(
        incoming_df, duplicate_digests_df, ["digest"], "left_anti"
    ).unionByName(unmatched_df)


def _find_duplicate_digests(incoming_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return incoming digests shared with another row in either input, shuffling only digests."""
    incoming_digests_df = incoming_df.select("digest")
    staged_digests_df = staged_df.select("digest")
    if is_broadcastable(incoming_digests_df):
        staged_digests_df = staged_digests_df.join(
            broadcast(incoming_digests_df), "digest", "left_semi"
        )
    return (
        incoming_digests_df.withColumn("is_new", lit(True))
        .union(staged_digests_df.withColumn("is_new", lit(False)))
        .groupBy("digest")
        .agg((bool_or("is_new") & (count("*") > 1)).alias("is_repeated"))
        .where("is_repeated")
        .select("digest")
    )


def apply_change_stream(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
    """Merge a CDC stream into the staged transactions. Changes may arrive out of order."""
    warehouse.ensure_tables()
    return _build_foreach_batch_job(
        warehouse,
        "changes",
        changes,
        lambda batch_df, _batch_id: merge_changes(warehouse, batch_df),
    )


def alert_on_bursts(
    warehouse: Warehouse, transactions: DataFrame, min_count: int = 5
) -> StreamJob:
    """Upsert an alert per account and ten-minute window with at least ``min_count`` transactions.

    Each sliding window spans two five-minute slots. A batch appends its slot counts and recomputes
    only the affected windows. Counts never decrease, so alerts are never retracted.
    """
    slots_table = warehouse.table(SLOT_COUNTS)
    alerts_table = warehouse.table(VELOCITY_ALERTS)
    slot_start = col("slot_start")
    alert_key = [ACCOUNT_COLUMN, "window_start"]
    lower_bound = col("first_slot") - SLOT_DURATION
    upper_bound = col("last_slot") + SLOT_DURATION
    affected_dates = explode(
        array(lower_bound, "first_slot", upper_bound).cast("array<date>")
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        slot_counts_df = materialize(
            _count_by_slot(batch_df).withColumn("batch_id", lit(batch_id)), "slots"
        )
        ranges_df = checkpoint(_compute_slot_ranges(slot_counts_df))
        day_ranges_df = ranges_df.where("is_day")
        account_ranges_df = ranges_df.where("NOT is_day").select(
            ACCOUNT_COLUMN, "first_slot", "last_slot"
        )
        row_counts_by_day = dict(day_ranges_df.select("date_update", "count").collect())
        slots_table.append(slot_counts_df, row_counts=row_counts_by_day)
        partition_filter = slots_table.in_partitions(
            collect_distinct_dates(
                day_ranges_df.select(affected_dates.alias("date_update"))
            )
        )
        with shuffles_sized_for(warehouse.spark, sum(row_counts_by_day.values())):
            history_df = (
                lookup_join(
                    slots_table.read().where(partition_filter),
                    account_ranges_df,
                    [ACCOUNT_COLUMN],
                    "inner",
                )
                .where(slot_start.between(lower_bound, upper_bound))
                .select(ACCOUNT_COLUMN, "slot_start", "batch_id", *COUNTER_COLUMNS)
            )
            bursts_df = _compute_window_counts(history_df, batch_id).where(
                col("transaction_count") >= min_count
            )
            alerts_table.upsert(bursts_df.distinct(), alert_key)

    return _build_foreach_batch_job(
        warehouse, "velocity_alerts", transactions, update_alerts
    )


def _count_by_slot(transactions: DataFrame) -> DataFrame:
    return (
        filter_not_null(transactions, ACCOUNT_COLUMN, "transaction_dt")
        .withColumn(
            "slot_start",
            window("transaction_dt", f"{SLOT_DURATION.seconds} seconds")["start"],
        )
        .groupBy(ACCOUNT_COLUMN, "slot_start")
        .agg(
            count("*").alias("transaction_count"),
            count_if(col("status") == "declined").alias("declined_count"),
        )
    )


def _compute_slot_ranges(slot_counts_df: DataFrame) -> DataFrame:
    """Compute the first slot, last slot and row count per account and per day in a single pass."""
    return (
        slot_counts_df.withColumn("date_update", day_of("slot_start"))
        .groupingSets(
            [[ACCOUNT_COLUMN], ["date_update"]], ACCOUNT_COLUMN, "date_update"
        )
        .agg(
            F.min("slot_start").alias("first_slot"),
            F.max("slot_start").alias("last_slot"),
            count("*").alias("count"),
            (grouping(ACCOUNT_COLUMN) == 1).alias("is_day"),
        )
    )


def _compute_window_counts(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute counts for the two sliding windows that contain each slot in the batch.

    Adjacent slots produce duplicate windows. Slots are shuffled once, by account and day, to
    spread skewed accounts across tasks. A window is assigned to its start date, so each day's
    first slot is also included in the previous day's partition.
    """
    slot_start = col("slot_start")
    window_dates = array_distinct(
        array(slot_start - SLOT_DURATION, slot_start).cast("array<date>")
    )
    account_day_window = Window.partitionBy(ACCOUNT_COLUMN, "day")
    dedup_window = account_day_window.orderBy("second", "batch_id", *COUNTER_COLUMNS)
    is_replayed = row_number().over(dedup_window) > rank().over(dedup_window)

    def aggregate_window(offset_seconds: int) -> Column:
        window_frame = account_day_window.orderBy("second").rangeBetween(
            offset_seconds, offset_seconds + SLOT_DURATION.seconds
        )
        counts = (
            F.sum(name).over(window_frame).alias(name) for name in COUNTER_COLUMNS
        )
        return struct(
            (slot_start + timedelta(seconds=offset_seconds)).alias("window_start"),
            *counts,
        )

    return (
        history_df.withColumn("day", explode(window_dates))
        .withColumn("midnight", col("day").cast(TIME))
        .withColumn("second", seconds_between("midnight", "slot_start"))
        .withColumn("is_replayed", is_replayed)
        .where("NOT is_replayed")
        .withColumn(
            "windows",
            array(aggregate_window(-SLOT_DURATION.seconds), aggregate_window(0)),
        )
        .where(col("batch_id") == batch_id)
        .select(ACCOUNT_COLUMN, "day", inline("windows"))
        .where(day_of("window_start") == col("day"))
        .drop("day")
    )


def _build_foreach_batch_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
) -> StreamJob:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            batch_handler(batch_df, batch_id)

    return StreamJob(
        warehouse,
        name,
        stream_df.writeStream.foreachBatch(process_batch),
        keeps_state=False,
    )

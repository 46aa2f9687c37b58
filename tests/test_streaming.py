"""Test stream recovery from a crash between write and commit, followed by late-arriving rows."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhouse import schemas
from tallyhouse.cluster import checkpoint
from tallyhouse.operators.skew import BROADCAST_MAX_BYTES_CONF
from tallyhouse.plans.rates import get_current_usd_rates
from tallyhouse.streaming import files, metrics, rates, transactions
from tallyhouse.streaming.replay import ReplayedDataset
from tallyhouse.streaming.runner import MAX_BATCH_BYTES_CONF
from tests.support import (
    MART_ROWS,
    PAYMENTS,
    RATE_VERSION_ROWS,
    make_arrow_table,
    assert_rows,
    make_change,
    payment,
    count_rows_read,
    staged,
    make_rate_version,
    make_withdrawal,
)


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / filename)


def read_staged_payments(warehouse):
    return warehouse.transactions.read().select(*schemas.TRANSACTIONS.names)


@pytest.fixture
def payments(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "payments", schemas.TRANSACTIONS)


@pytest.fixture
def versions(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "versions", schemas.RATE_VERSIONS)


@pytest.fixture
def run_and_crash(monkeypatch):
    """Run a job and crash it between write and commit, so the next run replays the micro-batch."""
    original_insert_into = DataFrameWriter.insertInto

    def write_and_crash(*args, **kwargs):
        original_insert_into(*args, **kwargs)
        raise InterruptedError

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "insertInto", write_and_crash)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.run()

    return run


def test_late_rate_restates_daily_metrics(warehouse, payments, versions, run_and_crash):
    job = metrics.maintain_restated_metrics(warehouse, payments.stream, versions.stream)
    payments.send(*PAYMENTS)
    versions.send(RATE_VERSION_ROWS[2])
    run_and_crash(job)
    table = warehouse.table(metrics.RESTATED_METRICS)
    assert_rows(table.read().select("amount_usd_total"), [(None,), (None,), ("102",)])
    versions.send(*RATE_VERSION_ROWS)
    job.run()
    assert_rows(
        table.read(),
        [(*row, version_id) for row, version_id in zip(MART_ROWS, (1, 2, 4))],
    )


def test_quality_counters_do_not_double_count_on_replay(
    spark, warehouse, payments, run_and_crash
):
    static_rates_df = checkpoint(get_current_usd_rates(staged(spark).rate_versions))
    job = metrics.maintain_quality_counters(warehouse, payments.stream, static_rates_df)
    payments.send(PAYMENTS[0], payment("undated", None, None))
    run_and_crash(job)
    payments.send(payment(None, "-1", "2024-05-01 08:59:59", currency=392))
    job.run()
    assert_rows(
        warehouse.table(metrics.QUALITY_COUNTERS).read(),
        [("2024-05-01 08:00:00", 2, 1, 0, 1, 1), (None, 1, 0, 1, 0, 1)],
    )


def test_older_rate_version_does_not_overwrite_newer(
    warehouse, versions, run_and_crash
):
    job = rates.maintain_current_rates(warehouse, versions.stream)
    versions.send(*RATE_VERSION_ROWS[:2])
    run_and_crash(job)
    versions.send(RATE_VERSION_ROWS[2])
    job.run()
    assert_rows(
        warehouse.current_rates.read(),
        [(*RATE_VERSION_ROWS[0], 1), (*RATE_VERSION_ROWS[1], 2)],
    )


def test_late_rate_version_shortens_feed_gap(warehouse, versions, run_and_crash):
    job = rates.monitor_rate_feed_gaps(warehouse, versions.stream)
    versions.send(
        *(
            make_rate_version(day, 978, None, "1", f"2024-05-0{day} 06:00:00")
            for day in (1, 4)
        )
    )
    run_and_crash(job)
    versions.send(make_rate_version(9, 978, None, "1", "2024-05-02 06:00:00"))
    job.run()
    assert_rows(
        warehouse.table(rates.RATE_FEED_GAPS).read(),
        [(978, 840, "2024-05-02 06:00:00", "2024-05-04 06:00:00", 2 * 86400)],
    )


def test_deduplicates_redelivered_rows_after_restart(
    warehouse, payments, run_and_crash
):
    null_id_payment = payment(None, None, None)
    payments.send(*PAYMENTS[2:], null_id_payment, null_id_payment)
    run_and_crash(transactions.drop_redeliveries(warehouse, payments.stream))
    for _ in range(2):
        payments.send(*PAYMENTS, null_id_payment)
        transactions.drop_redeliveries(warehouse, payments.stream).run()
    assert_rows(read_staged_payments(warehouse), [*PAYMENTS, null_id_payment])


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by the session's tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_deduplication_shuffles_new_rows_only_on_write(
    spark, warehouse, payments, configure
):
    configure(BROADCAST_MAX_BYTES_CONF, 1000)
    # Use long, incompressible account values so that full rows dominate the shuffle size.
    accounts = [Random(n).randbytes(2000).hex() for n in range(400)]
    rows = [
        payment("p", "1", "2024-05-01 08:00:00", account=account)
        for account in accounts
    ]
    job = transactions.drop_redeliveries(warehouse, payments.stream)
    payments.send(*rows[:200])
    job.run()
    bytes_before = get_shuffle_write_bytes(spark)
    payments.send(*rows[199:], rows[-1])
    job.run()
    assert (
        0.5
        < (get_shuffle_write_bytes(spark) - bytes_before)
        / sum(map(len, accounts[200:]))
        < 1.5
    )
    assert_rows(read_staged_payments(warehouse), rows)


def test_deduplication_preserves_distinct_rows_on_hash_collision(
    warehouse, payments, either_size
):
    # Spark's hash function skips nulls, so these rows collide.
    rows = [
        payment("x", "1", None, account=None),
        payment(None, "1", None, account="x"),
    ]
    for batch in (rows[:1], rows * 2):
        payments.send(*batch)
        transactions.drop_redeliveries(warehouse, payments.stream).run()
    assert_rows(read_staged_payments(warehouse), rows)


def test_only_newer_change_restores_deleted_row(
    spark, warehouse, tmp_path, run_and_crash
):
    change_feed = FileStreamSource(
        spark, tmp_path / "changes", schemas.TRANSACTION_CHANGES
    )
    job = transactions.apply_change_stream(warehouse, change_feed.stream)
    change_feed.send(
        make_withdrawal(5, "p1"), make_withdrawal(6, "p2"), make_change(7, PAYMENTS[3])
    )
    run_and_crash(job)
    change_feed.send(
        make_change(1, PAYMENTS[0]),
        make_change(8, PAYMENTS[1]),
        make_withdrawal(9, "p4"),
    )
    job.run()
    assert_rows(
        warehouse.transactions.read().select("operation_id", "change_id"), [("p2", 8)]
    )


def test_detects_burst_across_batches(warehouse, payments, run_and_crash):
    job = transactions.alert_on_bursts(warehouse, payments.stream)
    payments.send(*[payment("p", "1", "2024-05-01 00:04:59")] * 4, PAYMENTS[3])
    run_and_crash(job)
    payments.send(payment("q", "1", "2024-05-01 00:05:00", status="declined"))
    job.run()
    assert_rows(
        warehouse.table(transactions.VELOCITY_ALERTS).read().drop("date_update"),
        [("ann", "2024-05-01 00:00:00", 5, 1)],
    )


def test_detects_burst_across_midnight(warehouse, payments):
    job = transactions.alert_on_bursts(warehouse, payments.stream)
    for event_time in (
        "2024-03-10 00:00:00",
        "2024-03-09 23:59:00",
        "2024-03-10 00:04:00",
    ):
        payments.send(*[payment("p", "1", event_time)] * 2)
        job.run()
    assert_rows(
        warehouse.table(transactions.VELOCITY_ALERTS).read().drop("date_update"),
        [("ann", "2024-03-09 23:55:00", 6, 0)],
    )


def test_burst_alerts_match_reference_counts_on_edge_cases(
    warehouse, payments, run_and_crash, either_size
):
    # Cover time slots around two midnights and the DST gap in the session time zone.
    base_times = [
        datetime(2024, 3, 9, 23, 45),
        datetime(2024, 3, 10, 1, 45),
        datetime(2024, 3, 11),
    ]
    event_times = [
        base_time + timedelta(minutes=n)
        for base_time in base_times
        for n in range(-10, 25, 3)
    ]
    rng = Random(1)
    choices = (
        [*event_times, None],
        ["ann", "Ann", "", None],
        ["declined", "settled", None],
    )
    samples = [tuple(map(rng.choice, choices)) for _ in range(200)]
    rows = [
        payment("p", "1", event_time, account=account, status=status)
        for event_time, account, status in samples
    ]
    job = transactions.alert_on_bursts(warehouse, payments.stream)
    payments.send(*rows[:120])
    run_and_crash(job)
    for batch in (rows[120:197], [payment(None, None, None)], rows[197:]):
        payments.send(*batch)
        job.run()
    counts, declined_counts = Counter(), Counter()
    for event_time, account, status in samples:
        for offset_minutes in (0, 5) if event_time and account is not None else ():
            window_key = account, event_time - timedelta(
                minutes=event_time.minute % 5 + offset_minutes
            )
            counts[window_key] += 1
            declined_counts[window_key] += status == "declined"
    assert_rows(
        warehouse.table(transactions.VELOCITY_ALERTS).read().drop("date_update"),
        [
            (*window_key, count, declined_counts[window_key])
            for window_key, count in counts.items()
            if count >= 5
        ],
    )


def test_later_batch_preserves_alert_counts_in_adjacent_window(warehouse, payments):
    job = transactions.alert_on_bursts(warehouse, payments.stream)
    burst_times = ["2024-05-03 23:59:00", *["2024-05-04 00:01:00"] * 5]
    for event_times in (burst_times, ["2024-05-01 12:00:00", "2024-05-04 00:05:00"]):
        payments.send(*(payment("p", "1", event_time) for event_time in event_times))
        job.run()
    assert_rows(
        warehouse.table(transactions.VELOCITY_ALERTS).read().drop("date_update"),
        [("ann", "2024-05-03 23:55:00", 6, 0), ("ann", "2024-05-04 00:00:00", 6, 0)],
    )


def test_burst_detection_scans_batch_four_times(spark, warehouse, payments):
    event_times = [
        datetime(2024, 5, 1) + n * transactions.SLOT_DURATION for n in range(400)
    ]
    payments.send(*(payment("p", "1", event_time) for event_time in event_times))
    job = transactions.alert_on_bursts(warehouse, payments.stream)
    assert count_rows_read(spark, job.run) == 4 * len(event_times)


@pytest.mark.parametrize(
    "job", [transactions.drop_redeliveries, transactions.alert_on_bursts]
)
def test_transaction_streams_do_not_use_state_store(warehouse, payments, tmp_path, job):
    payments.send(*PAYMENTS)
    job(warehouse, payments.stream).run()
    assert list(tmp_path.glob("*/_streams/*/commits/0"))
    assert not list(tmp_path.glob("*/_streams/*/state"))


@pytest.mark.parametrize(
    "file_count, limit, batches", [(1, 99999, 3), (6, 99999, 3), (6, 1, 6)]
)
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, tmp_path, configure, file_count, limit, batches
):
    configure(MAX_BATCH_BYTES_CONF, limit)
    transactions_df = staged(spark, PAYMENTS * 30).transactions
    transactions_df.repartition(file_count).write.parquet(
        str(tmp_path / "bank_transactions.parquet")
    )
    writer = (
        ReplayedDataset(spark, str(tmp_path)).transactions().writeStream.format("noop")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, 120)

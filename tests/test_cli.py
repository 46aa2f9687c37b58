"""Tests for the CLI commands, following typical operator workflows."""

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.jobs.extracts import EXTRACT_CHANGES
from tests.support import (
    MART_ROWS,
    PAYMENTS,
    make_arrow_table,
    assert_rows,
    write_source_files,
    payment,
    make_withdrawal,
    write_csv,
)

DAYS_ARGS = ["--days", "2024-05-01", "2024-05-02"]


@pytest.fixture
def run(spark, warehouse, capsys):
    """Run a command against the test warehouse, assert its exit status and return its output."""

    def run_command(command, *options, status=0):
        warehouse_args = [
            "--warehouse",
            warehouse.location,
            "--prefix",
            warehouse.prefix,
        ]
        assert main([command, *warehouse_args, *map(str, options)], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def sources(output_dir, payments=PAYMENTS):
    files = write_source_files(output_dir, payments)
    return ["--transactions", files.transactions, "--rates", files.rates]


def parquet(path, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), path)
    return path


def test_report_is_stale_after_merge(run, tmp_path):
    assert "Total USD equivalent=$413.15" in run("report", *sources(tmp_path))
    assert "up to date" in run("check-report")
    changes_path = parquet(
        tmp_path / "changes", [make_withdrawal(1, "p4")], schemas.TRANSACTION_CHANGES
    )
    assert "refreshed_days=1" in run("merge", "--changes", changes_path)
    assert "snapshot\t2024-05-02" in run("check-report", status=1)
    assert "exported_rows=3" in run("export")
    assert "2024-05-01\t1\t1" in run("compact")
    run("purge", *DAYS_ARGS)
    assert "no dated transactions" in run("refresh", status=1)


def test_failed_quality_gate_sets_exit_status(run, tmp_path):
    source_args = sources(
        tmp_path, [*PAYMENTS, payment("refund", "-1", "2024-05-02 10:00:00")]
    )
    assert "negative_amounts=1" in run("run", *source_args, status=1)
    assert "negative_amount=1\npublished=4" in run("publish-clean")
    assert "mart_rows=3" in run(
        "refresh", "--start", "2024-05-02", "--no-gate", status=1
    )
    assert "2024-05-02\t1\t1\t2\t199" in run("backfill", *DAYS_ARGS)
    run("purge", "--days", "2024-05-02", "2024-05-01", status=2)


def test_refresh_builds_mart_from_ingested_files(run, warehouse, tmp_path):
    write_csv(tmp_path / "landing" / "a.csv", PAYMENTS, schemas.TRANSACTIONS)
    run("ingest", "--transactions", tmp_path / "landing")
    assert "currencies_rows=4" in run(
        "load-rates", "--rates", write_source_files(tmp_path).rates
    )
    run("refresh")
    assert_rows(warehouse.mart.read(), MART_ROWS)


def test_diff_writes_change_table_from_two_extracts(run, warehouse, tmp_path):
    updated_row = payment("p2", "21", PAYMENTS[1][-1])
    inserted_row = payment(None, "1", None)
    old_path = parquet(tmp_path / "old", PAYMENTS, schemas.TRANSACTIONS)
    rows = [PAYMENTS[0], updated_row, PAYMENTS[2], PAYMENTS[2], inserted_row]
    new_path = parquet(tmp_path / "new", rows, schemas.TRANSACTIONS)
    assert "deleted=1\ninserted=1\nupdated=2" in run(
        "diff", "--extracts", old_path, new_path
    )
    expected = [(*inserted_row, "inserted"), ("p4", *[None] * 7, "deleted")]
    expected += [(*row, "updated") for row in rows[1:4]]
    assert_rows(warehouse.table(EXTRACT_CHANGES).read(), expected)


def test_verify_prints_mart_rows(run, tmp_path):
    assert "978\t85.0000\t92.6500" in run(
        "verify", *sources(tmp_path), *DAYS_ARGS, "--expected-rows", 3
    )


def test_preview_does_not_require_warehouse(spark, tmp_path, capsys):
    assert main(["preview", *sources(tmp_path)], spark) == 0
    assert "transaction_records=4" in capsys.readouterr().out


def test_inspect_and_quarantine_report_malformed_amount(spark, run, tmp_path, capsys):
    # The amount is intentionally malformed.
    source_args = sources(tmp_path, [payment("p1", "n/a", None)])
    assert main(["inspect", *source_args], spark) == 0
    assert "amount\t1\t0\ttext" in capsys.readouterr().out
    assert "malformed_records=1" in run("quarantine", *source_args, status=1)


def test_audit_accepts_days_and_tasks_options(run, tmp_path):
    runs = [("job", "r1", "2024-05-01", "success", None, None)]
    attempts = [("job", "r1", "load", 1, "success", None, None)]
    audit_args = [
        *("--runs", parquet(tmp_path / "runs", runs, schemas.JOB_RUNS)),
        *(
            "--attempts",
            parquet(tmp_path / "attempts", attempts, schemas.TASK_ATTEMPTS),
        ),
        *("--tasks", "load"),
    ]
    assert "job\t1\t0\tTrue" in run(
        "audit", *audit_args, "--days", "2024-05-01", "2024-05-01"
    )
    assert "job\t1\t1\tFalse" in run("audit", *audit_args, *DAYS_ARGS, status=1)

"""Command-line interface for schedulers and operators: ``python -m tallyhouse COMMAND``.

Commands print their metrics as ``name=value`` lines. The exit status is 1 if data was rejected
or a check failed, and 2 for invalid arguments.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.dates import DateWindow
from tallyhouse.jobs import (
    audit,
    batch,
    changes,
    cleanse,
    export,
    extracts,
    load,
    maintenance,
    publish,
    refresh,
    verify,
)
from tallyhouse.plans import quality
from tallyhouse.plans.mart import compute_daily_metrics
from tallyhouse.plans.rates import current_rates
from tallyhouse.plans.run_logs import DAILY_TASKS
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import SourceFiles
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.dataset import MartInputs
from tallyhouse.streaming.files import ingest_files
from tallyhouse.warehouse import Warehouse

Arguments = argparse.Namespace

OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "folder that holds the warehouse's tables",
    },
    "--prefix": {"default": "", "help": "put before each namespace in the catalog"},
    "--staging-schema": {
        "default": "staging",
        "help": "namespace of the staging tables",
    },
    "--dwh-schema": {"default": "dwh", "help": "namespace of the mart"},
    "--transactions": {
        "required": True,
        "help": "transaction CSV file, folder or glob",
    },
    "--rates": {"required": True, "help": "rate CSV file, folder or glob"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--extracts": {"nargs": 2, "required": True, "help": "old and new Parquet extract"},
    "--start": {"type": date.fromisoformat, "help": "first day; alone, the only day"},
    "--end": {"type": date.fromisoformat, "help": "last day"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "help": "first and last",
    },
    "--skip-bad-files": {
        "action": "store_true",
        "help": "leave faulty files out; do not abort",
    },
    "--no-gate": {
        "action": "store_true",
        "help": "publish the mart even if checks fail",
    },
    "--quote": {
        "type": int,
        "help": "use only rates quoted in this currency, such as 840",
    },
    "--expected-rows": {
        "type": int,
        "required": True,
        "help": "the size the mart must have",
    },
    "--changes": {"required": True, "help": "Parquet table of transaction changes"},
    "--runs": {"required": True, "help": "Parquet table of the scheduler's runs"},
    "--attempts": {
        "required": True,
        "help": "Parquet table of the scheduler's task attempts",
    },
    "--tasks": {
        "nargs": "+",
        "default": DAILY_TASKS,
        "help": "tasks that each run requires",
    },
    "--table": {
        "default": "transactions",
        "help": "target table in the external database",
    },
}
WAREHOUSE_OPTIONS = ("--warehouse", "--prefix", "--staging-schema", "--dwh-schema")
DELIVERY_OPTIONS = ("--transactions", "--rates", "--multiline")
DATE_RANGE_OPTIONS = ("--start", "--end")


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.prefix, args.staging_schema, args.dwh_schema
    )


def _build_delivery(args: Arguments) -> SourceFiles:
    return SourceFiles(args.transactions, args.rates, args.multiline)


def _print_metrics(metrics: Mapping[str, object]) -> None:
    for name, value in metrics.items():
        print(f"{name}={value}")


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def run_command(spark: SparkSession, args: Arguments) -> bool:
    """Load the files, refresh and validate the mart, and profile the tables."""
    warehouse = _build_warehouse(spark, args)
    summary = batch.run_batch(
        warehouse,
        _build_delivery(args),
        args.start,
        args.end,
        not args.skip_bad_files,
        not args.no_gate,
    )
    verify.create_views(warehouse)
    _print_metrics(summary.figures())
    return summary.passed


def load_command(spark: SparkSession, args: Arguments) -> bool:
    """Validate the files and overwrite both staging tables."""
    result = load.load_staging(
        _build_warehouse(spark, args), _build_delivery(args), not args.skip_bad_files
    )
    _print_metrics(
        {
            "transactions_rows": result.transactions_rows,
            "currencies_rows": result.currencies_rows,
        }
    )
    if args.skip_bad_files:
        _print_rows(result.ledger.where("NOT accepted"))
    return True


def load_records_command(spark: SparkSession, args: Arguments) -> bool:
    """Overwrite the staged transactions with well-formed records and quarantine malformed ones."""
    warehouse = _build_warehouse(spark, args)
    load.load_well_formed(warehouse, args.transactions, args.multiline)
    _print_metrics({"transactions_rows": warehouse.transactions.read().count()})
    _print_metrics(
        {"malformed_records": warehouse.table(load.MALFORMED_RECORDS).read().count()}
    )
    return True


def load_rates_command(spark: SparkSession, args: Arguments) -> bool:
    """Validate the rate files and overwrite the staged rates, leaving transactions unchanged."""
    warehouse = _build_warehouse(spark, args)
    load.load_rates(warehouse, args.rates, args.multiline)
    _print_metrics({"currencies_rows": warehouse.rate_versions.read().count()})
    return True


def diff_command(spark: SparkSession, args: Arguments) -> bool:
    """Compare two full extracts and write the changed operations to a change table."""
    diff_df = extracts.diff_extracts(_build_warehouse(spark, args), *args.extracts)
    _print_metrics(dict(diff_df.groupBy("change").count().orderBy("change").collect()))
    return True


def refresh_command(spark: SparkSession, args: Arguments) -> bool:
    """Refresh and validate a date range of the mart from the existing staging data."""
    warehouse = _build_warehouse(spark, args)
    window = refresh.resolve_window(warehouse.transactions.read(), args.start, args.end)
    result = refresh.checked_refresh(
        warehouse, window, enforce=not args.no_gate, quote=args.quote
    )
    _print_metrics(
        {
            "window": window,
            "refreshed_rows": result.refreshed_rows,
            "mart_rows": result.mart_rows,
        }
    )
    _print_metrics(result.checks)
    return result.passed


def catch_up_command(spark: SparkSession, args: Arguments) -> bool:
    """Load the files and publish any logical dates that are not yet published."""
    results = batch.backfill(
        _build_warehouse(spark, args),
        _build_delivery(args),
        *args.days,
        strict=not args.skip_bad_files,
        enforce=not args.no_gate,
    )
    _print_metrics(
        {
            f"refreshed_rows[{result.window}]": result.refreshed_rows
            for result in results
        }
    )
    return all(result.passed for result in results)


def backfill_command(spark: SparkSession, args: Arguments) -> bool:
    """Backfill a historical date range of the mart and list removals and additions per day."""
    warehouse = _build_warehouse(spark, args)
    window = DateWindow(*args.days)
    _print_rows(refresh.backfill(warehouse, window).orderBy("logical_date"))
    return True


def restate_command(spark: SparkSession, args: Arguments) -> bool:
    """Refresh the mart dates made stale by late-arriving or corrected rates."""
    _print_metrics(
        {"refreshed_days": len(refresh.restate(_build_warehouse(spark, args)))}
    )
    return True


def preview_command(spark: SparkSession, args: Arguments) -> bool:
    """Compute and print the mart directly from the files, without a warehouse."""
    result = load.preview(spark, _build_delivery(args))
    _print_metrics(
        {
            "transaction_records": result.transaction_records,
            "rate_records": result.rate_records,
        }
    )
    _print_rows(result.mart.orderBy(*schemas.MART_KEY))
    return True


def inspect_command(spark: SparkSession, args: Arguments) -> bool:
    """List each file's columns with their record counts and inferred types."""
    _print_rows(
        _build_delivery(args)
        .infer_columns(spark)
        .orderBy("source", "file_name", "position")
    )
    return True


def quarantine_command(spark: SparkSession, args: Arguments) -> bool:
    """Quarantine the records that would fail a load so they can be repaired."""
    count = load.quarantine_malformed(
        _build_warehouse(spark, args), _build_delivery(args)
    ).count()
    _print_metrics({"malformed_records": count})
    return count == 0


def verify_command(spark: SparkSession, args: Arguments) -> bool:
    """Empty the warehouse, bulk-load the files and evaluate the warehouse assertions."""
    window = DateWindow(*args.days)
    sources = _build_delivery(args).parse(spark)
    quality.enforce_gate(
        {"malformed_records": sum(source.malformed().count() for source in sources)}
    )
    staged = MartInputs(*(source.well_formed() for source in sources))
    result = verify.verify(
        _build_warehouse(spark, args), staged, window, args.expected_rows
    )
    _print_rows(result.assertions)
    _print_rows(result.mart)
    return not result.first_failure


def report_command(spark: SparkSession, args: Arguments) -> bool:
    """Run the batch for all dates and publish the dashboard tables."""
    warehouse = _build_warehouse(spark, args)
    summary = batch.run_batch(
        warehouse, _build_delivery(args), strict=not args.skip_bad_files
    )
    publish.publish_panels(warehouse, summary)
    panels = publish.build_summary_panels(warehouse.mart.read(), summary)
    _print_metrics(dict(panels["headline"].union(panels["refresh"]).collect()))
    return True


def check_report_command(spark: SparkSession, args: Arguments) -> bool:
    """Check whether the published report still matches the staging data."""
    warehouse = _build_warehouse(spark, args)
    transactions, rate_versions = warehouse.staged()
    result = publish.check_snapshot(
        warehouse, compute_daily_metrics(transactions, current_rates(rate_versions))
    )
    _print_metrics({"report": "stale" if result.is_stale else "up to date"})
    if result.is_stale:
        _print_rows(result.differences.orderBy(*schemas.MART_KEY, "side"))
    return not result.is_stale


def publish_clean_command(spark: SparkSession, args: Arguments) -> bool:
    """Quarantine staged rows that fail quality checks and publish the mart from the valid rows."""
    outcomes_df = cleanse.publish_clean_mart(_build_warehouse(spark, args))
    _print_metrics(
        dict(
            outcomes_df.groupBy("outcome")
            .sum("transaction_count")
            .orderBy("outcome")
            .collect()
        )
    )
    return True


def merge_command(spark: SparkSession, args: Arguments) -> bool:
    """Merge late-arriving, corrected and deleted transactions into staging and the mart."""
    changes_df = spark.read.schema(schemas.TRANSACTION_CHANGES).parquet(args.changes)
    _print_metrics(
        {
            "refreshed_days": len(
                changes.absorb_changes(_build_warehouse(spark, args), changes_df)
            )
        }
    )
    return True


def purge_command(spark: SparkSession, args: Arguments) -> bool:
    """Delete a date range from the mart and the staged transactions."""
    maintenance.purge(_build_warehouse(spark, args), DateWindow(*args.days))
    return True


def compact_command(spark: SparkSession, args: Arguments) -> bool:
    """Compact small files in the transactions staging table."""
    _print_rows(
        maintenance.compact(_build_warehouse(spark, args).transactions).orderBy(
            "date_update"
        )
    )
    return True


def export_command(spark: SparkSession, args: Arguments) -> bool:
    """Overwrite the external database table with the staged transactions."""
    warehouse = _build_warehouse(spark, args)
    target = DatabaseTable.configured(spark, args.table)
    exported_df = export.export_transactions(
        warehouse, warehouse.transactions.read(), target
    )
    _print_metrics({"exported_rows": exported_df.count()})
    return True


def ingest_command(spark: SparkSession, args: Arguments) -> bool:
    """Ingest the transaction files that have landed since the last ingestion."""
    ingest_files(_build_warehouse(spark, args), args.transactions).run()
    return True


def audit_command(spark: SparkSession, args: Arguments) -> bool:
    """Check the scheduler logs for missing dates and tasks."""
    runs = spark.read.schema(schemas.JOB_RUNS).parquet(args.runs)
    attempts = spark.read.schema(schemas.TASK_ATTEMPTS).parquet(args.attempts)
    window = DateWindow(*args.days)
    result = audit.audit_runs(
        _build_warehouse(spark, args), runs, attempts, window, args.tasks
    )
    _print_rows(result.jobs.orderBy("dag_id"))
    return result.gaps.isEmpty()


COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], bool], Sequence[str]]] = {
    "run": (
        run_command,
        [
            *WAREHOUSE_OPTIONS,
            *DELIVERY_OPTIONS,
            *DATE_RANGE_OPTIONS,
            "--skip-bad-files",
            "--no-gate",
        ],
    ),
    "load": (load_command, [*WAREHOUSE_OPTIONS, *DELIVERY_OPTIONS, "--skip-bad-files"]),
    "load-records": (
        load_records_command,
        [*WAREHOUSE_OPTIONS, "--transactions", "--multiline"],
    ),
    "load-rates": (load_rates_command, [*WAREHOUSE_OPTIONS, "--rates", "--multiline"]),
    "diff": (diff_command, [*WAREHOUSE_OPTIONS, "--extracts"]),
    "refresh": (
        refresh_command,
        [*WAREHOUSE_OPTIONS, *DATE_RANGE_OPTIONS, "--quote", "--no-gate"],
    ),
    "catch-up": (
        catch_up_command,
        [
            *WAREHOUSE_OPTIONS,
            *DELIVERY_OPTIONS,
            "--days",
            "--skip-bad-files",
            "--no-gate",
        ],
    ),
    "backfill": (backfill_command, [*WAREHOUSE_OPTIONS, "--days"]),
    "restate": (restate_command, WAREHOUSE_OPTIONS),
    "preview": (preview_command, DELIVERY_OPTIONS),
    "inspect": (inspect_command, DELIVERY_OPTIONS),
    "quarantine": (quarantine_command, [*WAREHOUSE_OPTIONS, *DELIVERY_OPTIONS]),
    "verify": (
        verify_command,
        [*WAREHOUSE_OPTIONS, *DELIVERY_OPTIONS, "--days", "--expected-rows"],
    ),
    "report": (
        report_command,
        [*WAREHOUSE_OPTIONS, *DELIVERY_OPTIONS, "--skip-bad-files"],
    ),
    "check-report": (check_report_command, WAREHOUSE_OPTIONS),
    "publish-clean": (publish_clean_command, WAREHOUSE_OPTIONS),
    "merge": (merge_command, [*WAREHOUSE_OPTIONS, "--changes"]),
    "purge": (purge_command, [*WAREHOUSE_OPTIONS, "--days"]),
    "compact": (compact_command, WAREHOUSE_OPTIONS),
    "export": (export_command, [*WAREHOUSE_OPTIONS, "--table"]),
    "ingest": (ingest_command, [*WAREHOUSE_OPTIONS, "--transactions"]),
    "audit": (
        audit_command,
        [*WAREHOUSE_OPTIONS, "--runs", "--attempts", "--days", "--tasks"],
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return 0 if args.handler(spark or build_session(), args) else 1
    except (quality.QualityGateError, refresh.EmptyStagingError) as error:
        print(error, file=sys.stderr)
        return 1
    except ValueError as usage_error:
        print(usage_error, file=sys.stderr)
        return 2

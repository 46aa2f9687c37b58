"""Load source CSV files into staging, or preview the results without loading them."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when, zeroifnull

from tallyhouse.cluster import checkpoint, run_concurrently, short_lived_scratch
from tallyhouse.plans.cleansing import flag_repeated_ids
from tallyhouse.plans.diagnostics import compute_fanout_by_key
from tallyhouse.plans.mart import compute_daily_metrics
from tallyhouse.plans.quality import enforce_gate
from tallyhouse.plans.rates import current_rates
from tallyhouse.schemas import ARCHIVED_LINES, RATE_RECORDS, TEXT, TRANSACTIONS, schema
from tallyhouse.sources.csv_files import (
    SourceFiles,
    ParsedFiles,
    union_by_source,
    read_files,
)
from tallyhouse.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

MALFORMED_RECORDS = TableSpec(
    "quarantine",
    "malformed_records",
    schema(schema(source=TEXT), ARCHIVED_LINES, bad_fields=TEXT),
)


@dataclass(frozen=True)
class LoadResult:
    """Staged row counts, and a ``ledger`` with one validation result per file."""

    ledger: DataFrame
    transactions_rows: int
    currencies_rows: int


@dataclass(frozen=True)
class Preview:
    """The mart that the source files would produce, and the record count of each source."""

    mart: DataFrame
    transaction_records: int
    rate_records: int


def load_staging(
    warehouse: Warehouse, source_files: SourceFiles, strict: bool = True
) -> LoadResult:
    """Validate both sources, then overwrite both staging tables.

    Each file is loaded in full or not at all. A file is invalid if it has a malformed record, or
    an operation id that is duplicated within or across files. If ``strict``, any invalid file
    raises ``QualityGateError`` before anything is written; otherwise invalid files are skipped.
    """
    spark = warehouse.spark
    with short_lived_scratch(spark):
        transactions, rates = source_files.parse(spark)
        ledger = checkpoint(validate_files(transactions, rates))
        malformed_count, duplicate_count, transactions_rows, currencies_rows = (
            _sum_ledger_counts(ledger)
        )
        if strict:
            enforce_gate(
                {
                    "malformed_records": malformed_count,
                    "repeated_id_records": duplicate_count,
                }
            )

        def get_accepted_records(files: ParsedFiles, source: str) -> DataFrame:
            rejected_entries = ledger.where(
                ~F.col("accepted") & (F.col("source") == source)
            )
            rejected_files = rejected_entries.select("file_name")
            return files.lines.join(
                files.well_formed(), rejected_files, ["file_name"], "left_anti"
            )

        warehouse.ensure_tables()
        run_concurrently(
            spark,
            lambda: warehouse.transactions.replace(
                get_accepted_records(transactions, "transactions")
            ),
            lambda: warehouse.rate_versions.replace(
                get_accepted_records(rates, "currencies")
            ),
        )
    return LoadResult(ledger, transactions_rows, currencies_rows)


def load_well_formed(
    warehouse: Warehouse, location: str, multiline: bool = False
) -> None:
    """Overwrite the staged transactions with all well-formed records in the files at ``location``.

    No file is rejected. Malformed records are quarantined intact in ``MALFORMED_RECORDS``, and
    records with duplicate ids are staged without deduplication.
    """
    with short_lived_scratch(warehouse.spark):
        files = read_files(warehouse.spark, location, TRANSACTIONS, multiline).stored()
        warehouse.ensure_tables()
        malformed = files.malformed().withColumn("source", lit("transactions"))
        warehouse.table(MALFORMED_RECORDS).replace(malformed)
        warehouse.transactions.replace(files.well_formed())


def load_rates(warehouse: Warehouse, location: str, multiline: bool = False) -> None:
    """Overwrite only the staged rate versions, for a warehouse with streaming transactions.

    A malformed record raises ``QualityGateError`` before anything is written.
    """
    with short_lived_scratch(warehouse.spark):
        files = read_files(warehouse.spark, location, RATE_RECORDS, multiline).stored()
        enforce_gate({"malformed_records": files.malformed().count()})
        warehouse.rate_versions.replace(files.well_formed())


def validate_files(transactions: ParsedFiles, rates: ParsedFiles) -> DataFrame:
    """Return each file's record and error counts, accepted flag and number of rows to stage."""

    def union_file_names(records: DataFrame, files: ParsedFiles) -> DataFrame:
        projected = records.select("file_name", "line_no", "bad_fields", "is_repeated")
        return projected.unionByName(files.names, allowMissingColumns=True)

    return (
        union_by_source(
            union_file_names(flag_repeated_ids(transactions.records), transactions),
            union_file_names(
                rates.records.withColumn("is_repeated", lit(False)), rates
            ),
        )
        .groupBy("source", "file_name")
        .agg(
            count("line_no").alias("records"),
            count("bad_fields").alias("malformed_records"),
            count_if("is_repeated").alias("repeated_id_records"),
        )
        .withColumn(
            "accepted", F.col("malformed_records") + F.col("repeated_id_records") == 0
        )
        .withColumn(
            "staged_rows", when(F.col("accepted"), F.col("records")).otherwise(0)
        )
    )


def _sum_ledger_counts(ledger: DataFrame) -> Row:
    def get_staged_rows(source: str) -> Column:
        return when(F.col("source") == source, F.col("staged_rows"))

    error_columns = ["malformed_records", "repeated_id_records"]
    count_columns = [
        *error_columns,
        get_staged_rows("transactions"),
        get_staged_rows("currencies"),
    ]
    return (
        ledger.coalesce(1)
        .agg(*(zeroifnull(F.sum(col)) for col in count_columns))
        .first()
    )


def quarantine_malformed(warehouse: Warehouse, source_files: SourceFiles) -> DataFrame:
    """Write malformed records to the quarantine table for repair, and return its contents."""
    table = warehouse.table(MALFORMED_RECORDS)
    with short_lived_scratch(warehouse.spark):
        transactions, rates = source_files.parse(warehouse.spark)
        table.replace(union_by_source(transactions.malformed(), rates.malformed()))
    return table.read()


def preview(spark: SparkSession, source_files: SourceFiles) -> Preview:
    """Compute the mart from the well-formed source records without accessing a warehouse.

    Raises ``QualityGateError`` if any transaction matches multiple rates (join fan-out).
    """
    with short_lived_scratch(spark):
        transaction_files, rate_files = source_files.parse(spark)
        transactions = transaction_files.well_formed()
        rates = checkpoint(current_rates(rate_files.well_formed()))
        fanout = compute_fanout_by_key(transactions, rates).agg(
            zeroifnull(F.sum("fanout_rows"))
        )
        (fanout_rows,), *record_counts = run_concurrently(
            spark,
            fanout.first,
            transaction_files.records.count,
            rate_files.records.count,
        )
        log.info("Read %d transaction records and %d rate records", *record_counts)
        enforce_gate({"join_fanout_rows": fanout_rows})
        return Preview(
            checkpoint(compute_daily_metrics(transactions, rates)), *record_counts
        )

"""Streaming ingestion of transaction CSV files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.cluster import run_concurrently, short_lived_scratch
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.mart import collect_distinct_dates, with_transaction_date
from tallyhouse.schemas import (
    ARCHIVED_LINES,
    COUNT,
    TEXT,
    TIME,
    TOTAL,
    TRANSACTIONS,
    schema,
)
from tallyhouse.sources.csv_files import FILE_ORDER, parse_lines
from tallyhouse.sources.csv_lines import ScannedLines, reject_hidden_files, scan_lines
from tallyhouse.streaming.runner import StreamJob, get_max_batch_bytes
from tallyhouse.warehouse import Table, TableSpec, Warehouse

REJECTED_RECORDS = TableSpec(
    "quarantine",
    "rejected_on_ingest",
    schema(ARCHIVED_LINES, bad_fields=TEXT, batch_id=COUNT),
    partition="batch_id",
)
INGESTION_LEDGER = TableSpec(
    "ops",
    "ingestion_ledger",
    schema(
        file_name=TEXT,
        loaded_rows=COUNT,
        malformed_rows=COUNT,
        amount_total=TOTAL,
        first_dt=TIME,
        last_dt=TIME,
        batch_id=COUNT,
    ),
    partition="batch_id",
)


def ingest_files(warehouse: Warehouse, landing_dir: str) -> StreamJob:
    """Stage valid records, quarantine malformed ones and log each file in the ingestion ledger.

    Files must appear in ``landing_dir`` atomically. Their rows are appended to the staged
    transactions and included in the next refresh. A replayed batch appends only the lines that
    are still missing and overwrites its own quarantine and ledger partitions, so each file is
    ingested exactly once.
    """
    spark = warehouse.spark
    staging = warehouse.transactions
    quarantine = warehouse.table(REJECTED_RECORDS)
    ledger = warehouse.table(INGESTION_LEDGER)

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        reject_hidden_files(spark, landing_dir)
        with short_lived_scratch(spark):
            parsed = parse_lines(ScannedLines.store(lines_df), TRANSACTIONS).stored()
            run_concurrently(
                spark,
                lambda: _stage_idempotently(staging, parsed.well_formed(), batch_id),
                lambda: quarantine.write_partition(parsed.malformed(), batch_id),
                lambda: ledger.write_partition(
                    _build_ledger_entries(parsed.records), batch_id
                ),
            )

    reject_hidden_files(spark, landing_dir)
    reader = spark.readStream.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    writer = scan_lines(reader, landing_dir).writeStream.foreachBatch(write_batch)
    return StreamJob(warehouse, "file_ingestion", writer, keeps_state=False)


def _stage_idempotently(staging: Table, records_df: DataFrame, batch_id: int) -> None:
    staging.recover()
    staged_df = staging.read().where(
        staging.in_partitions(collect_distinct_dates(with_transaction_date(records_df)))
    )
    existing_keys_df = staged_df.where(col("batch_id") == batch_id).select(*FILE_ORDER)
    missing_df = lookup_join(records_df, existing_keys_df, FILE_ORDER, "left_anti")
    staging.append(missing_df.withColumn("batch_id", lit(batch_id)))


def _build_ledger_entries(records_df: DataFrame) -> DataFrame:
    is_valid = col("bad_fields").isNull()
    valid_timestamp = when(is_valid, col("transaction_dt"))
    return records_df.groupBy("file_name").agg(
        count_if(is_valid).alias("loaded_rows"),
        count("bad_fields").alias("malformed_rows"),
        F.sum(when(is_valid, col("amount"))).alias("amount_total"),
        F.min(valid_timestamp).alias("first_dt"),
        F.max(valid_timestamp).alias("last_dt"),
    )

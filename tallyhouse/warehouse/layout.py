"""Shared table definitions. Job-specific output tables are declared in each job's module."""

from tallyhouse import schemas
from tallyhouse.schemas import COUNT, DATE, TEXT, schema
from tallyhouse.warehouse.table import TableSpec

# Lineage columns for a staged row, populated when known to the writing job: source file and line,
# ingestion batch ID, originating change ID and the number of rows it superseded.
PROVENANCE = schema(
    file_name=TEXT, line_no=COUNT, batch_id=COUNT, change_id=COUNT, dropped_rows=COUNT
)
TRANSACTIONS = TableSpec(
    "staging",
    "transactions",
    schema(schemas.TRANSACTIONS, PROVENANCE, date_update=DATE),
    partition="date_update",
    day_from="transaction_dt",
    bucket_by="operation_id",
    optional=tuple(PROVENANCE.names),
)
# The Hive metastore rejects adding a TIMESTAMP_NTZ column to a table with Hive-compatible
# metadata, and older rate tables need that schema migration.
RATE_VERSIONS = TableSpec(
    "staging", "currencies", schemas.RATE_VERSIONS, options={"skipHiveMetadata": "true"}
)
CURRENT_RATES = TableSpec(
    "staging",
    "currency_rates_current",
    schema(schemas.RATE_VERSIONS, version_count=COUNT),
)
MART = TableSpec("dwh", "global_metrics", schemas.MART, partition="date_update")

CORE_TABLES = (TRANSACTIONS, RATE_VERSIONS, CURRENT_RATES, MART)

# Log of all merged changes, including deletes, so that an older change cannot undo a newer one.
ACCEPTED_CHANGES = TableSpec(
    "staging", "accepted_changes", schema(operation_id=TEXT, change_id=COUNT)
)

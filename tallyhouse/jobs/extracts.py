"""Derive a change table from two full extracts so that a reload can be reviewed or merged."""

from pyspark.sql import DataFrame

from tallyhouse.cluster import (
    checkpoint,
    materialize,
    short_lived_scratch,
    shuffles_sized_for,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.extracts import (
    COMPARED_COLUMNS,
    describe_changes,
    operation_key,
    get_changed_operation_rows,
)
from tallyhouse.schemas import TEXT, TRANSACTIONS, schema
from tallyhouse.warehouse import TableSpec, Warehouse

EXTRACT_CHANGES = TableSpec(
    "staging", "extract_changes", schema(TRANSACTIONS, change=TEXT)
)


def diff_extracts(
    warehouse: Warehouse, old_location: str, new_location: str
) -> DataFrame:
    """Compare two Parquet transaction extracts and return one row per changed operation.

    Overwrites ``EXTRACT_CHANGES`` with all new rows of those operations. A deleted operation is
    written as a tombstone row with only its id.
    """
    spark = warehouse.spark
    old_df, new_df = (
        spark.read.schema(TRANSACTIONS).parquet(path)
        for path in (old_location, new_location)
    )
    with short_lived_scratch(spark), shuffles_sized_for(
        spark, old_df.count() + new_df.count()
    ):
        changed_rows_df = materialize(
            get_changed_operation_rows(old_df, new_df), "changed"
        )
        with shuffles_sized_for(spark, changed_rows_df.count() * len(COMPARED_COLUMNS)):
            diff_df = checkpoint(describe_changes(changed_rows_df))
        change_types_df = diff_df.select(
            operation_key().alias("operation_key"), "change"
        )
        upserts_df = lookup_join(
            changed_rows_df.where("is_new"), change_types_df, ["operation_key"], "inner"
        )
        deletes_df = diff_df.where("change = 'deleted'")
        changes_df = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
        warehouse.table(EXTRACT_CHANGES).replace(changes_df)
    return diff_df

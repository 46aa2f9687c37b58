"""Merge late, corrected and withdrawn transactions into the staged transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.keys import get_latest_per_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.mart import with_transaction_date
from tallyhouse.schemas import TRANSACTIONS


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` per operation. Supports streaming input."""
    return get_latest_per_key(
        changes.drop("received_at"), ["operation_id"], ["change_id"]
    )


def drop_superseded_changes(
    latest_changes: DataFrame, accepted_changes: DataFrame
) -> DataFrame:
    """Drop changes whose operation already has an accepted change with a higher ``change_id``."""
    max_change_ids = accepted_changes.groupBy("operation_id").agg(
        F.max("change_id").alias("newest_id")
    )
    joined = latest_changes.join(max_change_ids, "operation_id", "left")
    return joined.where("newest_id IS NULL OR newest_id <= change_id").drop("newest_id")


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the new state of each changed operation that was not withdrawn."""
    return with_transaction_date(
        latest_changes.where(~col("withdrawn")).select(*TRANSACTIONS.names, "change_id")
    )


def apply_changes(transactions: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove all existing rows of each changed operation and append the upsert rows."""
    changed_ids = latest_changes.select("operation_id")
    unchanged = lookup_join(
        with_transaction_date(transactions), changed_ids, ["operation_id"], "left_anti"
    )
    return unchanged.unionByName(
        get_upsert_rows(latest_changes), allowMissingColumns=True
    )

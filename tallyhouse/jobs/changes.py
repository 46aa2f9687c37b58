"""Incrementally apply a change feed to staging and the mart, updating only the affected dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.cluster import checkpoint
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.changes import (
    get_upsert_rows,
    apply_changes,
    drop_superseded_changes,
    get_latest_changes,
)
from tallyhouse.plans.mart import (
    compute_daily_metrics,
    collect_distinct_dates,
    filter_by_dates,
    with_transaction_date,
)
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.layout import ACCEPTED_CHANGES


def merge_changes(warehouse: Warehouse, changes_df: DataFrame) -> set[date | None]:
    """Upsert and delete staged transactions, and return the affected dates.

    The change with the highest ``change_id`` replaces all staged rows of its operation, unless an
    earlier merge accepted a higher one. Feeds can therefore arrive out of order or be replayed.
    Only buckets that can contain the changed ids are read, and only modified ones are rewritten.
    """
    pending_df = _get_pending_changes(warehouse, changes_df)
    # Record the changes first so an interrupted merge still blocks older ones and can be retried.
    warehouse.table(ACCEPTED_CHANGES).append(pending_df)
    return warehouse.transactions.replace_keys(pending_df, get_upsert_rows(pending_df))


def refresh_affected_days(
    warehouse: Warehouse, changes_df: DataFrame, transactions: DataFrame | None = None
) -> set[date]:
    """Overwrite the affected mart dates using the stored current rates, and return those dates.

    ``transactions`` holds the rows before the changes and defaults to the staging table. Changes
    superseded by an earlier merge are skipped. A date with no remaining transactions is cleared.
    """
    pending_df = _get_pending_changes(warehouse, changes_df)
    if transactions is None:
        staging_table = warehouse.transactions
        transactions = staging_table.read()
        removed_df = staging_table.rows_of(pending_df)
    else:
        ids_df = pending_df.select("operation_id")
        removed_df = lookup_join(
            with_transaction_date(transactions), ids_df, ["operation_id"], "left_semi"
        )
    days = collect_distinct_dates(
        removed_df.unionByName(get_upsert_rows(pending_df), allowMissingColumns=True)
    ) - {None}
    updated_df = apply_changes(filter_by_dates(transactions, days), pending_df)
    warehouse.mart.replace(
        checkpoint(compute_daily_metrics(updated_df, warehouse.current_rates.read())),
        days,
    )
    return days


def absorb_changes(warehouse: Warehouse, changes_df: DataFrame) -> set[date]:
    """Apply changes to the mart and then to staging, and return the refreshed dates.

    The mart is updated first because only pre-merge staging shows which dates have rows removed.
    If a run fails between the two steps, a retry finds the same dates.
    """
    days = refresh_affected_days(warehouse, changes_df)
    merge_changes(warehouse, changes_df)
    return days


def _get_pending_changes(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Return the latest change per operation, unless a newer one was already merged."""
    latest_df = checkpoint(get_latest_changes(changes_df))
    if not warehouse.holds(ACCEPTED_CHANGES):
        return latest_df
    # Feeds usually arrive in order, so this filter skips nearly every stored file.
    min_change_id = latest_df.agg(F.min("change_id")).first()[0]
    accepted_df = (
        warehouse.table(ACCEPTED_CHANGES)
        .read()
        .where(col("change_id") > lit(min_change_id))
    )
    return checkpoint(drop_superseded_changes(latest_df, accepted_df))

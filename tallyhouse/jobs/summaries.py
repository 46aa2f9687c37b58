"""Derived tables that analysts query alongside the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import DateWindow
from tallyhouse.plans.mart import filter_by_date_window
from tallyhouse.plans.rates import build_validity_intervals
from tallyhouse.plans.sketches import build_daily_account_sketches
from tallyhouse.schemas import CODE, COUNT, DATE, FLAG, RATE, TIME, schema
from tallyhouse.warehouse import TableSpec, Warehouse

RATE_HISTORY = TableSpec(
    "dwh",
    "rate_history",
    schema(
        currency_code=CODE,
        currency_code_with=CODE,
        date_update=DATE,
        valid_from=TIME,
        valid_to=TIME,
        currency_with_div=RATE,
        is_current=FLAG,
    ),
)
ACCOUNT_SKETCHES = TableSpec(
    "dwh",
    "daily_account_sketches",
    schema(
        date_update=DATE,
        currency_from=CODE,
        transaction_count=COUNT,
        accounts=BinaryType(),
    ),
    partition="date_update",
)


def store_rate_history(warehouse: Warehouse, rate_versions: DataFrame) -> DataFrame:
    """Overwrite the rate history table with validity intervals, and return its contents."""
    table = warehouse.table(RATE_HISTORY)
    table.replace(build_validity_intervals(rate_versions))
    return table.read()


def store_account_sketches(
    warehouse: Warehouse, transactions: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Overwrite the daily sketches in ``window`` (all by default), and return the full table."""
    table = warehouse.table(ACCOUNT_SKETCHES)
    table.replace(
        checkpoint(
            build_daily_account_sketches(filter_by_date_window(transactions, window))
        ),
        window,
    )
    return table.read()

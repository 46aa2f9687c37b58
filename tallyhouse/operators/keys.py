"""Deduplicate, count and join rows by key.

These operators use aggregations instead of windows: partial aggregation reduces each key to one
row per task before the shuffle, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, struct, xxhash64


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, adding per-key ``aggregates``.

    Nulls sort lowest. Ties are broken by the greatest values in the remaining columns, so the
    result never depends on input order. Also supports streaming DataFrames.
    """
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in {*keys, *order_by}),
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest_df.select(*keys, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their ``rows_at_grain`` and ``distinct_rows`` counts.

    ``aggregates`` are computed over distinct rows. Null is treated as a regular key value.
    """
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("rows_at_grain"),
            count("*").alias("distinct_rows"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .where(col("rows_at_grain") > 1)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.where(reduce(and_, (col(name).isNotNull() for name in columns)))


def split_by_key(rows: DataFrame, key: str, num_buckets: int) -> list[DataFrame]:
    """Split a DataFrame into buckets by key hash. Every row is in exactly one bucket."""
    return [
        rows.where(pmod(xxhash64(key), num_buckets) == bucket)
        for bucket in range(num_buckets)
    ]

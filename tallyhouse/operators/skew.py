"""Hot key detection and skew-aware joins between a large table and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyhouse.cluster import shuffle_tasks
from tallyhouse.functions.literals import map_lookup

HOT_KEY_MIN_ROWS_CONF = "spark.tallyhouse.hotKeyMinRows"
HOT_KEY_MIN_ROWS = 25_000

BROADCAST_MAX_BYTES_CONF = "spark.tallyhouse.broadcastMaxBytes"
BROADCAST_MAX_BYTES = 100 * 2**20

# Rows are counted per hash bucket, so the histogram scales with task count, not key cardinality.
# With several buckets per task, a bucket of non-skewed keys stays well below the skew threshold.
MIN_HASH_BUCKETS = 8192
HASH_BUCKETS_PER_TASK = 8


def _get_hot_key_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, str(HOT_KEY_MIN_ROWS)))


def compute_skew_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the maximum rows of one key per task, with a floor to avoid splitting small inputs."""
    return max(total_rows / shuffle_tasks(spark), _get_hot_key_min_rows(spark))


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets whose row counts exceed the skew threshold.

    ``pieces`` maps each hot bucket to the number of tasks it needs. A non-skewed key that shares
    a bucket with a hot key is also treated as hot, which does not affect results.
    """

    slot: Column
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns."""
        num_buckets = max(
            MIN_HASH_BUCKETS, HASH_BUCKETS_PER_TASK * shuffle_tasks(df.sparkSession)
        )
        bucket = pmod(F.hash(*keys), lit(num_buckets))
        candidate_bucket = when(
            col("count") > _get_hot_key_min_rows(df.sparkSession), col("slot")
        )
        counts = df.groupBy(bucket.alias("slot")).count()
        bucket_sizes = dict(counts.groupBy(candidate_bucket).sum("count").collect())
        total_rows = bucket_sizes.pop(None, 0) + sum(bucket_sizes.values())
        threshold = compute_skew_threshold(df.sparkSession, total_rows)
        return cls(
            bucket,
            {
                bucket_id: math.ceil(n / threshold)
                for bucket_id, n in bucket_sizes.items()
                if n > threshold
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key; never null."""
        return self.slot.isin(*self.pieces) if self else lit(False)


def is_broadcastable_expr(df: DataFrame) -> Column:
    """Build an aggregate expression that checks whether a flat table fits the broadcast limit."""
    fields = df.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError("Only tables without nested columns can be measured")
    row_bytes = lit(24 + 8 * len(fields))
    for field in fields:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_MAX_BYTES_CONF, str(BROADCAST_MAX_BYTES))
    )
    return zeroifnull(F.sum(row_bytes)) <= max_bytes


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a flat table and return whether its estimated size fits the broadcast limit."""
    return df.agg(is_broadcastable_expr(df)).first()[0]


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, bounding the rows per task.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled,
    with hot keys salted across several tasks. ``lookup`` is read twice, so pass a stored or
    checkpointed table. ``how`` must be an inner or left (outer, semi or anti) join type.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the hot keys of ``df``."""
    hot_keys = HotKeys.of(df, join_keys)
    if not hot_keys:
        return df.join(lookup, list(join_keys), how)
    num_salts = when(
        hot_keys.is_hot, map_lookup(hot_keys.pieces, hot_keys.slot)
    ).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")

"""Compare DataFrames regardless of row order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, shiftright, when, xxhash64

Fingerprint = tuple[int | None, ...]


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of the whole row that is sensitive to which columns are null."""
    return xxhash64(lit(seed), *df.columns, *(isnull(name) for name in df.columns))


def fingerprint(df: DataFrame) -> Fingerprint:
    """Return the row count and row hash sums, for comparing tables without a shuffle."""
    return tuple(
        df.select(row_hash(df).alias("_hash")).agg(*_fingerprint_aggregates()).first()
    )


def observe_fingerprint(df: DataFrame) -> tuple[DataFrame, Callable[[], Fingerprint]]:
    """Return the observed DataFrame and a callable that gets its ``fingerprint`` after a write."""
    observation = Observation()
    observed_df = df.withColumn("_hash", row_hash(df)).observe(
        observation, *_fingerprint_aggregates()
    )
    return observed_df.drop("_hash"), lambda: tuple(observation.get.values())


def _fingerprint_aggregates() -> list[Column]:
    # Sum the hash in 20-bit chunks so that trillions of rows cannot cause an overflow.
    chunks = [shiftright("_hash", shift).bitwiseAND(2**20 - 1) for shift in (0, 20, 40)]
    return [count("*"), *map(F.sum, chunks)]


def differences(left: DataFrame, right: DataFrame, sides: tuple[str, str]) -> DataFrame:
    """Return rows that occur more often in one table than the other, tagged with that ``side``.

    The comparison is null-safe. Each table is read and shuffled once.
    """
    signed_df = left.withColumn("_vote", lit(1)).unionByName(
        right.withColumn("_vote", lit(-1))
    )
    side = when(col("_balance") > 0, sides[0]).otherwise(sides[1])
    return (
        signed_df.groupBy(*left.columns)
        .agg(F.sum("_vote").alias("_balance"))
        .where(col("_balance") != 0)
        .select(side.alias("side"), *left.columns)
    )

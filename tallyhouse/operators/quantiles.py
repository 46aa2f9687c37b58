"""Exact percentiles without sorting or collecting a group."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from tallyhouse.cluster import checkpoint

# Number of bits resolved by each radix selection pass.
DIGIT_BITS = 18


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles of a ``bigint`` column for each group.

    Uses the nearest-rank method: percentile p of n values has ascending rank ceil(p * n / 100),
    with 0 the minimum and 100 the maximum. Null values are ignored; null keys are grouped normally.

    Values are found by radix selection. A histogram of the leading bits locates the bucket
    containing the target rank, and finer histograms refine it. Each window partition holds at most
    one bucket's histogram, so its size is bounded by the digit width regardless of row count.
    """
    counts = checkpoint(
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
        .select(struct(*keys).alias("group"), col(value_col).alias("value"), "n")
    )
    min_value, max_value = counts.agg(F.min("value"), F.max("value")).first()
    range_bits = ((max_value or 0) - (min_value or 0)).bit_length()
    shifts = range(0, max(range_bits, 1), DIGIT_BITS)[::-1]
    target_percentile = explode(lit(sorted(set(percentiles.values()))))
    targets = (
        _with_rows_before(_build_histogram(counts, shifts[0]), "group")
        .withColumn("value_count", F.sum("n").over(Window.partitionBy("group")))
        .withColumn("percent", target_percentile)
        .withColumn(
            "position", expr("greatest((value_count * percent + 99) div 100, 1)")
        )
        .transform(_select_target_bucket)
    )
    for prev_shift, shift in pairwise(shifts):
        histogram = _build_histogram(counts, shift).withColumn(
            "parent", shiftright("bucket", prev_shift - shift)
        )
        candidates = histogram.join(targets, ["group", "parent"])
        targets = _select_target_bucket(
            _with_rows_before(candidates, "group", "parent", "percent")
        )
    percentile_exprs = [
        F.max(when(col("percent") == percentile, col("parent"))).alias(name)
        for name, percentile in percentiles.items()
    ]
    per_group = targets.groupBy("group", "value_count").agg(*percentile_exprs)
    return per_group.select("group.*", "value_count", *percentiles)


def _build_histogram(counts: DataFrame, shift: int) -> DataFrame:
    buckets = counts.select("group", shiftright("value", shift).alias("bucket"), "n")
    return (
        buckets.groupBy("group", "bucket").agg(F.sum("n").alias("n"))
        if shift
        else buckets
    )


def _with_rows_before(histogram: DataFrame, *partition_cols: str) -> DataFrame:
    bucket_window = Window.partitionBy(*partition_cols).orderBy("bucket")
    return histogram.withColumn("before", F.sum("n").over(bucket_window) - col("n"))


def _select_target_bucket(candidates: DataFrame) -> DataFrame:
    """Select the bucket containing each target rank and make the rank relative to that bucket."""
    return (
        candidates.withColumn("position", col("position") - col("before"))
        .where(col("position").between(1, col("n")))
        .select(
            "group", "value_count", "percent", "position", col("bucket").alias("parent")
        )
    )

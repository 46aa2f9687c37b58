"""Compute a consensus value for each daily rate by iterative sigma clipping of its versions.

Clipping only removes a group's lowest and highest values, so each pass summarizes a group of any
size as exact sums plus a fixed number of values from each tail. A task then clips as far as those
values allow. If a tail is exhausted, the group is filtered to the current bounds and processed
in another pass. Clipping uses integer arithmetic, so a value exactly on a bound is reliably
retained.
"""

import math
import sys
from collections import deque
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    lit,
    pandas_udf,
    row_number,
    sort_array,
)

from tallyhouse.cluster import checkpoint, materialize
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.rates import current_rates, filter_valid_rates
from tallyhouse.schemas import RATE, RATE_KEY

# Pickle this module by value so executors can run the clipping UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNITS_PER_RATE = 10**RATE.scale
# Split values into two nine-digit halves before squaring so that the sums fit Spark's decimals.
SPLIT_BASE = 10**9
# The largest rank limit that Spark pushes down into each task before the shuffle.
MAX_TAIL_VALUES = 1000


def compute_rate_consensus(
    rate_versions: DataFrame, num_sigmas: int = 3, end_values: int = MAX_TAIL_VALUES
) -> DataFrame:
    """Compute each rate's sigma-clipped mean and flag whether its latest version is an outlier."""
    valid_versions = filter_valid_rates(rate_versions)
    units = (col("currency_with_div") * UNITS_PER_RATE).cast("long")
    value_counts = valid_versions.groupBy(*RATE_KEY, units.alias("value")).agg(
        F.count("*").alias("weight")
    )
    converged_dfs = []
    while True:
        # A checkpoint would inherit Spark's size estimate, which is squared on every pass.
        value_counts = materialize(value_counts, "rate-values")
        clip_results = checkpoint(
            _sigma_clip_groups(_summarize_groups(value_counts, end_values), num_sigmas)
        )
        converged_dfs.append(clip_results.where(col("kept_count").isNotNull()))
        pending_bounds = clip_results.where(col("kept_count").isNull()).select(
            *RATE_KEY, "low", "high"
        )
        if pending_bounds.isEmpty():
            break
        value_counts = (
            lookup_join(value_counts, pending_bounds, RATE_KEY, "inner")
            .where(col("value").between(col("low"), col("high")))
            .drop("low", "high")
        )
    latest_rates = current_rates(valid_versions, version_count=F.count("*"))
    return latest_rates.join(reduce(DataFrame.union, converged_dfs), RATE_KEY).select(
        *RATE_KEY,
        "version_count",
        "kept_count",
        (col("mean") / UNITS_PER_RATE).alias("consensus_rate"),
        col("currency_with_div").alias("latest_rate"),
        (~units.between(col("low"), col("high"))).alias("latest_is_outlier"),
    )


def _summarize_groups(value_counts: DataFrame, end_values: int) -> DataFrame:
    """Return one row per group with exact sums and the weighted values from each tail."""
    weight = col("weight").cast("decimal(17,0)")
    upper = expr(f"value div {SPLIT_BASE}")
    lower = col("value") % SPLIT_BASE
    terms = [lit(1), col("value"), upper * upper, upper * lower, lower * lower]
    summary = value_counts.groupBy(*RATE_KEY).agg(
        array(*(F.sum(weight * term) for term in terms)).alias("sums")
    )
    for tail_name, ascending in (("lowest", True), ("highest", False)):
        sort_order = asc if ascending else desc
        tail_window = Window.partitionBy(*RATE_KEY).orderBy(sort_order("value"))
        pairs = sort_array(collect_list(array("value", "weight")), ascending)
        tail_values = (
            value_counts.withColumn("depth", row_number().over(tail_window))
            .where(col("depth") <= end_values)
            .groupBy(*RATE_KEY)
            .agg(flatten(pairs).alias(tail_name))
        )
        summary = summary.join(tail_values, RATE_KEY)
    return summary


def _sigma_clip_groups(summaries: DataFrame, num_sigmas: int) -> DataFrame:
    @pandas_udf("low long, high long, kept_count long, mean double")
    def sigma_clip_udf(
        sums: pd.Series, lowest: pd.Series, highest: pd.Series
    ) -> pd.DataFrame:
        results = [
            _sigma_clip(*group, num_sigmas) for group in zip(sums, lowest, highest)
        ]
        return pd.DataFrame(
            results, columns=["low", "high", "kept_count", "mean"], dtype=object
        )

    clipped = summaries.withColumn(
        "verdict", sigma_clip_udf("sums", "lowest", "highest")
    )
    return clipped.select(*RATE_KEY, "verdict.*")


def _sigma_clip(
    sums: np.ndarray, lowest: np.ndarray, highest: np.ndarray, num_sigmas: int
) -> tuple:
    """Return the retained range, count and mean, or only the bounds if a tail is exhausted."""
    count, total, upper_squares, cross_products, lower_squares = map(int, sums)
    sum_squares = (
        upper_squares * SPLIT_BASE + 2 * cross_products
    ) * SPLIT_BASE + lower_squares
    low_tail, high_tail = (
        deque(tail.reshape(-1, 2).tolist()) for tail in (lowest, highest)
    )
    low, high = low_tail[0][0], high_tail[0][0]
    while True:
        scaled_margin = math.isqrt(num_sigmas**2 * (count * sum_squares - total**2))
        low = max(low, -((scaled_margin - total) // count))
        high = min(high, (total + scaled_margin) // count)
        prev_count = count
        for tail in (low_tail, high_tail):
            while not low <= tail[0][0] <= high:
                value, weight = tail.popleft()
                if not tail:
                    return low, high, None, None
                count -= weight
                total -= weight * value
                sum_squares -= weight * value**2
        if count == prev_count:
            return low_tail[0][0], high_tail[0][0], count, total / count

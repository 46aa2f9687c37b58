"""Detect outlier amounts for each currency and transaction type.

The log amount is fitted by least squares as a currency effect plus a type effect. The fit
only needs the count, mean and variance per currency and type. Type effects are then
eliminated in Spark, which leaves one equation per currency to solve.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    lit,
    log,
    sqrt,
    var_pop,
)

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.literals import map_lookup
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.skew import lookup_join

CELL_KEYS = ["currency_code", "kind"]
# Residuals below this are floating-point noise around a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-11
# Twice the number of three-digit codes. Bounds the size of the normal equations matrix.
MAX_CURRENCIES = 2000


def find_amount_outliers(transactions: DataFrame, limit: float = 3.0) -> DataFrame:
    """Return positive amounts whose absolute log residual exceeds ``limit`` times the RMSE."""
    output_columns = [
        "operation_id",
        "currency_code",
        "transaction_type",
        "amount",
        "transaction_dt",
    ]
    # Treat null as a separate type. The prefix keeps real values from colliding with its key.
    type_key = coalesce(concat(lit("="), "transaction_type"), lit("null"))
    amounts = (
        filter_not_null(transactions, "currency_code")
        .where(col("amount") > 0)
        .select(*output_columns, type_key.alias("kind"), log("amount").alias("size"))
    )
    cell_stats = _fit(amounts)
    squared_error = col("n") * (col("variance") + (col("mean") - col("fitted")) ** 2)
    rmse = cell_stats.agg(sqrt(F.sum(squared_error) / F.sum("n"))).first()[0] or 0.0
    scale = lit(rmse if rmse > PERFECT_FIT_TOLERANCE else None).cast("double")
    return (
        lookup_join(
            amounts, cell_stats.select(*CELL_KEYS, "fitted"), CELL_KEYS, "inner"
        )
        .select(
            *output_columns,
            exp("fitted").alias("expected_amount"),
            ((col("size") - col("fitted")) / scale).alias("score"),
        )
        .where(F.abs("score") > limit)
    )


def _fit(amounts: DataFrame) -> DataFrame:
    """Return summary statistics and the ``fitted`` log amount per currency and type."""
    type_window = Window.partitionBy("kind")
    cell_stats = checkpoint(
        amounts.groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("n"),
            avg("size").alias("mean"),
            var_pop("size").alias("variance"),
        )
        .withColumn("share", col("n") / F.sum("n").over(type_window))
        .withColumn("kind_mean", F.sum(col("share") * col("mean")).over(type_window))
    )
    effects = _fit_currency_effects(cell_stats)
    currency_effect = map_lookup(effects, col("currency_code")) if effects else lit(0.0)
    type_effect = col("kind_mean") - F.sum(col("share") * currency_effect).over(
        type_window
    )
    return checkpoint(cell_stats.withColumn("fitted", currency_effect + type_effect))


def _fit_currency_effects(cell_stats: DataFrame) -> dict[int, float]:
    """Solve the normal equations that remain once each type's mean has been subtracted."""
    code_rows = cell_stats.select("currency_code").distinct().take(MAX_CURRENCIES + 1)
    if len(code_rows) > MAX_CURRENCIES:
        raise ValueError(
            f"More than {MAX_CURRENCIES} values of currency_code cannot be currencies"
        )
    codes = sorted(code for (code,) in code_rows)
    if not codes:
        return {}
    n = col("n")
    shares = (
        cell_stats.groupBy("kind")
        .pivot("currency_code", codes)
        .sum("share")
        .fillna(0.0)
    )
    equations = sorted(
        cell_stats.join(shares, "kind")
        .groupBy("currency_code")
        .agg(
            F.sum(n).alias("rows"),
            F.sum(n * (col("mean") - col("kind_mean"))).alias("excess"),
            array(*(F.sum(n * shares[str(code)]) for code in codes)).alias("overlap"),
        )
        .collect()
    )
    # Scaling by sample size keeps rare currencies as well conditioned as common ones. The
    # effects are only identifiable up to a constant, which the type effects absorb.
    scale = np.sqrt([equation.rows for equation in equations])
    overlaps = np.array([equation.overlap for equation in equations]) / np.outer(
        scale, scale
    )
    rhs = np.array([equation.excess for equation in equations]) / scale
    eigenvalues, eigenvectors = np.linalg.eigh(np.eye(len(codes)) - overlaps)
    basis = eigenvectors[:, eigenvalues > 1e-13]
    solution = basis @ (basis.T @ rhs / eigenvalues[eigenvalues > 1e-13])
    return dict(zip(codes, (solution / scale).tolist()))

"""Cluster accounts by activity, payment size and foreign currency usage."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.plans.accounts import ACCOUNT_COLUMN
from tallyhouse.plans.valuation import with_usd_rate

FEATURES = ["log_count", "mean_log_usd", "foreign_share"]
# A feature whose standard deviation is below this is constant up to floating-point noise.
CONSTANT_FEATURE_TOLERANCE = 1e-12
# K-means can converge to a poor local optimum, so keep the best of several runs.
RESTARTS = 3


def account_features(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute one feature row per account from its payments with a positive USD value."""
    payments = filter_not_null(transactions, ACCOUNT_COLUMN).where(col("amount") > 0)
    return (
        with_usd_rate(payments, versions)
        .where(col("usd_rate") > 0)
        .groupBy(ACCOUNT_COLUMN, "currency_code")
        .agg(
            count("*").alias("n"),
            F.sum(log("amount") + log("usd_rate")).alias("log_usd"),
        )
        .groupBy(ACCOUNT_COLUMN)
        .agg(
            log(F.sum("n")).alias("log_count"),
            (F.sum("log_usd") / F.sum("n")).alias("mean_log_usd"),
            ((F.sum("n") - F.max("n")) / F.sum("n")).alias("foreign_share"),
        )
    )


def segment(features: DataFrame, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Assign each account a ``segment`` using k-means on the standardized features.

    The fit uses all accounts; those with identical features become one weighted point.
    """
    accounts = checkpoint(features)
    means, stddevs = accounts.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if means[0] is None:
        return accounts.withColumn("segment", lit(0))
    scaled_features = [
        (col(name) - mean) / stddev if stddev > CONSTANT_FEATURE_TOLERANCE else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    feature_vector = array_to_vector(array(*scaled_features)).alias("features")
    weighted_df = accounts.groupBy(*FEATURES).agg(count("*").alias("weight"))
    fit = partial(
        _fit, checkpoint(weighted_df.select(feature_vector, "weight")), num_segments
    )
    models = run_concurrently(
        accounts.sparkSession, *(partial(fit, seed + n) for n in range(RESTARTS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(accounts.select("*", feature_vector)).drop("features")


def _fit(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="weight", predictionCol="segment"
    )
    return kmeans.setInitSteps(3).setMaxIter(100).setTol(2e-3).fit(points)

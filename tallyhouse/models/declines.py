"""Predict transaction declines from type, amount and hour.

All features are categorical, so the training rows aggregate to a few thousand weighted
combinations. The transactions are scanned twice; training iterates only over the aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    lit,
    log,
    lower,
    trim,
    width_bucket,
)

from tallyhouse.cluster import checkpoint
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.skew import lookup_join

FEATURES = ["kind", "hour", "size_band"]
# Number of amount buckets on each side of the currency mean, each 0.5 natural log units wide.
SIZE_BANDS = 8


def label_transactions(transactions: DataFrame) -> DataFrame:
    """Add the ``declined`` label, dropping transactions with a null timestamp or status."""
    is_declined = lower(trim("status")) == "declined"
    return filter_not_null(transactions, "transaction_dt", "status").withColumn(
        "declined", is_declined
    )


@dataclass(frozen=True)
class DeclineModel:
    """A logistic regression and the per-currency mean log amounts used to center amounts."""

    levels: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> DeclineModel:
        """Train on the output of ``label_transactions``."""
        levels = checkpoint(
            train_df.groupBy("currency_code").agg(avg(_log_amount()).alias("level"))
        )
        # A pseudocount of 0.5 per class keeps the fit finite on single-class training data.
        prior = train_df.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double").alias("label"), lit(0.5).alias("weight")
        )
        weighted_df = checkpoint(
            _with_features(train_df, levels)
            .groupBy(*FEATURES, col("declined").cast("double").alias("label"))
            .agg(count("*").cast("double").alias("weight"))
            .unionByName(prior, allowMissingColumns=True)
        )
        regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
        return cls(levels, regression.fit(_hash_features(weighted_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeclineModel:
        """Load a model written by ``save``."""
        levels = spark.read.schema("currency_code int, level double").parquet(
            f"{path}/levels"
        )
        return cls(levels, LogisticRegressionModel.load(f"{path}/classifier"))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already be in use."""
        self.levels.write.parquet(f"{path}/levels")
        self.classifier.save(f"{path}/classifier")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add the decline probability ``risk`` to every row. Null or unseen values are neutral."""
        scored = self.classifier.transform(
            _hash_features(_with_features(transactions, self.levels))
        )
        return scored.select(
            *transactions.columns, vector_to_array("probability")[1].alias("risk")
        )


def _log_amount() -> Column:
    return log(F.abs("amount"))


def _with_features(transactions: DataFrame, levels: DataFrame) -> DataFrame:
    bound = lit(SIZE_BANDS / 2)
    bucket = width_bucket(_log_amount() - col("level"), -bound, bound, 2 * SIZE_BANDS)
    return lookup_join(transactions, levels, ["currency_code"]).withColumns(
        {
            "kind": lower(trim("transaction_type")),
            "hour": hour("transaction_dt").cast("string"),
            "size_band": bucket.cast("string"),
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    """Hash the features. With no vocabulary, dirty type values cannot grow the model."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**13)
    return hasher.transform(df)

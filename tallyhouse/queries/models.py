"""Queries that fit a model to the extracts and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import new_scratch_location
from tallyhouse.functions.dates import DateWindow, Day, day_of, parse_day
from tallyhouse.models import amounts, declines, forecast, rules, segments, shifts
from tallyhouse.sources.dataset import Dataset


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    train_from: Day = "2024-01-01",
    train_through: Day = "2024-03-17",
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily transaction counts per currency as a baseline for monitoring."""
    train_window = DateWindow.of(train_from, train_through)
    return forecast.forecast_volume(
        Dataset(spark, data_dir).transactions(), train_window, horizon_days
    )


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount outliers, such as unit errors, per currency and transaction type."""
    return amounts.find_amount_outliers(Dataset(spark, data_dir).transactions())


def score_decline_risk(
    spark: SparkSession, data_dir: str, score_from: Day = "2024-03-01"
) -> DataFrame:
    """Train a decline model on days before ``score_from``, save and reload it, and score the rest."""
    labelled = declines.label_transactions(Dataset(spark, data_dir).transactions())
    in_scoring_period = day_of("transaction_dt") >= parse_day(score_from)
    model_path = new_scratch_location(spark, "decline-model")
    declines.DeclineModel.fit(labelled.where(~in_scoring_period)).save(model_path)
    scored = declines.DeclineModel.load(spark, model_path).score(
        labelled.where(in_scoring_period)
    )
    return scored.select("operation_id", "transaction_dt", "declined", "risk")


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's features and assign it to one of four segments."""
    return segments.segment(
        segments.account_features(*Dataset(spark, data_dir).staged())
    )


def suggest_quality_rules(
    spark: SparkSession, data_dir: str, recent_days: int = 14
) -> DataFrame:
    """Suggest data quality rules for null rates, allowed values, lengths and ranges."""
    return rules.suggest(*Dataset(spark, data_dir).staged(), recent_days)


def explain_metric_shift(
    spark: SparkSession, data_dir: str, min_shift: float = 0.25
) -> DataFrame:
    """Attribute large metric shifts to currencies, countries, types, accounts and rate changes."""
    return shifts.explain_shifts(*Dataset(spark, data_dir).staged(), min_shift)

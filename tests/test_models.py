"""Validate the models against brute-force results, held-out days and injected anomalies."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import DateWindow
from tallyhouse.models import amounts, declines, forecast, rules, segments, shifts
from tallyhouse.queries import models
from tallyhouse.queries.definitions import definition
from tallyhouse.schemas import TRANSACTIONS
from tests.awkward import write_extracts
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    payment,
    run_sql,
    staged,
    collect_tuples,
    make_rate_version,
)

FEATURES_SCHEMA = "account_number_from string, log_count double, mean_log_usd double, foreign_share double"


@pytest.fixture(scope="module", params=["extracts", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "extracts":
        return data_root / "sf0.01"
    return write_extracts(tmp_path_factory.mktemp("awkward"))


def make_noon_timestamp(day_offset: int) -> str:
    return f"{date(2024, 1, 1) + timedelta(days=day_offset)} 12:00:00"


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline_on_held_out_days(spark, data_root, size):
    forecasts = models.forecast_daily_volume(spark, str(data_root / size)).toPandas()
    assert (forecasts.groupby("currency_from").size() == 14).all()
    assert (forecasts.forecast_count >= 0).all()
    high_volume = forecasts[forecasts.baseline_count >= 50]
    error = (high_volume.forecast_count - high_volume.actual_count).abs().sum()
    assert (
        error
        <= 0.7 * (high_volume.baseline_count - high_volume.actual_count).abs().sum()
    )


def test_forecast_follows_trend_and_ignores_outages_and_future_rows(spark):
    rows = [
        payment("p", "1", make_noon_timestamp(day))
        for day in range(56)
        if day != 30
        for _ in range(60 + day)
    ]
    rows += [
        payment("p", "1", make_noon_timestamp(57), currency)
        for currency in (840, 978)
        for _ in range(500)
    ]
    rows += [
        payment("p", "1", make_noon_timestamp(3), 392),
        payment("p", "1", make_noon_timestamp(3), None),
    ]
    rows += [payment("p", "1", None)]
    training_window = DateWindow.of("2024-01-01", "2024-02-25")
    forecasts = forecast.forecast_volume(
        make_df(spark, rows, TRANSACTIONS), training_window, 7
    ).toPandas()
    by_currency = (
        forecasts.sort_values("date_update")
        .groupby("currency_from")
        .forecast_count.agg(list)
    )
    assert by_currency.to_dict() == {
        392: pytest.approx([0] * 7, abs=0.1),
        840: pytest.approx(list(range(116, 123)), rel=0.08),
    }


def test_amount_outliers_match_dense_least_squares_fit(spark, folder):
    pdf = run_sql(
        """SELECT currency_code, transaction_type, ln(amount) AS size FROM bank_transactions
           WHERE amount > 0 AND currency_code IS NOT NULL""",
        folder,
    ).to_pandas()
    design_matrix = np.hstack(
        [
            pd.get_dummies(pdf[name], dummy_na=True, dtype=float)
            for name in pdf.columns[:2]
        ]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, pdf["size"], rcond=1e-9)[0]
    scores = (pdf["size"] - fitted) / np.sqrt(np.mean((pdf["size"] - fitted) ** 2))
    transactions = spark.read.parquet(str(folder / "bank_transactions.parquet"))
    actual = amounts.find_amount_outliers(transactions, limit=2).toPandas()
    assert len(actual) > 0
    assert sorted(actual.score) == pytest.approx(sorted(scores[scores.abs() > 2]))
    assert sorted(actual.expected_amount) == pytest.approx(
        sorted(np.exp(fitted[scores.abs() > 2]))
    )


def test_perfect_fit_has_no_amount_outliers(spark):
    rows = [
        payment("p", str(amount * scale), None, currency, kind=kind)
        for currency, scale in ((840, 1), (392, 150))
        for kind, amount, row_count in (("fee", 3, 90), (None, 70, 1))
        for _ in range(row_count)
    ]
    isolated_row = payment("p", "5", None, 978, kind="null")
    assert amounts.find_amount_outliers(
        make_df(spark, [*rows, isolated_row], TRANSACTIONS)
    ).isEmpty()


def test_decline_risk_auc_and_calibration_on_held_out_days(spark, data_root):
    scored = models.score_decline_risk(spark, str(data_root / "sf0.01")).toPandas()
    n_positive = scored.declined.sum()
    n_negative = (~scored.declined).sum()
    rank_sum = scored.risk.rank()[scored.declined].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.70
    assert scored.risk.mean() == pytest.approx(scored.declined.mean(), abs=0.02)


def test_null_and_unseen_values_are_scored_independently_of_status(spark):
    training_df = declines.label_transactions(
        make_df(spark, [payment("p", "5", make_noon_timestamp(0))] * 30, TRANSACTIONS)
    )
    scoring_rows = [
        payment("p", amount, make_noon_timestamp(1), currency, status=status, kind=kind)
        for amount, currency, kind in (("0", 1, "new"), (None, None, None))
        for status in ("settled", "declined")
    ]
    scored = declines.DeclineModel.fit(training_df).score(
        make_df(spark, scoring_rows, TRANSACTIONS)
    )
    risks = collect_tuples(scored.select("amount", "risk"))
    assert (len(risks), len(set(risks))) == (4, 2)
    assert all(0 <= risk <= 1 for _, risk in risks)


def test_accounts_are_assigned_to_nearest_centroid(spark, folder):
    actual = models.segment_accounts(spark, str(folder)).toArrow()
    expected_features = run_sql(definition("account_features"), folder)
    assert_same_table(actual.drop_columns("segment"), expected_features)
    accounts = actual.to_pandas()
    points = accounts[segments.FEATURES]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(accounts.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == accounts.segment).mean() >= 0.98
    within_cluster_distances = distances[np.arange(len(accounts)), accounts.segment]
    assert within_cluster_distances.sum() <= 0.5 * (points.to_numpy() ** 2).sum()


def test_four_distinct_points_produce_four_segments(spark):
    rows = [(f"a{n}", 0.0, float(n if n < 4 else 0), 0.0) for n in range(200)]
    actual = segments.segment(make_df(spark, rows, FEATURES_SCHEMA))
    assert_rows(actual.select("segment").distinct(), [(0,), (1,), (2,), (3,)])


def test_segments_are_fitted_on_all_distinct_feature_vectors(spark, monkeypatch):
    training_sizes = set()
    original_fit = segments._fit
    monkeypatch.setattr(
        segments,
        "_fit",
        lambda *args: training_sizes.add(args[0].count()) or original_fit(*args),
    )
    rows = [(f"a{n}", float(n % 300), 0.0, 0.0) for n in range(400)]
    assert segments.segment(make_df(spark, rows, FEATURES_SCHEMA)).count() == 400
    assert training_sizes == {300}


def test_recurring_low_volume_currency_is_allowed_with_own_amount_range(spark):
    usd_df = staged(
        spark, [payment("p", "10", make_noon_timestamp(day)) for day in range(44)]
    ).transactions
    rare_rows = [
        payment("p", "5000", make_noon_timestamp(day), currency=392)
        for day in range(0, 44, 2)
    ]
    rare_rows += [payment("p", "10", make_noon_timestamp(3), currency=999)] * 500
    rare_rows += [
        payment("p", "10", make_noon_timestamp(day), status="Settled ")
        for day in range(44)
    ]
    rare_df, versions = staged(spark, rare_rows)
    high_volume_df = usd_df.withColumn(
        "copy", explode(sequence(lit(1), lit(1000)))
    ).drop("copy")
    suggested = rules.suggest(high_volume_df.union(rare_df), versions).toPandas()
    suggested = suggested[suggested.table_name == "bank_transactions"]
    allowed_values = set(suggested[suggested.kind == "allowed_value"].value)
    assert allowed_values == {"840", "392", "NL", "settled", "fee"}
    (jpy_rule,) = suggested[
        suggested.scope.str.startswith("currency_code = 392")
    ].itertuples()
    assert (jpy_rule.condition, jpy_rule.past_rows) == (
        "amount BETWEEN 1000.0 AND 25000.0",
        15,
    )


def test_metric_shifts_are_attributed_to_injected_account_and_rate(spark):
    payments = [
        payment("p", "10", make_noon_timestamp(day), currency, account=f"a{n}")
        for day in range(12)
        for currency in (840, 978)
        for n in range(25)
    ]
    payments.append(
        payment("p", "1000", make_noon_timestamp(8), account="whale", kind="wire_out")
    )
    versions = [
        make_rate_version(
            0,
            currency,
            make_noon_timestamp(day)[:10],
            "11" if (day, currency) == (10, 978) else "1",
        )
        for day in range(12)
        for currency in (840, 978)
    ]
    causes = defaultdict(dict)
    for row in shifts.explain_shifts(*staged(spark, payments, versions)).collect():
        cause = (row.member, row.usd_change, row.share_of_change)
        causes[row.date_update.day][row.dimension] = cause
    assert causes.keys() == {9, 11}
    assert causes[9]["account_number_from"] == ("whale", 1000, 1)
    assert causes[9]["transaction_type"] == ("wire_out", 1000, 1)
    assert "rate_change" not in causes[9]
    assert causes[11]["rate_change"] == ("978", 2500, 1)
    assert "account_number_from" not in causes[11]


@pytest.mark.parametrize(
    "query", [models.suggest_quality_rules, models.explain_metric_shift]
)
def test_exploratory_queries_return_rows_on_dirty_data(spark, folder, query):
    assert query(spark, str(folder)).collect()

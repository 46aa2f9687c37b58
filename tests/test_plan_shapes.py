"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.functions.dates import DateWindow
from tallyhouse.plans.mart import compute_daily_totals
from tallyhouse.queries import metrics, profiles, quality, rates, run_logs
from tallyhouse.sources.dataset import Dataset
from tests.support import staged

ONE_DAY = DateWindow.of("2024-02-15")


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, folder, final_plan):
    plan = final_plan(
        compute_daily_totals(Dataset(spark, folder).transactions(), ONE_DAY)
    )
    assert "GreaterThanOrEqual(transaction_dt,2024-02-15" in plan
    assert "LessThan(transaction_dt,2024-02-16" in plan
    assert (
        "struct<currency_code:int,amount:decimal(18,4),transaction_dt:timestamp_ntz>"
        in plan
    )


def test_date_filter_prunes_staging_partitions(spark, warehouse, final_plan):
    warehouse.transactions.replace(staged(spark).transactions)
    plan = final_plan(
        compute_daily_totals(warehouse.transactions.read(), DateWindow.of("2024-05-01"))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*date_update#\d+ >= 2024-05-01", plan)


@pytest.mark.parametrize(
    "query",
    [
        metrics.daily_currency_metrics,
        metrics.period_rollup,
        metrics.metrics_by_dimension,
        metrics.daily_account_activity,
        profiles.approx_daily_profile,
        profiles.audit_sample,
        profiles.daily_volume_monitor,
        quality.quality_report,
        quality.source_profile,
    ],
)
def test_scans_transactions_once_and_aggregates_before_shuffle(
    spark, folder, final_plan, query
):
    above_scan, *scan_suffixes = final_plan(query(spark, folder)).split(
        "bank_transactions.parquet"
    )
    assert len(scan_suffixes) == 1
    assert "Aggregate" in above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "query",
    [
        metrics.account_running_totals,
        metrics.convert_at_transaction_time,
        metrics.report_mart_rows,
        profiles.amount_percentiles,
        quality.suspected_double_postings,
        rates.rate_jump_alerts,
        run_logs.overlapping_runs,
    ],
)
def test_no_cross_join_python_udf_or_global_window(spark, folder, final_plan, query):
    plan = final_plan(query(spark, folder))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert not re.search(r"Window \[.*\n.*Sort.*\n(.*\n)?.*SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [metrics.top_accounts_by_month, profiles.audit_sample]
)
def test_rank_limits_apply_before_shuffle(spark, folder, final_plan, query):
    assert re.search("WindowGroupLimit .*Partial", final_plan(query(spark, folder)))

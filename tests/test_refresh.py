"""Tests for mart refreshes, quality checks and backfills."""

import pytest
from hypothesis import strategies as st

from tallyhouse import schemas
from tallyhouse.functions.dates import DateWindow
from tallyhouse.jobs.verify import create_views, verify
from tallyhouse.plans.diagnostics import find_outdated_rows
from tallyhouse.plans.rates import current_rates
from tallyhouse.queries.quality import quality_report, source_profile
from tests.support import (
    MART_ROWS,
    PAYMENTS,
    RATE_VERSION_ROWS,
    assert_rows,
    make_df,
    payment,
    staged,
    collect_tuples,
    make_rate_version,
)

BOTH_DAYS = DateWindow.of("2024-05-01", "2024-05-02")


def test_outdated_rows_report_reason_and_difference(spark):
    up_to_date_row = ("2024-05-01", 840, "120.50", "120.50", 2)
    outdated_cases = [
        (("2024-05-01", 978, "85", "102", 1), ("92.65", "-9.35", "rate_differs")),
        (("2024-05-02", 840, "200", None, 1), ("200", "200", "rate_arrived")),
        (("2024-05-02", 978, "10", "11", 1), (None, None, "rate_withdrawn")),
        (("2023-01-01", 840, "1", "1", 1), (None, None, "no_rate_held")),
    ]
    mart_df = make_df(
        spark, [up_to_date_row, *(row for row, _ in outdated_cases)], schemas.MART
    )
    _, versions_df = staged(
        spark,
        versions=[*RATE_VERSION_ROWS, make_rate_version(5, 978, "2024-05-02", None)],
    )
    assert_rows(
        find_outdated_rows(mart_df, current_rates(versions_df)),
        [row + diff for row, diff in outdated_cases],
    )


def test_verification_starts_from_empty_warehouse(spark, warehouse):
    warehouse.mart.replace(
        make_df(spark, [("2023-01-01", 840, "1", None, 1)], schemas.MART)
    )
    result = verify(warehouse, staged(spark), BOTH_DAYS, expected_mart_rows=4)
    assert result.first_failure == {"unexpected_mart_rows": 3}
    assert_rows(result.mart, MART_ROWS)


def test_views_reflect_table_updates(spark, warehouse):
    report_view, profile_view = create_views(warehouse)
    refund_df = make_df(spark, [payment("p", "-1", None)], schemas.TRANSACTIONS)
    for count in (1, 2):
        warehouse.transactions.append(refund_df)
        failed_df = (
            spark.table(report_view)
            .where("failure_count > 0")
            .select("label", "failures_text")
        )
        assert_rows(failed_df, [("Negative Amounts", f"{count} failures")])
        assert dict(collect_tuples(spark.table(profile_view)))[
            "transactions.row_count"
        ] == str(count)


def test_query_views_reflect_source_extract_updates(spark, tmp_path):
    data_dir = tmp_path / "the `extracts`"
    transactions_df, versions_df = staged(spark)
    transactions_df.write.parquet(f"{data_dir}/bank_transactions.parquet")
    versions_df.write.parquet(f"{data_dir}/rate_versions.parquet")
    make_df(spark, MART_ROWS, schemas.MART).write.parquet(
        f"{data_dir}/prior_metrics.parquet"
    )
    report_df = quality_report(spark, str(data_dir))
    profile_df = source_profile(spark, str(data_dir))
    assert set(collect_tuples(spark.table("quality_check_results"))) == set(
        collect_tuples(report_df)
    )
    assert set(collect_tuples(spark.table("profiling_results"))) == set(
        collect_tuples(profile_df)
    )
    refund_df = staged(spark, [payment("p5", "-1", None)]).transactions
    refund_df.write.mode("append").parquet(f"{data_dir}/bank_transactions.parquet")
    failed_df = spark.table("quality_check_results").where("failure_count > 0")
    assert_rows(
        failed_df.select("check_name", "failure_count"), [("negative_amounts", 1)]
    )
    assert (
        dict(collect_tuples(spark.table("profiling_results")))["transactions.row_count"]
        == "5"
    )


PAYMENT_STRATEGY = st.builds(
    payment,
    st.none() | st.just("p"),
    st.none() | st.decimals(-1000, 1000, places=4),
    st.sampled_from([row[-1] for row in PAYMENTS]),
    st.sampled_from([840, 978, None]),
)

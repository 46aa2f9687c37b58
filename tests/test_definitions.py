"""Compare query results with their reference SQL definitions, where one exists."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.queries import (
    files,
    metrics,
    profiles,
    quality,
    rates,
    run_logs,
    streams,
)
from tallyhouse.queries.definitions import get_statement_names, definition
from tests.awkward import write_extracts
from tests.support import assert_same_table, run_sql

QUERIES = {
    name: function
    for module in (
        files,
        metrics,
        profiles,
        quality,
        rates,
        run_logs,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and name in get_statement_names()
}
SKEW_AWARE_QUERIES = [
    "account_running_totals",
    "attach_daily_rate",
    "convert_at_transaction_time",
    "load_sources_to_staging",
    "overlapping_runs",
    "rate_version_history",
    "suspected_double_postings",
]
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "column_profile",
    "mart_kpis",
    "publish_report",
    "quality_report",
    "source_profile",
    "source_required_fields",
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("awkward"))


def check(spark, name, folder):
    actual = QUERIES[name](spark, str(folder)).toArrow()
    assert_same_table(actual, run_sql(definition(name), folder))


def check_selected_queries(request, spark, folder) -> dict[str, Future]:
    """Check the selected tests' queries concurrently, since a single query leaves cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return {name: pool.submit(check, spark, name, folder) for name in names}


@pytest.fixture(scope="module")
def on_the_extracts(request, spark, data_root):
    return check_selected_queries(request, spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward):
    return check_selected_queries(request, spark, awkward)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    folder = write_extracts(tmp_path_factory.mktemp("empty"), empty=True)
    return check_selected_queries(request, spark, folder)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_sql_with_hot_keys_split(spark, awkward, name):
    check(spark, name, awkward)

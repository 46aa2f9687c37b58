"""Tests for the JDBC target, using an embedded Derby database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.database import MAX_CONNECTIONS_CONF, URL_CONF, DatabaseTable
from tests.support import PAYMENTS, assert_rows, make_df, payment


@pytest.fixture
def target(spark):
    return DatabaseTable.configured(spark)


def test_task_retries_do_not_duplicate_rows(spark, target, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode=None, properties=None):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    df = make_df(spark, PAYMENTS, TRANSACTIONS)
    target.replace(df)
    assert_rows(target.read(df), PAYMENTS)


def test_loads_bounded_ranges_across_configured_connections(
    spark, configure, monkeypatch
):
    configure(MAX_CONNECTIONS_CONF, 2)
    monkeypatch.setattr("tallyhouse.sources.database.ROWS_PER_RANGE", 20)
    range_sizes_per_connection = []
    load_ranges = DatabaseTable._load_ranges

    def spy_load_ranges(table, ranges, *names):
        range_sizes_per_connection.append([size for _, size in ranges])
        load_ranges(table, ranges, *names)

    monkeypatch.setattr(DatabaseTable, "_load_ranges", spy_load_ranges)
    target = DatabaseTable.configured(spark)
    payments = [payment(f"p{n}", "1", None) for n in range(80)]
    target.replace(df := make_df(spark, payments, TRANSACTIONS))
    assert range_sizes_per_connection == [[20, 20], [20, 20]]
    assert_rows(target.read(df), payments)
    target.replace(df.limit(0))
    assert_rows(target.read(df), [])


def test_failed_load_preserves_existing_rows(spark, target):
    df = make_df(spark, PAYMENTS, TRANSACTIONS)
    target.replace(df)
    conflicting = [payment("twice", "1", None), payment("twice", "2", None)]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.replace(make_df(spark, conflicting, TRANSACTIONS))
    assert_rows(target.read(df), PAYMENTS)


def test_reads_url_from_config_and_validates_table_name(spark, configure):
    # Placeholder URL; no connection is opened.
    configure(URL_CONF, "jdbc:postgresql://warehouse.example/payments")
    assert DatabaseTable.configured(spark).url.endswith("/payments")
    with pytest.raises(ValueError):
        DatabaseTable.configured(spark, "two words")

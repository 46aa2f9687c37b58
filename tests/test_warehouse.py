"""Tests for catalog tables: idempotent writes, recovery, schema evolution and table discovery."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.functions.dates import DateWindow
from tallyhouse.jobs.maintenance import compact, count_files_per_partition, purge
from tallyhouse.warehouse import Table, Warehouse, catalog, layout
from tallyhouse.warehouse.table import ROWS_PER_FILE_CONF
from tests.support import (
    MART_ROWS,
    PAYMENTS,
    assert_rows,
    make_df,
    payment,
    count_rows_read,
    staged,
    collect_tuples,
)

MAY_1 = DateWindow.of("2024-05-01")
UNDATED_MART_ROW = (None, 840, "1", "1", 1)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new prefix to simulate a new session without a metastore."""
    return Warehouse(warehouse.spark, warehouse.location, f"again_{warehouse.prefix}")


def test_tables_are_rediscovered_without_metastore(spark, warehouse):
    warehouse.mart.replace(make_df(spark, [*MART_ROWS, UNDATED_MART_ROW], schemas.MART))
    reopened = reopen_warehouse(warehouse)
    reopened.ensure_tables()
    assert_rows(reopened.mart.read(), [*MART_ROWS, UNDATED_MART_ROW])
    reopened.mart.delete(MAY_1)
    assert_rows(
        reopen_warehouse(reopened).mart.read(), [MART_ROWS[2], UNDATED_MART_ROW]
    )


def test_cleanup_drops_only_scratch_namespaces(spark, warehouse, monkeypatch):
    monkeypatch.setattr(catalog, "_scratch_warehouses", [])
    scratch_table = Warehouse.scratch(spark).mart.name
    persistent_table = warehouse.mart.name
    catalog.drop_scratch_warehouses()
    assert not spark.catalog.databaseExists(scratch_table.split(".")[0])
    assert spark.catalog.tableExists(persistent_table)


def test_rejects_namespace_with_conflicting_location(spark, warehouse, tmp_path):
    warehouse.ensure_tables()
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).ensure_tables()


def test_reset_rejects_directory_not_owned_by_warehouse(spark, warehouse, tmp_path):
    unrelated_file = tmp_path / "staging" / "transactions" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).reset()
    assert unrelated_file.exists()


def test_replace_preserves_partition_files_outside_date_window(spark, warehouse):
    mart = warehouse.mart
    mart.replace(make_df(spark, MART_ROWS, schemas.MART))
    other_files = [path for path in mart.read().inputFiles() if "2024-05-02" in path]
    mart.replace(make_df(spark, [], schemas.MART), MAY_1)
    assert mart.read().inputFiles() == other_files


def test_rejects_rows_outside_date_window(spark, warehouse):
    with pytest.raises(ValueError, match="2024-05-02"):
        warehouse.mart.replace(make_df(spark, MART_ROWS, schemas.MART), MAY_1)
    with pytest.raises(ValueError, match="outside"):
        warehouse.mart.rewrite(
            make_df(spark, [MART_ROWS[0], UNDATED_MART_ROW], schemas.MART),
            {MAY_1.start},
        )
    assert warehouse.mart.read().isEmpty()


def test_rejects_rows_missing_required_column(spark, warehouse):
    with pytest.raises(ValueError, match="lack amount$"):
        warehouse.transactions.replace(staged(spark).transactions.drop("amount"))


def test_upsert_uses_null_safe_key_matching(spark, warehouse):
    warehouse.mart.replace(make_df(spark, [*MART_ROWS, UNDATED_MART_ROW], schemas.MART))
    new_rows = [
        ("2024-05-01", 840, "1", "1", 9),
        (None, 840, "2", "2", 2),
        ("2024-05-03", None, "3", None, 1),
    ]
    for _ in range(2):
        warehouse.mart.upsert(make_df(spark, new_rows, schemas.MART), schemas.MART_KEY)
    assert_rows(warehouse.mart.read(), [*MART_ROWS[1:], *new_rows])


def test_rewrite_interrupted_after_delete_is_recovered_once(
    spark, warehouse, monkeypatch
):
    warehouse.mart.replace(make_df(spark, MART_ROWS, schemas.MART))

    def drop_partitions_and_crash(table, _df, partitions):
        table._drop(partitions)
        raise InterruptedError

    new_row = ("2024-05-01", 826, "1", "1", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite", drop_partitions_and_crash)
        warehouse.mart.upsert(make_df(spark, [new_row], schemas.MART), schemas.MART_KEY)
    reopened = reopen_warehouse(warehouse)
    assert_rows(reopened.mart.read(), [*MART_ROWS, new_row])
    reopened.mart.delete(MAY_1)
    assert_rows(reopen_warehouse(reopened).mart.read(), MART_ROWS[2:])


def test_schema_evolution_adds_only_missing_columns_to_legacy_rate_table(
    spark, warehouse
):
    legacy_table = warehouse.table(
        replace(layout.RATE_VERSIONS, schema=schemas.LEGACY_RATES)
    )
    legacy_table.replace(
        make_df(spark, [(978, 840, "2023-10-01", "1.05")], schemas.LEGACY_RATES)
    )
    assert_rows(
        warehouse.rate_versions.read(), [(None, 978, 840, "2023-10-01", "1.05", None)]
    )
    assert warehouse.rate_versions.add_missing_columns() == []


def test_reset_truncates_tables(spark, warehouse):
    transactions_df, versions_df = staged(spark)
    warehouse.transactions.replace(transactions_df)
    warehouse.rate_versions.replace(versions_df)
    assert warehouse.row_count("staging.transactions") == 4
    warehouse.reset()
    assert [table.read().count() for table in warehouse.ensure_tables()] == [0, 0, 0, 0]
    with pytest.raises(ValueError):
        warehouse.row_count("staging.unknown")


def test_purge_drops_date_partitions_and_preserves_undated_rows(spark, warehouse):
    undated_payment = payment("p5", "1", None)
    warehouse.transactions.replace(
        make_df(spark, [*PAYMENTS, undated_payment], schemas.TRANSACTIONS)
    )
    warehouse.mart.replace(make_df(spark, MART_ROWS, schemas.MART))
    for _ in range(2):
        purge(warehouse, MAY_1)
    assert_rows(
        warehouse.transactions.read().select("operation_id"), [("p4",), ("p5",)]
    )
    assert_rows(warehouse.mart.read(), MART_ROWS[2:])


def test_skewed_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, warehouse, as_if_large
):
    warehouse.transactions.replace(
        staged(spark, PAYMENTS[:1] * 400 + PAYMENTS).transactions
    )
    file_counts = dict(
        collect_tuples(
            count_files_per_partition(warehouse.transactions).drop("row_count")
        )
    )
    assert file_counts[date(2024, 5, 1)] > 1
    assert file_counts[date(2024, 5, 2)] == 1


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    table = warehouse.transactions
    rows = [*PAYMENTS, payment(None, None, None)]
    for batch in (rows, rows, rows[:1]):
        table.append(make_df(spark, batch, schemas.TRANSACTIONS))
    assert_rows(
        compact(table), [("2024-05-01", 3, 1), ("2024-05-02", 2, 1), (None, 2, 1)]
    )
    assert_rows(
        table.read().select(*schemas.TRANSACTIONS.names), [*rows, *rows, rows[0]]
    )
    files = table.read().inputFiles()
    compact(table)
    assert table.read().inputFiles() == files


def stage_rows_twice(warehouse: Warehouse, rows: list[tuple]) -> Table:
    for _ in range(2):
        warehouse.transactions.append(
            make_df(warehouse.spark, rows, schemas.TRANSACTIONS)
        )
    return warehouse.transactions


def test_compaction_takes_five_scans(spark, warehouse):
    table = stage_rows_twice(warehouse, [*PAYMENTS, payment(None, None, None)])
    assert count_rows_read(spark, lambda: compact(table)) == 5 * table.read().count()


def test_compaction_handles_split_partition_with_duplicate_ids(
    spark, warehouse, configure
):
    configure(ROWS_PER_FILE_CONF, 200)
    rows = [payment(key, "1", "2024-05-01 08:00:00") for key in [None, *["p"] * 59]]
    rows += [PAYMENTS[3], payment(None, None, None)]
    for _ in range(2):
        table = stage_rows_twice(warehouse, rows)
    assert count_rows_read(spark, lambda: compact(table)) == 6 * table.read().count()
    assert_rows(table.read().select(*schemas.TRANSACTIONS.names), rows * 4)
    assert (
        table.rows_of(make_df(spark, [("p",)], "operation_id string")).count() == 4 * 59
    )


def test_compaction_rejects_corrupted_copy(warehouse, monkeypatch):
    table = stage_rows_twice(warehouse, PAYMENTS)
    original_conform = Table._conform
    # Deliberately corrupt the amounts before they are written to the journal.
    monkeypatch.setattr(
        table,
        "_conform",
        lambda df: original_conform(table, df.withColumn("amount", -col("amount"))),
    )
    with pytest.raises(RuntimeError, match="Rows changed"):
        compact(table)
    assert_rows(table.read().select(*schemas.TRANSACTIONS.names), PAYMENTS * 2)


def test_compaction_preserves_concurrently_appended_rows(spark, warehouse, monkeypatch):
    table = stage_rows_twice(warehouse, PAYMENTS)
    original_write_parquet = DataFrameWriter.parquet

    def write_and_append(*args):
        original_write_parquet(*args)
        table.append(make_df(spark, PAYMENTS, schemas.TRANSACTIONS))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_append)
    with pytest.raises(RuntimeError, match="Rows changed"):
        compact(table)
    assert_rows(table.read().select(*schemas.TRANSACTIONS.names), PAYMENTS * 3)


def test_compaction_is_noop_for_empty_table(warehouse):
    assert_rows(compact(warehouse.transactions), [])

"""Tests for the batch pipeline, from CSV files to staging, the mart and the published report."""

from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.cluster import new_scratch_location
from tallyhouse.jobs import batch
from tallyhouse.jobs.load import (
    MALFORMED_RECORDS,
    load_staging,
    load_well_formed,
    preview,
)
from tallyhouse.jobs.publish import SNAPSHOT, check_snapshot, publish_panels
from tallyhouse.warehouse import Warehouse, layout
from tests.support import (
    RATE_VERSION_ROWS,
    assert_rows,
    write_source_files,
    make_df,
)


def test_failed_batch_does_not_publish_report(spark, warehouse, tmp_path):
    summary = batch.run_batch(
        warehouse,
        write_source_files(tmp_path, versions=RATE_VERSION_ROWS[:1]),
        enforce=False,
    )
    publish_panels(warehouse, summary)
    assert not spark.catalog.databaseExists(f"{warehouse.prefix}report")


def test_missing_snapshot_is_reported_stale_and_not_created(spark, warehouse):
    assert check_snapshot(warehouse, make_df(spark, [], schemas.MART)).is_stale
    assert not warehouse.holds(SNAPSHOT)


def test_rejects_invalid_date_range_before_loading(warehouse, tmp_path):
    with pytest.raises(ValueError):
        batch.run_batch(
            warehouse, write_source_files(tmp_path), "2024-05-02", "2024-05-01"
        )
    assert not warehouse.holds(layout.TRANSACTIONS)


def test_load_cleans_up_scratch_files(spark, warehouse, tmp_path):
    scratch_dir = Path(new_scratch_location(spark, "unused")).parent.parent
    files_before = set(scratch_dir.rglob("*.parquet"))
    assert load_staging(warehouse, write_source_files(tmp_path)).ledger.count() == 2
    assert set(scratch_dir.rglob("*.parquet")) == files_before


def test_multiline_records_load_into_target_schema_only(spark, warehouse, tmp_path):
    load_staging(warehouse, write_source_files(tmp_path))
    # The second amount is intentionally malformed.
    csv_text = (
        'operation_id,currency_code,amount\n"two\nlines",840,1\n"also\r\ntwo",840,n/a\n'
    )
    (tmp_path / "more.csv").write_bytes(csv_text.encode())
    target_warehouse = Warehouse(
        spark, warehouse.location, warehouse.prefix, staging="landing", dwh="marts"
    )
    load_well_formed(target_warehouse, str(tmp_path / "more.csv"), multiline=True)
    loaded_df = spark.table(f"{warehouse.prefix}landing.transactions")
    assert_rows(loaded_df.select("operation_id"), [("two\nlines",)])
    quarantined_df = (
        target_warehouse.table(MALFORMED_RECORDS).read().select("line_no", "line_text")
    )
    assert_rows(quarantined_df, [(4, '"also\r\ntwo",840,n/a')])
    assert spark.catalog.tableExists(f"{warehouse.prefix}marts.global_metrics")
    assert warehouse.transactions.read().count() == 4

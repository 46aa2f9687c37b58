"""Comparing two full extracts."""

from tallyhouse.cluster import ROWS_PER_TASK_SETTING
from tallyhouse.jobs.extracts import EXTRACT_CHANGES, diff_extracts
from tallyhouse.plans.extracts import (
    COMPARED_COLUMNS,
    describe_changes,
    get_changed_operation_rows,
)
from tallyhouse.schemas import TRANSACTIONS
from tests.support import assert_rows, make_df, payment

IDS = [None, *(f"p{n}" for n in range(19))]
OLD_PAYMENTS = [
    payment(operation_id, "1", "2024-05-01 08:00:00") for operation_id in IDS
]
NEW_PAYMENTS = [
    payment(operation_id, "2", "2024-05-02 08:00:00") for operation_id in IDS
]


def test_partition_count_scales_with_changes(
    spark, warehouse, tmp_path, configure, either_size
):
    configure(ROWS_PER_TASK_SETTING, 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    make_df(spark, OLD_PAYMENTS, TRANSACTIONS).write.parquet(old_path)
    make_df(spark, NEW_PAYMENTS, TRANSACTIONS).write.parquet(new_path)
    conf_before = spark.conf.getAll
    diff_df = diff_extracts(warehouse, old_path, new_path)
    assert (
        diff_df.rdd.getNumPartitions()
        == len(OLD_PAYMENTS + NEW_PAYMENTS) * len(COMPARED_COLUMNS) / 20
    )
    assert spark.conf.getAll == conf_before
    expected_change = (
        "updated",
        1,
        1,
        "amount,transaction_dt",
        "2024-05-01",
        "2024-05-02",
    )
    assert_rows(diff_df, [(operation_id, *expected_change) for operation_id in IDS])
    assert_rows(
        warehouse.table(EXTRACT_CHANGES).read(),
        [(*row, "updated") for row in NEW_PAYMENTS],
    )


def test_rows_are_repartitioned_before_unpivot(spark, capsys):
    old_df, new_df = (
        make_df(spark, rows, TRANSACTIONS) for rows in (OLD_PAYMENTS, NEW_PAYMENTS)
    )
    describe_changes(get_changed_operation_rows(old_df, new_df)).explain()
    assert "Exchange hashpartitioning" in capsys.readouterr().out.split("Expand")[1]

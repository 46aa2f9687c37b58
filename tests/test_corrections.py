"""Merging changes, removing duplicates and quarantining invalid transactions."""

import re
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import changes
from tallyhouse.warehouse import Table
from tallyhouse.warehouse.table import ROWS_PER_FILE_CONF
from tests.support import (
    assert_rows,
    make_change,
    make_df,
    payment,
    staged,
    make_withdrawal,
)

MOVED_PAYMENT = payment("p4", "50", "2024-05-01 09:00:00")
CHANGES = [
    make_change(2, MOVED_PAYMENT),
    make_change(2, MOVED_PAYMENT),
    make_withdrawal(1, "p4"),
    make_withdrawal(3, "p3"),
    make_withdrawal(4, "unknown"),
]


def stop(*_args):
    raise InterruptedError


def test_single_correction_rewrites_only_one_bucket(
    spark, warehouse, configure, capsys
):
    configure(ROWS_PER_FILE_CONF, 300)
    rows = [payment(f"p{n}", "1", "2024-05-01 08:00:00") for n in range(1500)]
    table = warehouse.transactions
    corrected = payment("p0", "2", "2024-05-01 08:00:00")
    table.replace(make_df(spark, rows, schemas.TRANSACTIONS))
    files_before = set(table.read().inputFiles())
    changes_df = make_df(
        spark, [make_change(1, corrected)], schemas.TRANSACTION_CHANGES
    )
    table.rows_of(changes_df).explain()
    assert re.search(r"PartitionFilters: \[[^]]*key_bucket", capsys.readouterr().out)
    changes.merge_changes(warehouse, changes_df)
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )
    assert_rows(
        table.read().select(*schemas.TRANSACTIONS.names), [corrected, *rows[1:]]
    )
    # A small append buckets the partition differently; a merge must still match all rows for the ID.
    table.append(make_df(spark, rows[:2], schemas.TRANSACTIONS))
    changes.merge_changes(warehouse, changes_df)
    assert_rows(
        table.read().select(*schemas.TRANSACTIONS.names),
        [corrected, rows[1], *rows[1:]],
    )
    table.replace(make_df(spark, rows[:1], schemas.TRANSACTIONS))
    assert table.read().count() == 1

"""Table maintenance: retention and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.functions.dates import DateWindow
from tallyhouse.operators.compare import fingerprint, observe_fingerprint
from tallyhouse.operators.keys import join_null_safe
from tallyhouse.warehouse import Table, Warehouse
from tallyhouse.warehouse.table import PartitionValue

ROWS_CHANGED_MESSAGE = (
    "Rows changed during compaction; is another job writing the table?"
)


def purge(warehouse: Warehouse, window: DateWindow) -> None:
    """Delete a date window from the mart and the staged transactions. Undated rows are kept."""
    warehouse.mart.delete(window)
    warehouse.transactions.delete(window)


def count_files_per_partition(table: Table) -> DataFrame:
    """Return ``files`` and ``row_count`` per partition, without reading any data column."""
    file_count = count_distinct("_metadata.file_name")
    return (
        table.spark.table(table.name)
        .groupBy(table.spec.partition)
        .agg(file_count.alias("files"), count("*").alias("row_count"))
    )


def compact(table: Table) -> DataFrame:
    """Compact each partition that has more files than its row count requires.

    The rewritten rows must match the original row count and checksum, and each partition's
    row count must be unchanged after compaction. Returns ``files_before`` and
    ``files_after`` per partition.
    """
    partition_column = table.spec.partition
    table.recover()
    counts_before = checkpoint(count_files_per_partition(table))
    partitions_to_compact = _find_partitions_to_compact(table, counts_before)
    if partitions_to_compact:
        _compact_partitions(table, partitions_to_compact)
    counts_after = checkpoint(count_files_per_partition(table))
    _require_same_rows(counts_before.drop("files"), counts_after.drop("files"))
    return join_null_safe(
        counts_before.select(partition_column, col("files").alias("files_before")),
        counts_after.select(partition_column, col("files").alias("files_after")),
        [partition_column],
        "inner",
    )


def _find_partitions_to_compact(
    table: Table, counts: DataFrame
) -> dict[PartitionValue, int]:
    """Return row counts for partitions that would each have fewer files if rewritten together."""
    candidates = counts.collect()
    while True:
        row_counts = {key: row_count for key, _, row_count in candidates}
        planned_files = table.plan_files(row_counts)
        compactable = [row for row in candidates if row.files > planned_files[row[0]]]
        if len(compactable) == len(candidates):
            return row_counts
        candidates = compactable


def _compact_partitions(table: Table, row_counts: dict[PartitionValue, int]) -> None:
    """Rewrite partitions, computing the checksum of their original rows in the same scan."""
    partitions = set(row_counts)

    def read_partitions() -> DataFrame:
        return table.read().where(table.in_partitions(partitions))

    source_files = set(read_partitions().inputFiles())
    rows, get_source_fingerprint = observe_fingerprint(read_partitions())

    def verify(rewritten: DataFrame) -> None:
        # Data files are immutable, so a concurrent write shows up as a change in the file list.
        if (
            fingerprint(rewritten) != get_source_fingerprint()
            or set(read_partitions().inputFiles()) != source_files
        ):
            raise RuntimeError(ROWS_CHANGED_MESSAGE)

    table.rewrite(rows, partitions, verify, row_counts)


def _require_same_rows(original: DataFrame, compacted: DataFrame) -> None:
    expected, actual = run_concurrently(
        original.sparkSession,
        lambda: fingerprint(original),
        lambda: fingerprint(compacted),
    )
    if actual != expected:
        raise RuntimeError(ROWS_CHANGED_MESSAGE)

"""A Parquet table in Spark's catalog, with idempotent write operations.

Parquet has no transactions, so a table supports one writer at a time, and readers may see a
partial write. Rerunning an interrupted write is guaranteed to complete it. Rows are only
ever removed by ``INSERT OVERWRITE``, ``DROP PARTITION`` and ``TRUNCATE TABLE``.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    pmod,
    spark_partition_id,
    transform,
    when,
)
from pyspark.sql.types import DateType, StructType

from tallyhouse.cluster import checkpoint, get_hadoop_path, estimate_num_tasks
from tallyhouse.functions.dates import day_of
from tallyhouse.operators.keys import join_null_safe
from tallyhouse.operators.skew import compute_skew_threshold, lookup_join
from tallyhouse.warehouse import buckets
from tallyhouse.warehouse.buckets import BUCKET_COLUMN

ROWS_PER_FILE_CONF = "spark.tallyhouse.rowsPerFile"
ROWS_PER_FILE = 5_000_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = date | int | None
# Identifies a physical partition (cell), the unit that Spark overwrites or drops: the partition
# value, plus the bucket label if the table is bucketed.
PartitionKey = tuple[PartitionValue, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``partition`` names a date or integer column of ``schema``. With ``day_from``, writes derive
    that column from the date of the named timestamp column. With ``bucket_by``, large partitions
    are hash-bucketed on that key. Writes may omit ``optional`` columns.
    """

    namespace: str
    name: str
    schema: StructType
    partition: str | None = None
    day_from: str | None = None
    bucket_by: str | None = None
    optional: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def cell_columns(self) -> list[str]:
        """The physical partition columns, including the bucket column if there is one."""
        return [
            name for name in (self.partition, self.bucket_by and BUCKET_COLUMN) if name
        ]

    def definition(self) -> str:
        """Return the DDL that follows the table name in ``CREATE TABLE``."""
        options = {"partitionOverwriteMode": "dynamic", **self.options}
        options_ddl = ", ".join(f"{name} '{value}'" for name, value in options.items())
        columns_ddl = self.schema.toDDL() + (
            f", {BUCKET_COLUMN} INT" if self.bucket_by else ""
        )
        partition_ddl = (
            f" PARTITIONED BY ({', '.join(self.cell_columns)})"
            if self.partition
            else ""
        )
        return f"({columns_ddl}) USING parquet OPTIONS ({options_ddl}){partition_ddl}"


class Table:
    """A handle for reading and writing one table. Obtain it from ``Warehouse.table``.

    Writes match columns by name and ignore extra columns. A partitioned write first counts its
    rows, so checkpoint inputs that are expensive to compute.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, name: str, journal_dir: str
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self._journal = journal_dir
        # Prevents another thread from recovering a rewrite that is still in progress.
        self._rewriting = Lock()

    def read(self) -> DataFrame:
        """Read the table, selecting the columns in the spec."""
        return self.spark.table(self.name).select(*self.spec.schema.names)

    def partitions(self) -> set[PartitionValue]:
        """Return the existing partition values, using only catalog metadata."""
        return {partition_key[0] for partition_key in self._cells()}

    def in_partitions(self, partitions: set[PartitionValue]) -> Column:
        """Build a filter that prunes the scan to ``partitions``."""
        column = col(self.spec.partition)
        dtype = self.spec.schema[self.spec.partition].dataType
        predicate = column.isin(
            *(lit(str(p)).cast(dtype) for p in sorted(partitions - {None}))
        )
        return predicate | column.isNull() if None in partitions else predicate

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose ``bucket_by`` key is in the materialized ``keys_df``.

        Only the buckets for those keys are scanned.
        """
        join_key = self.spec.bucket_by
        existing_df = self.spark.table(self.name)
        bucket_counts = sorted(
            {buckets.get_bucket_count_from_label(label) for _, label in self._cells()}
        )
        if bucket_counts and bucket_counts != [1]:
            labels = transform(
                lit(bucket_counts),
                lambda count: buckets.compute_bucket_label(join_key, count),
            )
            label_rows = keys_df.select(explode(labels)).distinct().collect()
            existing_df = existing_df.where(
                col(BUCKET_COLUMN).isin(*(label for (label,) in label_rows))
            )
        return lookup_join(
            existing_df, keys_df.select(join_key), [join_key], "left_semi"
        )

    def add_missing_columns(self) -> list[str]:
        """Add spec columns that are missing from the table; existing rows read them as null."""
        existing_columns = self.spark.table(self.name).columns
        missing = StructType(
            [
                column
                for column in self.spec.schema
                if column.name not in existing_columns
            ]
        )
        if missing.names:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toDDL()})")
        return missing.names

    def append(
        self, rows: DataFrame, row_counts: Mapping[PartitionValue, int] | None = None
    ) -> None:
        """Append rows. This is the only write that is not idempotent.

        Pass ``row_counts`` to skip the counting pass, as in ``replace``.
        """
        self.recover()
        self._insert(self._conform(rows), overwrite=False, row_counts=row_counts)

    def replace(
        self,
        rows: DataFrame,
        partitions: Container[PartitionValue] | None = None,
        row_counts: Mapping[PartitionValue, int] | None = None,
    ) -> None:
        """Overwrite ``partitions``, or the whole table, with ``rows``.

        A target partition that receives no rows is dropped. ``rows`` must not be read from this
        table; use ``rewrite`` for that. If keys are unique, pass exact ``row_counts`` to skip
        the counting pass.
        """
        self.recover()
        self._overwrite(rows, self._cells(partitions), partitions, row_counts)

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> set[PartitionValue]:
        """Delete rows whose ``bucket_by`` key is in the materialized ``keys_df``; insert ``rows``.

        Only the affected buckets are rewritten. Returns their partition values.
        """
        self.recover()
        join_key = self.spec.bucket_by
        partition_columns = self.spec.cell_columns
        sorted_by_label = sorted(
            self._cells(), key=lambda partition_key: partition_key[1]
        )
        new_df = self._bucketed(
            self._conform(rows),
            {
                p: buckets.get_bucket_count_from_label(label)
                for p, label in sorted_by_label
            },
        )
        affected_df = (
            self.rows_of(keys_df)
            .select(*partition_columns)
            .union(new_df.select(*partition_columns))
        )
        partition_keys = set(map(tuple, affected_df.distinct().collect()))
        partition_names = [
            "/".join(str(value) for value in key if value is not None)
            for key in partition_keys
        ]
        existing_df = self.spark.table(self.name).where(
            concat_ws("/", *partition_columns).isin(*partition_names)
        )
        unchanged_df = lookup_join(
            existing_df, keys_df.select(join_key), [join_key], "left_anti"
        )
        self._rewrite(unchanged_df.unionByName(new_df), partition_keys)
        return {partition for partition, _ in partition_keys}

    def write_partition(self, rows: DataFrame, partition: PartitionValue) -> None:
        """Write ``rows`` to one partition without a shuffle, overwriting its contents."""
        self.recover()
        partition_df = rows.withColumn(self.spec.partition, lit(partition))
        self._conform(partition_df).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: set[PartitionValue] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        row_counts: Mapping[PartitionValue, int] | None = None,
    ) -> None:
        """Like ``replace``, but safe when ``rows`` is derived from the data being overwritten.

        An interrupted overwrite would destroy its own input, so the new rows are first staged
        in a journal. ``validate`` may reject the staged rows by raising, and ``recover`` can use
        them to finish the overwrite. Pass exact ``row_counts`` to skip two passes over the
        journal; duplicate keys are allowed.
        """

        def is_within_partitions(staged_df: DataFrame) -> bool:
            if row_counts:
                return row_counts.keys() <= partitions
            return staged_df.where(
                ~self.in_partitions(partitions).eqNullSafe(True)
            ).isEmpty()

        def validate_staged(staged_df: DataFrame) -> None:
            if partitions is not None and not is_within_partitions(staged_df):
                raise ValueError("Some rows lie outside the partitions to replace")
            if validate:
                validate(staged_df)

        rows = self._conform(rows)
        partition_keys = self._cells(partitions)
        if not row_counts:
            self._rewrite(rows, partition_keys, validate_staged)
        elif self._buckets_for(max(row_counts.values())) == 1:
            self._rewrite(rows, partition_keys, validate_staged, row_counts=row_counts)
        else:
            # Duplicate keys skew bucket sizes, so rows still have to be counted per bucket.
            bucket_counts = {
                p: self._buckets_for(count) for p, count in row_counts.items()
            }
            self._rewrite(
                self._bucketed(rows, bucket_counts), partition_keys, validate_staged
            )

    def recover(self) -> None:
        """Replay a ``rewrite`` that was interrupted after its journal entry was committed.

        All other writes call this first. Call it before reading the input for a ``rewrite``.
        """
        filesystem, journal_path = get_hadoop_path(self.spark, self._journal)
        with self._rewriting:
            for status in (
                filesystem.listStatus(journal_path)
                if filesystem.exists(journal_path)
                else []
            ):
                entry_path = status.getPath()
                recovered_marker = entry_path.suffix("/_RECOVERED")
                if filesystem.exists(
                    entry_path.suffix("/_READY")
                ) and not filesystem.exists(recovered_marker):
                    with closing(
                        filesystem.open(entry_path.suffix("/_REPLACES"))
                    ) as manifest:
                        partition_keys = set(
                            map(self._parse_cell, json.loads(manifest.readAllBytes()))
                        )
                    self._overwrite(
                        self.spark.read.parquet(entry_path.toString()), partition_keys
                    )
                    filesystem.createNewFile(recovered_marker)

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``rows`` on ``key_columns``, rewriting only the affected partitions.

        A key must always map to the same partition. Key matching is null-safe.
        """
        self.recover()
        rows = checkpoint(self._conform(rows))
        existing_df = self.read()
        affected_partitions = None
        if self.spec.partition:
            affected_partitions = {
                row[0] for row in rows.select(self.spec.partition).distinct().collect()
            }
            if affected_partitions.isdisjoint(self.partitions()):
                self.replace(rows, affected_partitions)
                return
            existing_df = existing_df.where(self.in_partitions(affected_partitions))
        unchanged_df = join_null_safe(
            existing_df, rows.select(*key_columns), key_columns, "left_anti"
        )
        self.rewrite(
            unchanged_df.unionByName(rows, allowMissingColumns=True),
            affected_partitions,
        )

    def delete(self, partitions: Container[PartitionValue]) -> None:
        """Drop whole partitions without reading or rewriting any rows."""
        self.recover()
        self._drop(self._cells(partitions))

    def truncate(self) -> None:
        """Remove all rows and keep the table definition."""
        self.recover()
        self._drop(self._cells())
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def plan_files(
        self, row_counts: Mapping[PartitionValue, int]
    ) -> dict[PartitionValue, int]:
        """Return the maximum number of files per partition for a write with these row counts.

        A partition is split if it exceeds the per-file row limit or would cause a straggler task.
        """
        max_rows = self._file_limit(sum(row_counts.values()))
        return {
            partition: math.ceil(count / max_rows) + self._buckets_for(count) - 1
            for partition, count in row_counts.items()
        }

    def _rows_per_file(self) -> int:
        return int(self.spark.conf.get(ROWS_PER_FILE_CONF, str(ROWS_PER_FILE)))

    def _file_limit(self, total_rows: int) -> float:
        return min(
            self._rows_per_file(), compute_skew_threshold(self.spark, total_rows)
        )

    def _buckets_for(self, rows: int) -> int:
        return (
            buckets.compute_bucket_count(rows, self._rows_per_file())
            if self.spec.bucket_by
            else 1
        )

    def _cells(
        self, partitions: Container[PartitionValue] | None = None
    ) -> set[PartitionKey]:
        """Return physical partition keys from the catalog, optionally limited to ``partitions``."""
        if not self.spec.partition:
            return set()
        catalog_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        raw_keys = (
            [part.split("=")[1] for part in row.partition.split("/")]
            for row in catalog_rows
        )
        partition_keys = map(self._parse_cell, raw_keys)
        return {
            key for key in partition_keys if partitions is None or key[0] in partitions
        }

    def _parse_cell(self, raw_values: Sequence[str | None]) -> PartitionKey:
        is_date = isinstance(self.spec.schema[self.spec.partition].dataType, DateType)
        parse = date.fromisoformat if is_date else int
        partition = (
            None if raw_values[0] in (None, NULL_PARTITION) else parse(raw_values[0])
        )
        return partition, *map(int, raw_values[1:])

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Align columns with the table schema, because ``insertInto`` resolves them by position."""
        if self.spec.day_from:
            rows = rows.withColumn(self.spec.partition, day_of(self.spec.day_from))
        missing_columns = set(self.spec.schema.names) - {
            *rows.columns,
            *self.spec.optional,
        }
        if missing_columns:
            raise ValueError(
                f"Rows for {self.name} lack {', '.join(sorted(missing_columns))}"
            )
        aligned_df = rows.to(self.spark.table(self.name).schema)
        return (
            aligned_df
            if BUCKET_COLUMN in rows.columns
            else aligned_df.drop(BUCKET_COLUMN)
        )

    def _partition_number(
        self, mapping: Mapping[PartitionValue, int], default: int
    ) -> Column:
        """Look up each row's partition value in ``mapping``, falling back to ``default``."""
        overrides = {str(p): value for p, value in mapping.items() if value != default}
        lookup_key = coalesce(col(self.spec.partition).cast("string"), lit(str(None)))
        lookup_map = from_json(lit(json.dumps(overrides)), "map<string, int>")
        return (
            coalesce(lookup_map[lookup_key], lit(default))
            if overrides
            else lit(default)
        )

    def _bucketed(
        self, rows: DataFrame, bucket_counts: Mapping[PartitionValue, int]
    ) -> DataFrame:
        label = buckets.compute_bucket_label(
            self.spec.bucket_by, self._partition_number(bucket_counts, default=1)
        )
        return rows.withColumn(BUCKET_COLUMN, label)

    def _rewrite(
        self,
        rows: DataFrame,
        partition_keys: set[PartitionKey],
        validate: Callable[[DataFrame], None] | None = None,
        **overwrite_options,
    ) -> None:
        entry_dir = f"{self._journal}/{uuid.uuid4().hex}"
        filesystem, entry_path = get_hadoop_path(self.spark, entry_dir)
        ready_marker = entry_path.suffix("/_READY")
        rows.write.parquet(entry_dir)
        staged_df = self.spark.read.schema(rows.schema).parquet(entry_dir)
        if validate:
            validate(staged_df.select(*self.spec.schema.names))
        with closing(filesystem.create(entry_path.suffix("/_REPLACES"))) as manifest:
            manifest.write(json.dumps(list(partition_keys), default=str).encode())
        with self._rewriting:
            filesystem.createNewFile(ready_marker)
            self._overwrite(staged_df, partition_keys, **overwrite_options)
            filesystem.delete(ready_marker, False)
        filesystem.delete(entry_path, True)

    def _overwrite(
        self,
        rows: DataFrame,
        partition_keys: set[PartitionKey],
        allowed_partitions: Container[PartitionValue] | None = None,
        row_counts: Mapping[PartitionValue, int] | None = None,
    ) -> None:
        """Overwrite with ``rows``, then drop the ``partition_keys`` that received no rows.

        Dynamic partition overwrite would otherwise leave those partitions in place.
        """
        written_keys = self._insert(
            self._conform(rows), True, allowed_partitions, row_counts
        )
        self._drop(partition_keys - written_keys)

    def _insert(
        self,
        rows: DataFrame,
        overwrite: bool,
        allowed_partitions: Container[PartitionValue] | None = None,
        row_counts: Mapping[PartitionValue, int] | None = None,
    ) -> set[PartitionKey]:
        """Write ``rows`` and return the keys of the physical partitions written."""
        sizes = {}
        if self.spec.partition:
            rows, sizes = self._in_cells(rows, row_counts)
            unexpected = [
                p
                for p, *_ in sizes
                if allowed_partitions is not None and p not in allowed_partitions
            ]
            if unexpected:
                raise ValueError(
                    f"Rows for {unexpected[0]} lie outside the partitions to replace"
                )
        (self._deal_files(rows, sizes) if sizes else rows).write.insertInto(
            self.name, overwrite
        )
        self.spark.catalog.refreshTable(self.name)
        return set(sizes)

    def _in_cells(
        self, rows: DataFrame, row_counts: Mapping[PartitionValue, int] | None
    ) -> tuple[DataFrame, dict[PartitionKey, int]]:
        """Add the bucket column if needed, and count or estimate rows per physical partition."""

        def count_by(columns: Sequence[str]) -> dict[PartitionKey, int]:
            return {
                tuple(key): n for *key, n in rows.groupBy(*columns).count().collect()
            }

        if row_counts is None:
            sizes = count_by(
                [name for name in self.spec.cell_columns if name in rows.columns]
            )
        else:
            sizes = {(p,): count for p, count in row_counts.items() if count}
        if not self.spec.bucket_by or BUCKET_COLUMN in rows.columns:
            return rows, sizes
        bucket_counts = {p: self._buckets_for(size) for (p,), size in sizes.items()}
        rows = self._bucketed(rows, bucket_counts)
        if row_counts is None and any(count > 1 for count in bucket_counts.values()):
            return rows, count_by(self.spec.cell_columns)
        return rows, {
            (p, n + i): sizes[p,] // n
            for p, n in bucket_counts.items()
            for i in range(n)
        }

    def _deal_files(
        self, rows: DataFrame, sizes: Mapping[PartitionKey, int]
    ) -> DataFrame:
        """Repartition so that one task writes each planned file, assigning files round-robin."""
        max_rows = self._file_limit(sum(sizes.values()))
        file_counts = Counter()
        salt_counts = Counter()
        oversized_buckets = set()
        for (partition, *bucket), size in sorted(
            sizes.items(), key=lambda item: -item[1]
        ):
            file_counts[partition] += math.ceil(size / max_rows)
            if size > max_rows:
                salt_counts[partition] = max(
                    salt_counts[partition], math.ceil(size / max_rows)
                )
                oversized_buckets.update(bucket)
        task_offset = self._partition_number(
            dict(zip(file_counts, accumulate(file_counts.values(), initial=0))), 0
        )
        # Include the input partition ID in the salt so that identical rows are distributed too.
        row_hash = F.hash(rows.columns[0]).cast("long") + spark_partition_id()
        salt = (
            pmod(row_hash, self._partition_number(salt_counts, default=1))
            if salt_counts
            else lit(0)
        )
        if self.spec.bucket_by:
            salt = col(BUCKET_COLUMN) + when(
                col(BUCKET_COLUMN).isin(*oversized_buckets), salt
            ).otherwise(0)
        num_split_files = sum(count for count in file_counts.values() if count > 1)
        num_tasks = max(
            min(
                estimate_num_tasks(self.spark, sum(sizes.values())), file_counts.total()
            ),
            num_split_files,
        )
        assigned_df = rows.withColumn("_task", (task_offset + salt).cast("int"))
        return assigned_df.repartitionById(num_tasks, "_task").drop("_task")

    def _drop(self, partition_keys: Iterable[PartitionKey]) -> None:
        def format_partition_spec(key: PartitionKey) -> str:
            values = ("NULL" if value is None else f"'{value}'" for value in key)
            return ", ".join(map("{} = {}".format, self.spec.cell_columns, values))

        if specs := ", ".join(
            f"PARTITION ({format_partition_spec(key)})" for key in partition_keys
        ):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

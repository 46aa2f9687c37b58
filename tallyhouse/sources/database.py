"""JDBC access to a transaction table with a primary key in an external SQL database.

A load populates a shadow table with the same key, one key range at a time per connection, and then
renames it to replace the target. Spark's JDBC writer commits once per task, so a task retried
after executor loss may insert duplicates. Each range is therefore written to a staging table
without constraints, then copied to the shadow table in one statement. Timestamps are transferred
as strings because JDBC converts them through each JVM's time zone.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallyhouse.cluster import (
    run_concurrently,
    get_hadoop_path,
    is_local,
    new_scratch_location,
    short_lived_scratch,
)
from tallyhouse.schemas import TEXT_WIDTHS, TRANSACTIONS

log = logging.getLogger(__name__)

URL_CONF = "spark.tallyhouse.database.url"
MAX_CONNECTIONS_CONF = "spark.tallyhouse.database.connections"
DEFAULT_MAX_CONNECTIONS = 8
ROWS_PER_RANGE = 2_000_000

# Number of ids sampled per connection to choose the key ranges for a parallel read.
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax. Defaults target PostgreSQL."""

    units_per_code_point: int = 1
    key: str = "PRIMARY KEY (operation_id)"
    parse_time: str = "CAST({} AS TIMESTAMP)"
    format_time: str = "CAST({} AS VARCHAR(29))"
    rename: str = "ALTER TABLE {} RENAME TO {}"


# Derby counts UTF-16 code units, ignores trailing spaces when it compares keys, and applies the
# JVM's time zone when it casts between strings and timestamps.
DERBY = Dialect(
    units_per_code_point=2,
    key=(
        "id_length INTEGER GENERATED ALWAYS AS (LENGTH(operation_id)), "
        "PRIMARY KEY (operation_id, id_length)"
    ),
    parse_time="TIMESTAMP({})",
    format_time=(
        "SUBSTR(CAST({0} AS VARCHAR(29)), 1, 11) || TRIM(CHAR(HOUR({0}))) || ':' || "
        "TRIM(CHAR(MINUTE({0}))) || SUBSTR(CAST({0} AS VARCHAR(29)), 17)"
    ),
    rename="RENAME TABLE {} TO {}",
)


@dataclass(frozen=True)
class DatabaseTable:
    """The target ``table`` at a JDBC ``url``. ``connections`` limits concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "transactions"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_MAX_CONNECTIONS

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", self.table, re.ASCII):
            raise ValueError(f"Not a plain table name: {self.table!r}")
        if self.connections < 1:
            raise ValueError("At least one connection is needed")

    @classmethod
    def configured(
        cls, spark: SparkSession, table: str = "transactions"
    ) -> DatabaseTable:
        """Return the table in the database configured by ``spark.tallyhouse.database.url``.

        If it is unset, a local session falls back to a temporary embedded Derby database, which
        executors on a cluster would not be able to reach.
        """
        url = spark.conf.get(URL_CONF, None)
        if not url:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {URL_CONF} to a database that all executors can reach"
                )
            log.warning(
                "%s is not set; using a database that ends with this session", URL_CONF
            )
        connections = int(
            spark.conf.get(MAX_CONNECTIONS_CONF, str(DEFAULT_MAX_CONNECTIONS))
        )
        return cls(
            spark, url or _get_embedded_derby_url(spark), table, connections=connections
        )

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return DERBY if self.url.startswith("jdbc:derby:") else Dialect()

    def create_if_absent(self) -> None:
        """Create the table with its primary key and column widths if it does not exist."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema, _, table = fold_case(self.table).rpartition(".")
            if not metadata.getTables(
                None, schema or connection.getSchema(), table, None
            ).next():
                connection.createStatement().execute(self._definition(self.table))

    def replace(self, transactions: DataFrame) -> None:
        """Overwrite the table with ``transactions``, which must satisfy its constraints.

        On any failure the existing rows are preserved. Grants and secondary indexes are not copied
        to the new table, and the load fails if a view depends on the old one.
        """
        self.create_if_absent()
        shadow = f"{self.table}_{uuid.uuid4().hex[:12]}"
        df = transactions.select(*TRANSACTIONS.names).withColumn(
            "transaction_dt", col("transaction_dt").cast("string")
        )
        temp_tables = []
        try:
            self._execute(self._definition(shadow))
            temp_tables.append(shadow)
            with short_lived_scratch(self.spark):
                ranges = self._key_ranges(df)
                load_tasks = []
                for worker in range(min(self.connections, len(ranges))):
                    staging, worker_ranges = (
                        f"{shadow}_{worker}",
                        ranges[worker :: self.connections],
                    )
                    df.limit(0).write.jdbc(
                        self.url, staging, properties=dict(self.properties)
                    )
                    temp_tables.append(staging)
                    load_tasks.append(
                        partial(self._load_ranges, worker_ranges, staging, shadow)
                    )
                run_concurrently(self.spark, *load_tasks)
            rename_sql = self.dialect.rename.format(
                shadow, self.table.rpartition(".")[2]
            )
            self._execute(f"DROP TABLE {self.table}", rename_sql)
            temp_tables.remove(shadow)
        finally:
            self._execute(*(f"DROP TABLE {name}" for name in temp_tables))

    def read(self, sample_ids: DataFrame) -> DataFrame:
        """Read all rows in parallel, partitioned by key range.

        The ``operation_id`` values in ``sample_ids`` are only used to balance the range sizes.
        """
        timestamp_sql = self.dialect.format_time.format("transaction_dt")
        columns = ", ".join(
            [*TRANSACTIONS.names[:-1], f"{timestamp_sql} AS transaction_dt"]
        )
        bounds = self._key_cuts(sample_ids)
        lower_bounds = ["1 = 1", *(f"operation_id >= '{bound}'" for bound in bounds)]
        upper_bounds = [*(f"operation_id < '{bound}'" for bound in bounds), "1 = 1"]
        df = self.spark.read.jdbc(
            self.url,
            f"(SELECT {columns} FROM {self.table}) AS stored",
            predicates=[
                f"{lower} AND {upper}"
                for lower, upper in zip(lower_bounds, upper_bounds)
            ],
            # Disable predicate pushdown because the database may compare strings less strictly.
            properties={
                "fetchsize": "10000",
                **self.properties,
                "pushDownPredicate": "false",
            },
        )
        return df.select(
            *(col(c.name).cast(c.dataType).alias(c.name) for c in TRANSACTIONS)
        )

    def _sql_type(self, column: str) -> str:
        if column in TEXT_WIDTHS:
            return f"VARCHAR({TEXT_WIDTHS[column] * self.dialect.units_per_code_point})"
        return TRANSACTIONS[column].dataType.simpleString().removesuffix("_ntz")

    def _definition(self, table: str) -> str:
        columns = [
            f"{column.name} {self._sql_type(column.name)}" for column in TRANSACTIONS
        ]
        return f"CREATE TABLE {table} ({', '.join([*columns, self.dialect.key])})"

    def _key_ranges(self, df: DataFrame) -> list[tuple[DataFrame, int]]:
        """Materialize ``df`` partitioned by key range and return each range with its row count."""
        location = new_scratch_location(self.spark, "key-ranges")
        num_ranges = max(self.connections, math.ceil(df.count() / ROWS_PER_RANGE))
        partitioned_df = df.repartitionByRange(num_ranges, "operation_id")
        numbered_df = partitioned_df.withColumn("key_range", spark_partition_id())
        sorted_df = numbered_df.sortWithinPartitions("key_range", "operation_id")
        sorted_df.write.partitionBy("key_range").parquet(location)
        stored_df = self.spark.read.schema(numbered_df.schema).parquet(location)
        sizes = sorted(stored_df.groupBy("key_range").count().collect())
        return [
            (stored_df.where(f"key_range = {n}").drop("key_range"), size)
            for n, size in sizes
        ]

    def _load_ranges(
        self, ranges: list[tuple[DataFrame, int]], staging: str, shadow: str
    ) -> None:
        """Load key ranges sequentially into the ``shadow`` table via the ``staging`` table."""
        values = [
            f'CAST("{name}" AS {self._sql_type(name)})'
            for name in TRANSACTIONS.names[:-1]
        ]
        values.append(
            self.dialect.parse_time.format('CAST("transaction_dt" AS VARCHAR(29))')
        )
        options = {"batchsize": "10000", **self.properties}
        for range_df, expected_rows in ranges:
            range_df.coalesce(1).write.jdbc(self.url, staging, "append", options)
            with self._transaction() as connection:
                statement = connection.createStatement()
                count_result = statement.executeQuery(f"SELECT COUNT(*) FROM {staging}")
                count_result.next()
                # Extra rows mean a task was retried. Only then is the expensive DISTINCT needed.
                quantifier = (
                    "DISTINCT" if count_result.getLong(1) > expected_rows else "ALL"
                )
                inserted = statement.executeLargeUpdate(
                    f"INSERT INTO {shadow} ({', '.join(TRANSACTIONS.names)}) "
                    f"SELECT {quantifier} {', '.join(values)} FROM {staging}"
                )
                if inserted != expected_rows:
                    raise RuntimeError(
                        f"A key range has {inserted} rows instead of {expected_rows}"
                    )
            self._execute(f"TRUNCATE TABLE {staging}")

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _key_cuts(self, sample_ids: DataFrame) -> Sequence[str]:
        """Return boundary ids that split the table evenly, in the database's collation order."""
        # Only ids that need no escaping in an SQL literal are considered.
        safe_ids = sample_ids.select("operation_id").where(
            col("operation_id").rlike(r"\A[\w-]+\z")
        )
        sample = safe_ids.orderBy(xxhash64("operation_id")).take(
            self.connections * SAMPLES_PER_RANGE
        )
        if not sample:
            return []
        id_list = ", ".join(f"'{row.operation_id}'" for row in sample)
        sorted_ids = []
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT operation_id FROM {self.table} WHERE operation_id IN ({id_list}) ORDER BY 1"
            )
            while result_set.next():
                sorted_ids.append(result_set.getString(1))
        return sorted_ids[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC connection that commits if the block succeeds and rolls back otherwise."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _get_embedded_derby_url(spark: SparkSession) -> str:
    filesystem, path = get_hadoop_path(spark, new_scratch_location(spark, "database"))
    if filesystem.getScheme() != "file":
        return f"jdbc:derby:memory:{path.getName()};create=true"
    db_dir = path.toUri().getPath()
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}.log")
    return f"jdbc:derby:{db_dir};create=true"

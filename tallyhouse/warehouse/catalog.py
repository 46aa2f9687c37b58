"""Creating the warehouse's namespaces and tables, or finding them again."""

from __future__ import annotations

import atexit
import re
import uuid
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyhouse.cluster import get_hadoop_path, new_scratch_location
from tallyhouse.sources.dataset import MartInputs
from tallyhouse.warehouse import layout
from tallyhouse.warehouse.table import Table, TableSpec

_scratch_warehouses: list[Warehouse] = []


class Warehouse:
    """Single-writer access to the tables stored under ``location``.

    Tables are ordinary catalog tables such as ``dwh.global_metrics``; readers need only
    ``spark.table``. ``prefix`` is prepended to each namespace so that several warehouses can
    share one catalog. ``staging`` and ``dwh`` override the names of those two namespaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        staging: str = "staging",
        dwh: str = "dwh",
    ):
        for name in (prefix or "_", staging, dwh):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(
                    f"A name may hold only letters, digits and underscores: {name!r}"
                )
        self.spark = spark
        self.location = get_hadoop_path(spark, location)[1].toString()
        self.prefix = prefix
        self._renamed = {"staging": staging.lower(), "dwh": dwh.lower()}
        self._open: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, **namespaces: str) -> Warehouse:
        """Create a temporary warehouse on shared storage for the lifetime of the application."""
        location = new_scratch_location(spark, "warehouse")
        prefix = f"run_{uuid.uuid4().hex[:12]}_"
        _scratch_warehouses.append(
            warehouse := cls(spark, location, prefix, **namespaces)
        )
        return warehouse

    @property
    def transactions(self) -> Table:
        """Staged transactions, partitioned by date."""
        return self.table(layout.TRANSACTIONS)

    @property
    def rate_versions(self) -> Table:
        """The full version history of the staged exchange rates."""
        return self.table(layout.RATE_VERSIONS)

    @property
    def current_rates(self) -> Table:
        """The current rate version per base currency, quote currency and date."""
        return self.table(layout.CURRENT_RATES)

    @property
    def mart(self) -> Table:
        """Daily totals per currency, partitioned by date."""
        return self.table(layout.MART)

    def staged(self) -> MartInputs:
        """Read the staged transactions and rate versions."""
        return MartInputs(self.transactions.read(), self.rate_versions.read())

    def ensure_tables(self) -> list[Table]:
        """Create the staging and dwh namespaces and the four core tables if they do not exist."""
        return [self.table(spec) for spec in layout.CORE_TABLES]

    def reset(self) -> None:
        """Truncate the four core tables and the log of accepted changes."""
        for table in self.ensure_tables():
            table.truncate()
        if self.holds(layout.ACCEPTED_CHANGES):
            self.table(layout.ACCEPTED_CHANGES).truncate()

    def row_count(self, name: str) -> int:
        """Count the rows of a core table, named like ``staging.transactions``."""
        for spec in layout.CORE_TABLES:
            if name == f"{spec.namespace}.{spec.name}":
                return self.table(spec).read().count()
        raise ValueError(f"{name!r} is not one of the warehouse's core tables")

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the current or an earlier session created the table in this warehouse."""
        return self._was_created(self._placed(spec))

    def table(self, spec: TableSpec) -> Table:
        """Get or create a table, adding missing columns and completing any interrupted rewrite."""
        spec = self._placed(spec)
        name = f"{self.prefix}{spec.namespace}.{spec.name}"
        if name not in self._open or self._open[name].spec != spec:
            journal_dir = f"{self.location}/_journal/{spec.namespace}/{spec.name}"
            table = Table(self.spark, spec, name, journal_dir)
            self._ensure_namespace(spec.namespace)
            if self.spark.catalog.tableExists(name):
                table.add_missing_columns()
            else:
                self._register(table)
            self._open[name] = table
        self._open[name].recover()
        return self._open[name]

    def _placed(self, spec: TableSpec) -> TableSpec:
        return replace(
            spec, namespace=self._renamed.get(spec.namespace, spec.namespace)
        )

    def _was_created(self, spec: TableSpec) -> bool:
        filesystem, path = get_hadoop_path(
            self.spark, f"{self._home(spec.namespace)}/{spec.name}"
        )
        return filesystem.exists(path)

    def _home(self, namespace: str) -> str:
        """Return the namespace location, where Spark leaves an empty directory for each table."""
        return f"{self.location}/_catalog/{namespace}"

    def _ensure_namespace(self, namespace: str) -> None:
        name = self.prefix + namespace
        expected_location = self._home(namespace)
        if not self.spark.catalog.databaseExists(name):
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION :home",
                {"home": expected_location},
            )
            return
        actual_location = self.spark.catalog.getDatabase(name).locationUri
        if expected_location not in (actual_location, unquote(actual_location)):
            raise ValueError(
                f"Namespace {name} belongs to another location; choose a prefix"
            )

    def _register(self, table: Table) -> None:
        """Register a managed table at its data directory, keeping data from earlier sessions.

        Spark creates managed tables only in empty directories, and without a metastore their
        definitions are lost when the session ends. The table is therefore created empty and then
        pointed at its data directory. Directories the warehouse did not create are rejected.
        """
        spec = table.spec
        data_dir = f"{self.location}/{spec.namespace}/{spec.name}"
        filesystem, path = get_hadoop_path(self.spark, data_dir)
        dir_existed = filesystem.exists(path)
        if dir_existed and not self._was_created(spec):
            raise ValueError(f"{data_dir} exists and is not a table of this warehouse")
        self.spark.sql(f"CREATE TABLE {table.name} {spec.definition()}")
        filesystem.mkdirs(path)
        self.spark.sql(
            f"ALTER TABLE {table.name} SET LOCATION :folder", {"folder": data_dir}
        )
        if dir_existed and spec.partition:
            self.spark.catalog.recoverPartitions(table.name)


@atexit.register
def drop_scratch_warehouses() -> None:
    """Drop the namespaces and tables of all scratch warehouses created by this process.

    Otherwise a shared metastore would keep stale entries after the files are deleted. This runs
    at interpreter exit; applications that stop the Spark session explicitly must call it first.
    """
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        if warehouse.spark.sparkContext._jsc is not None:
            for namespace in {name.split(".")[0] for name in warehouse._open}:
                warehouse.spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")

"""Typed source extracts, stored in a directory with one Parquet table per extract."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas


class MartInputs(NamedTuple):
    """The mart's two input DataFrames, independent of where they are stored."""

    transactions: DataFrame
    rate_versions: DataFrame


@dataclass(frozen=True)
class Dataset:
    """Reader for the extracts in ``folder``. Explicit schemas avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name))

    def in_sql(self, name: str) -> str:
        """Return the SQL table reference for an extract. Every query lists its files again."""
        return f"parquet.`{self._location(name).replace('`', '``')}`"

    def transactions(self) -> DataFrame:
        """Read the source transactions, before any key or quality checks."""
        return self._read("bank_transactions", schemas.TRANSACTIONS)

    def rate_versions(self) -> DataFrame:
        """Read every published version of each daily exchange rate."""
        return self._read("rate_versions", schemas.RATE_VERSIONS)

    def staged(self) -> MartInputs:
        """Return transactions and rate versions for jobs that read them in place."""
        return MartInputs(self.transactions(), self.rate_versions())

    def transaction_changes(self) -> DataFrame:
        """Read late-arriving, corrected and withdrawn transactions."""
        return self._read("transaction_changes", schemas.TRANSACTION_CHANGES)

    def transaction_lines(self) -> DataFrame:
        """Read the archived transaction CSV files, one row per line."""
        return self._read("transaction_csv", schemas.ARCHIVED_LINES)

    def rate_lines(self) -> DataFrame:
        """Read the archived rate CSV files, one row per line."""
        return self._read("rate_csv", schemas.ARCHIVED_LINES)

    def prior_mart(self) -> DataFrame:
        """Read the daily mart produced by previous runs."""
        return self._read("prior_metrics", schemas.MART)

    def legacy_rates(self) -> DataFrame:
        """Read legacy rates, which have no source row number or update timestamp."""
        return self._read("legacy_rates", schemas.LEGACY_RATES)

    def job_runs(self) -> DataFrame:
        """Read the scheduler's run history for each ledger's daily job."""
        return self._read("job_runs", schemas.JOB_RUNS)

    def task_attempts(self) -> DataFrame:
        """Read the task attempts of all job runs."""
        return self._read("task_attempts", schemas.TASK_ATTEMPTS)

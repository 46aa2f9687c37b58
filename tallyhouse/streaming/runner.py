"""Run streaming queries that resume from their own checkpoints."""

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.cluster import changed_settings, shuffle_tasks
from tallyhouse.warehouse import Warehouse

MAX_BATCH_BYTES_CONF = "spark.tallyhouse.streamBatchMaxBytes"
DEFAULT_MAX_BATCH_BYTES = 64 * 2**30
# Each state store partition writes files on every batch, so use few partitions for small state.
SMALL_STATE_PARTITIONS = 8

_start_lock = Lock()


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes to read per micro-batch."""
    return int(spark.conf.get(MAX_BATCH_BYTES_CONF, str(DEFAULT_MAX_BATCH_BYTES)))


@dataclass(frozen=True)
class StreamJob:
    """A stream that is ready to start. Its checkpoint lies in the warehouse, under ``name``.

    ``keeps_state`` is false for a stream that hands each batch as it is to a job on tables.
    """

    warehouse: Warehouse
    name: str
    writer: DataStreamWriter
    keeps_state: bool = True

    def run(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per ``interval``."""
        return self._start(self.writer.trigger(processingTime=interval))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer.option(
            "checkpointLocation", f"{self.warehouse.location}/_streams/{self.name}"
        )
        # A query copies the session config at startup, so the overrides can then be reverted.
        with _start_lock, changed_settings(
            self.warehouse.spark, self._state_settings()
        ):
            return writer.start()

    def _state_settings(self) -> dict[str, str]:
        num_partitions = min(
            shuffle_tasks(self.warehouse.spark), SMALL_STATE_PARTITIONS
        )
        return (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if self.keeps_state
            else {}
        )

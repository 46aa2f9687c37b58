"""Helpers for passing rows to Python workers as size-limited batches or a stream of tuples."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

ROWS_IN, BYTES_OUT = 512, 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to about ``max_bytes``, unless already configured.

    Both the JVM and the Python worker hold each batch off-heap. Spark reads the setting at
    execution time, so it is left in place for DataFrames evaluated later. Results are unaffected.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, max_bytes)


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, using size-limited Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batch_by_size(
            func(_iter_rows(batches)), _estimate_row_bytes, BYTES_OUT
        ):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_IN):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, ROWS_IN).columns)
            )


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        32 + len(value) if isinstance(value, (str, bytes)) else 32 for value in row
    )

"""Helpers for intermediate results that survive executor loss, and for concurrent Spark actions.

All temporary data is written under the shared directory set by ``spark.checkpoint.dir``.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
ROWS_PER_TASK = 1_000_000

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of tasks needed for each to group or sort its partition in memory."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return max(shuffle_tasks(spark), math.ceil(num_rows / rows_per_task))


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffles_sized_for(spark: SparkSession, num_rows: int) -> Iterator[None]:
    """Temporarily increase the number of shuffle partitions if ``num_rows`` requires it."""
    num_tasks = estimate_num_tasks(spark, num_rows)
    overrides = (
        {"spark.sql.shuffle.partitions": str(num_tasks)}
        if num_tasks > shuffle_tasks(spark)
        else {}
    )
    with changed_settings(spark, overrides):
        yield


def get_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``(FileSystem, Path)`` for a location on any storage Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_dir(spark).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    filesystem, path = get_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if key not in _application_folders:
        folder = _application_folders[key] = _create_scratch_folder(spark)
        filesystem, path = get_hadoop_path(spark, folder)
        filesystem.deleteOnExit(path)
    return _application_folders[key]


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in a scratch directory that this application creates and cleans up."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory, deleted on exit so jobs and batches do not accumulate files."""
    folder = _create_scratch_folder(spark)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        filesystem, path = get_hadoop_path(spark, folder)
        filesystem.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary DataFrame to compute it once and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so later reads benefit from column pruning."""
    spark = df.sparkSession
    location = new_scratch_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]

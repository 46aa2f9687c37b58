"""Shared storage access for tasks that write whole files and read them by byte range."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyhouse.cluster import get_hadoop_path


@dataclass(frozen=True)
class SharedFolder:
    """A directory every executor can access via PyArrow: a shared mount, HDFS, S3, GCS or Azure."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> SharedFolder:
        """Resolve ``location`` to a directory the same way Spark does."""
        _, path = get_hadoop_path(spark, location)
        return cls(re.sub("^s3[an]:", "s3:", path.toUri().toASCIIString()))

    @classmethod
    def new(cls, spark: SparkSession, location: str) -> SharedFolder:
        """Create a directory. If it exists and is not empty, raise instead of overwriting it."""
        filesystem, path = get_hadoop_path(spark, location)
        if filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext():
            raise FileExistsError(f"{location} is not empty")
        filesystem.mkdirs(path)
        return cls.at(spark, location)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` on success."""
        filesystem, path = FileSystem.from_uri(self.uri)
        with filesystem.open_output_stream(
            f"{path}/{name}.open", None, 2**20
        ) as stream:
            yield stream
        filesystem.move(f"{path}/{name}.open", f"{path}/{name}")


def task_file_name(suffix: str) -> str:
    """Return a file name unique to this task attempt, so retries never overwrite a file in use."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{suffix}"

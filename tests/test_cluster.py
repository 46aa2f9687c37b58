"""Tests for the storage and cleanup of intermediate results, and for concurrent actions."""

import pytest

from tallyhouse import cluster


def stored_file(spark) -> str:
    (path,) = cluster.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    return path


def exists(spark, location: str) -> bool:
    filesystem, path = cluster.get_hadoop_path(spark, location)
    return filesystem.exists(path)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert cluster.get_checkpoint_dir(spark) in stored_file(spark)


def test_scratch_context_removes_only_its_own_files(spark):
    retained_path = stored_file(spark)
    with cluster.short_lived_scratch(spark):
        temporary_path = stored_file(spark)
    assert exists(spark, retained_path)
    assert not exists(spark, temporary_path)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert cluster.run_concurrently(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        cluster.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

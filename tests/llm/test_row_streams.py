"""Tests for limiting the size of Arrow batches passed to Python tasks."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from tallyhouse.llm.row_streams import BATCH_BYTES_SETTING, limit_arrow_batch_size


def collect_batch_lengths(spark) -> list[int]:
    df = spark.range(0, 100, 1, 1).select(repeat(lit("x"), 1000))
    lengths_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    return [n for (n,) in lengths_df.collect()]


def test_batch_size_limit_applies_to_subsequent_jobs(spark):
    session = spark.newSession()
    assert collect_batch_lengths(session) == [100]
    limit_arrow_batch_size(session, 10_000)
    lengths = collect_batch_lengths(session)
    assert sum(lengths) == 100 and max(lengths) <= 11


def test_explicit_session_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 2**20)
    limit_arrow_batch_size(session, 10_000)
    assert collect_batch_lengths(session) == [100]

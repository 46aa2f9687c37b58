"""Deterministic, size-limited samples for training. Scoring and indexing always use every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    get,
    pmod,
    split,
    transform,
    xxhash64,
)

from tallyhouse.cluster import materialize
from tallyhouse.llm.texts import sanitize_text
from tallyhouse.operators.keys import filter_not_null


def hash_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key_cols``.

    Rows are prefiltered to about twice that number, so the final sort is small at any scale.
    """
    key_hash = xxhash64(*key_cols)
    row_count = df.count()
    if row_count <= max_rows:
        return df
    return (
        df.where(pmod(key_hash, row_count) < 2 * max_rows + 20)
        .orderBy(key_hash, *key_cols)
        .limit(max_rows)
    )


def sample_labelled_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int, folds: int
) -> DataFrame:
    """Materialize the full ``text``, ``label`` and ``fold`` of at most ``max_examples`` documents.

    ``labels_df`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and
    conflicting labels for a document resolve to 1. Texts with the same MinHash of three-word
    shingles are likely duplicates. They are deduplicated per label and assigned to the same fold,
    so a large duplicate group neither dominates training nor leaks across cross-validation folds.
    """
    valid_labels_df = filter_not_null(labels_df, "doc_id").where(
        col("label").cast("int").isin(0, 1)
    )
    deduplicated_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sampled_labels_df = broadcast(
        hash_sample(deduplicated_labels_df, max_examples, "doc_id")
    )
    labelled_df = documents_df.select("doc_id", "text").join(
        sampled_labels_df, "doc_id"
    )
    examples_df = (
        labelled_df.select(sanitize_text("text").alias("text"), "label")
        .withColumn("words", split("text", r"\s+"))
        .groupBy(_minhash(col("words")).alias("family"), "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", pmod("family", folds).cast("int").alias("fold"))
    )
    return materialize(examples_df, "examples")


def _minhash(words: Column) -> Column:
    def hash_shingle(word: Column, index: Column) -> Column:
        return xxhash64(word, get(words, index + 1), get(words, index + 2))

    return array_min(transform(words, hash_shingle))

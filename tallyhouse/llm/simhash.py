"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Give each bit position a non-zero label of r + 1 bits, and make one mask for every non-zero vector
of that size: the positions whose label has an odd dot product with it. For any r labels, some
vector is orthogonal to them all, so two fingerprints within Hamming distance r match under at least
one mask (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). No pair is missed.

Fingerprints are deduplicated before the search. A bucket that is still too large for one task is
split with covering masks over its unmasked bits, which roughly halves those bits at each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from tallyhouse.cluster import materialize
from tallyhouse.functions.literals import number_array
from tallyhouse.llm import ragged
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components, union_sets
from tallyhouse.operators.keys import filter_not_null
from tallyhouse.operators.skew import lookup_join, salted_join

BITS, SEED = 64, 42
SHINGLE_WORDS, MAX_DISTANCE = 3, 3
BUCKET_ROWS = 1024
HASHES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the full text's SimHash as a long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than
    a shingle counts as one shingle. A null text, or one without words, has the fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash((col(text) if isinstance(text, str) else text).cast("binary"))


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return signed bit masks that extend ``base_mask``.

    Any ``max_distance`` bits outside ``base_mask`` are all excluded by at least one mask.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = {
        base_mask
        | sum(1 << bit for bit in free_bits if (labels[bit] & vector).bit_count() % 2)
        for vector in vectors
    }
    return sorted(
        (mask + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1) for mask in masks
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to rows of non-null ``doc_id`` and ``fingerprint``.

    It is the smallest ``doc_id`` in the connected component, where edges join fingerprints within
    Hamming distance ``max_distance``. ``bucket_rows`` limits how many rows a task compares at a
    time and does not affect the result.
    """
    if not 0 <= max_distance <= 8 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 8, and bucket_rows at least 2 ** max_distance"
        )
    materialized = materialize(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    min_doc_id = F.min("doc_id").alias("node")
    nodes = materialize(materialized.groupBy("fingerprint").agg(min_doc_id), "classes")
    buckets = reduce(
        DataFrame.union, _build_candidate_buckets(nodes, max_distance, bucket_rows)
    )
    roots = connected_components(
        buckets.mapInArrow(
            partial(_find_near_duplicate_edges, max_distance), EDGE_SCHEMA
        )
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    joined = salted_join(materialized, components, ["fingerprint"], "inner")
    return joined.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row of ``doc_id`` and ``text``.

    Null and empty texts have the fingerprint 0 and are clustered like any other. Duplicate rows
    are preserved. Each id must identify a single text, and rows with a null id are dropped. Other
    columns are ignored, and empty input gives empty output.
    """
    fingerprints = documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, with all its columns.

    If several rows share that id, one with the smallest text is kept. Rows with a null id are
    dropped. Apart from those rows sharing an id, texts are shuffled only if the ids to drop are
    too many to broadcast.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("stays")
    id_stats = groups.groupBy("doc_id").agg(is_canonical, count("*").alias("copies"))
    duplicate_ids = materialize(
        id_stats.where("copies > 1 OR NOT stays"), "ids-losing-rows"
    )
    rows = filter_not_null(documents, "doc_id").select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    unique_rows = lookup_join(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_rows = lookup_join(
        rows, duplicate_ids.where("stays").select("doc_id"), ["doc_id"], "left_semi"
    )
    # Spark also applies this limit before the shuffle, so duplicate rows do not create a hot key.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = duplicate_rows.withColumn("turn", row_number).where("turn = 1")
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield the ``members`` of buckets with 2 to ``bucket_rows`` rows at each level of splitting."""
    bucket_keys = ["mask", "key"]
    rows = nodes.withColumn("mask", explode(_mask_array(max_distance, 0)))
    while True:
        rows = rows.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        sizes = rows.groupBy(*bucket_keys).count()
        oversized = materialize(
            sizes.where(col("count") > bucket_rows).drop("count"), "crowded"
        )
        # Safe to collect: the number of masks depends on the distance and depth, not the row count.
        oversized_masks = [
            mask for (mask,) in oversized.select("mask").distinct().collect()
        ]
        within_limit = (
            lookup_join(rows, oversized, bucket_keys, "left_anti")
            if oversized_masks
            else rows
        )
        members = collect_list(struct("node", "fingerprint")).alias("members")
        yield within_limit.groupBy(*bucket_keys).agg(members).select("members").where(
            "size(members) > 1"
        )
        if not oversized_masks:
            return
        refined_masks = [
            when(col("mask") == m, _mask_array(max_distance, m))
            for m in oversized_masks
        ]
        rows = lookup_join(rows, oversized, bucket_keys, "left_semi").select(
            "node", "fingerprint", explode(coalesce(*refined_masks)).alias("mask")
        )
        rows = materialize(rows.distinct(), "crowded-members")


def _mask_array(max_distance: int, base_mask: int) -> Column:
    return number_array(covering_masks(max_distance, base_mask)).cast("array<long>")


def _find_near_duplicate_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket pairwise and emit at most one edge per member."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        nodes, fingerprints = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        fingerprints = fingerprints.view(np.uint64)
        remaining_in_bucket = (
            np.repeat(sizes, sizes) - 1 - ragged.positions_in_row(sizes)
        )
        roots = np.arange(len(nodes))
        left = np.arange(len(nodes))
        for offset in range(1, sizes.max(initial=0)):
            left = left[remaining_in_bucket[left] >= offset]
            distances = np.bitwise_count(
                fingerprints[left] ^ fingerprints[left + offset]
            )
            matches = left[distances <= max_distance]
            roots = union_sets(roots, matches, matches + offset)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

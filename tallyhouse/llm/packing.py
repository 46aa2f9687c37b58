"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan needs only the histogram, which has one count per possible length regardless of
corpus size (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021).
Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.cluster import materialize
from tallyhouse.functions.literals import number_array
from tallyhouse.llm import ragged
from tallyhouse.llm.texts import (
    ID_BYTES,
    SPACE,
    Chunks,
    concat_chunk_ids,
    sanitize_text,
)

BLOCK_BYTES = 32 * 2**20
CHUNKS_TO_TOKENIZE = 128
CHUNKS_TO_JOIN = 2**18
MAX_CACHE_BYTES = 16 * 2**20

# Lookup table of bytes that can end a UTF-8 whitespace character. U+3000 is the highest one.
WHITESPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
MAY_END_WHITESPACE = np.isin(np.arange(256), [char.encode()[-1] for char in WHITESPACE])

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "offset",
)

# Rank each length in salted groups to avoid skew: full-length or duplicate pieces may dominate.
MIN_GROUP_PIECES, MAX_GROUPS = 128, 2**18


class PackingPattern(NamedTuple):
    """``count`` sequences of ``used`` tokens, each made of the same (length, repeats) ``runs``."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` of these sequences with a piece of ``length`` added."""
        runs = Counter(dict(self.runs))
        runs[length] += 1
        return PackingPattern(self.used + length, tuple(runs.items()), count)


class ChunkTokenCache:
    """A per-task cache of token ids by chunk, so that each batch tokenizes only cache misses.

    The cache stops growing at ``max_bytes``; by then the common chunks are already cached.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], max_bytes: int
    ) -> None:
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk. The chunks must be distinct."""
        # Probe the batch with the cached chunks, so the hash table is no larger than the batch.
        batch_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._tokenize(misses)])
        if self._chunks.nbytes + misses.nbytes + ids.nbytes <= self._max_bytes:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return ids.take(cache_indices)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign piece lengths, longest first, to the shortest sequences that can fit them.

    Each length splits at most one pattern or creates at most two, so there are at most twice as
    many patterns as lengths.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - assigned)
                )
            remaining -= assigned
        max_repeats = capacity // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Each piece has a ``doc_id``, ``start``, ``length``, its document's ``doc_tokens``, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece with just the
    end id. Duplicate rows and null document ids are preserved, and other columns are ignored.
    ``tokenizer_path`` must point to a byte-level tokenizer without a normaliser.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer, capacity, end_id), PIECE_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces of equal ``length`` are assigned deterministically based on ``doc_id`` and ``start``, and
    duplicates each get their own slot. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and other columns pass through. Empty input returns no rows. Raises ``ValueError``
    if a length is outside 1 to ``capacity``.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    slots = pa.Table.from_pylist(
        [dict(zip(SLOT_COLUMNS, slot)) for slot in _plan_slots(histogram, capacity)],
        pa.schema(dict.fromkeys(SLOT_COLUMNS, pa.int64())),
    )
    # Safe to broadcast: at most 2 x capacity patterns of sqrt(2 x capacity) distinct lengths each.
    slots_df = broadcast(pieces.sparkSession.createDataFrame(slots))
    ranked = _rank_by_length(materialized, histogram)
    assigned = ranked.join(slots_df, "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "offset + (rank - first_rank) % repeats * length AS offset",
    )


def build_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and piece lengths."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, lit(capacity * ID_BYTES), padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and its global ``rank``, shortest first."""
    group_size = max(MIN_GROUP_PIECES, sum(histogram.values()) // MAX_GROUPS)
    salt_counts = [
        histogram.get(n, 0) // group_size + 1
        for n in range(max(histogram, default=0) + 1)
    ]
    length = col("length").cast("int")
    group_cols = ["length", "salt"]
    salt = pmod(xxhash64("doc_id", "start"), number_array(salt_counts)[length])
    salted = pieces.select("length", salt.alias("salt"), struct("*").alias("piece"))
    # Safe to collect: at most MAX_GROUPS rows, plus one per length.
    sizes = (
        salted.groupBy(*group_cols)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in group_cols])
    )
    group_offsets = sizes.append_column(
        "before", [ragged.sizes_to_offsets(sizes["count"].to_numpy())[:-1]]
    )
    rank_in_group = row_number().over(
        Window.partitionBy(*group_cols).orderBy("piece.doc_id", "piece.start")
    )
    return (
        salted.withColumn("turn", rank_in_group)
        .join(broadcast(pieces.sparkSession.createDataFrame(group_offsets)), group_cols)
        .selectExpr("piece", "length", "before + turn AS rank")
    )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range for each run of each pattern. Ranks start at 1, shortest piece first."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, 1 + ragged.sizes_to_offsets([histogram[n] for n in lengths]))
    )
    first_sequence = 0
    for pattern in shortest_pack_first(histogram, capacity):
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag the spaces in ``data[1:]`` not preceded by whitespace, which always start a token.

    The byte after a space cannot be relied on, since it may belong to the next text.
    """
    return (data[1:] == SPACE) & ~MAY_END_WHITESPACE[data[:-1]]


def _tokenize(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Return the token ids of each chunk.

    For speed, adjacent chunks that meet at a safe split point are tokenized as one text. The ids
    are then mapped back to chunks using the byte length of each token.
    """
    data, offsets = ragged.flat_bytes(chunks)
    is_run_boundary = np.ones(len(offsets), bool)
    is_run_boundary[1:-1] = ~_find_safe_split_points(data)[offsets[1:-1] - 1]
    is_run_boundary[::CHUNKS_TO_TOKENIZE] = True
    id_buffer = array("I")
    for run in ragged.binary_array(data, offsets[is_run_boundary]).cast(
        pa.large_string()
    ):
        id_buffer.extend(
            tokenizer.encode_batch_fast([run.as_py()], add_special_tokens=False)[0].ids
        )
    ids = np.array(id_buffer, "<u4")
    return ragged.list_array(
        ids, np.searchsorted(ragged.sizes_to_offsets(token_bytes[ids]), offsets)
    )


def _tokenize_batches(
    tokenizer: Tokenizer, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(added_token.content.encode())
    cache = ChunkTokenCache(partial(_tokenize, tokenizer, token_bytes), MAX_CACHE_BYTES)
    for batch in batches:
        for block in ragged.batch_slices(ragged.byte_sizes(batch["text"]), BLOCK_BYTES):
            data, text_offsets = ragged.flat_bytes(batch["text"][block])
            chunks = Chunks.cut(data, text_offsets, _find_safe_split_points)
            chunk_ids = cache.ids_of(chunks.distinct)
            for span in ragged.batch_slices(np.diff(chunks.offsets), CHUNKS_TO_JOIN):
                span_offsets = chunks.offsets[span.start : span.stop + 1]
                ids, offsets = concat_chunk_ids(chunk_ids, chunks.codes, span_offsets)
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][block][span],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = ragged.row_indices(piece_counts)
    start = ragged.positions_in_row(piece_counts) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": ragged.binary_array(ids, ragged.sizes_to_offsets(length)).cast(
                pa.binary()
            ),
        }
    )

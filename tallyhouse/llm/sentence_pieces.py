"""SentencePiece encoding through a table of the corpus's distinct chunks, and decoding.

If no piece reaches from a word into the whitespace after it, a text's ids are those of its
chunks in turn, a chunk being a word with the markers before it. So each distinct chunk of the
whole corpus is segmented once:

1. Texts are compressed and dealt into blocks by hash, and each block lists its distinct chunks.
2. The buckets of ``chunk_table`` segment each chunk once and answer every block that asked.
3. A block is joined with its answers, and the ids are put at their chunks' positions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tallyhouse.cluster import shuffle_tasks
from tallyhouse.llm import chunk_table, ragged
from tallyhouse.llm.texts import SPACE, Chunks, join_ids, whole_text

MARKER = "▁"
BLOCK_BYTES = 12 * 2**20
CHUNKS_AT_ONCE = 2**16

# Appended to a serialised model, this message overrides its normaliser: no character map, no
# marker added in front, no whitespace removed.
WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

ENCODED = pa.schema({"doc_id": pa.int64(), "copies": pa.int32(), "ids": pa.binary()})
DECODED = ENCODED.append(pa.field("decoded", pa.string()))


class PieceModel:
    """A SentencePiece model. Its file is read once and travels with the tasks.

    Raises ``ValueError`` for a model whose pieces cross from a word into whitespace.
    """

    def __init__(self, path: str) -> None:
        serialised = Path(path).read_bytes()
        self.processor = SentencePieceProcessor(model_proto=serialised)
        self._segmenter = SentencePieceProcessor(
            model_proto=serialised + WITHOUT_NORMALISER
        )
        for piece in self.processor.id_to_piece(list(range(len(self.processor)))):
            if MARKER in piece.lstrip(MARKER):
                raise ValueError(f"The piece {piece!r} crosses a whitespace marker")

    def chunks(self, texts: Iterable[str]) -> Chunks:
        """Normalise texts and cut them before each run of markers, which are spelt as spaces."""
        marked, ends = bytearray(), [0]
        for text in texts:
            marked += self.processor.normalize(text).replace(MARKER, " ").encode()
            ends.append(len(marked))
        return Chunks.cut(
            np.frombuffer(marked, np.uint8), np.array(ends), _first_markers
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """The ids of each normalised chunk."""
        parts = []
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            texts = chunks.slice(start, CHUNKS_AT_ONCE).cast(pa.large_string())
            ids = self._segmenter.encode(list(texts.to_numpy(False)), num_threads=1)
            parts.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.concat_arrays(parts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text that each binary value of ids spells; empty for null."""
        rows = (np.frombuffer(row.as_py() or b"", "<u4").tolist() for row in ids)
        return pa.array(
            [self.processor.decode(row) if row else "" for row in rows], pa.string()
        )


def encode(
    documents: DataFrame,
    model: PieceModel,
    add_begin_and_end: bool = True,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id`` and ``ids`` for each row of ``doc_id`` and ``text``, as SentencePiece gives them.

    The ids are little-endian unsigned 32-bit integers in one binary value. ``with_decoded`` adds
    the text that they decode to, as ``decoded``, without a second trip through Python.

    A null or empty text has only the begin and end ids, and a long one is encoded whole. Repeated
    rows and null ids stay as they are, other columns are ignored, and no rows give no rows.
    Blocks hold ``block_bytes`` of text on average, or less, and buckets a fraction of that.
    """
    processor = model.processor
    ends = (processor.bos_id(), processor.eos_id()) if add_begin_and_end else None
    if ends and min(ends) < 0:
        raise ValueError("The model has no begin or end id")
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    parts = max(
        shuffle_tasks(documents.sparkSession), math.ceil(total_bytes / block_bytes)
    )
    first_hop, *further_hops = chunk_table.plan_hops(parts)
    schema = DECODED if with_decoded else ENCODED

    def ask(block: pa.Table) -> pa.Table:
        return first_hop.ask(block["block"][0].as_py(), _cut(model, block).distinct)

    def assemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        chunks, tables = _cut(model, block), []
        for span, ids in _placed(
            chunks, first_hop.read(answers, chunks.distinct), ends
        ):
            columns = [block["doc_id"][span], block["copies"][span], ids]
            decoded = [model.decode(ids)] if with_decoded else []
            tables.append(pa.table(columns + decoded, schema=schema))
        return pa.concat_tables(tables)

    blocks = (
        documents.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
        .withColumn("block", pmod(xxhash64("doc_id", "text"), parts))
        .mapInArrow(_compressed, "doc_id long, block long, copies long, text binary")
        .groupBy("block")
    )
    requests = blocks.applyInArrow(ask, chunk_table.MESSAGES)
    answers = chunk_table.answer(requests, further_hops, model.segment)
    encoded = blocks.cogroup(answers).applyInArrow(assemble, from_arrow_schema(schema))
    each_copy = explode(array_repeat("doc_id", "copies"))
    return encoded.withColumn("doc_id", each_copy).drop("copies")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """The text of ids as ``encode`` gives them. Null and no ids give the empty text."""

    @arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        return model.decode(values)

    return decoded(ids)


def _first_markers(data: np.ndarray) -> np.ndarray:
    return (data[1:] == SPACE) & (data[:-1] != SPACE)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, and fold repeated rows so that they cannot swell their block."""
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        distinct = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        for rows in distinct.aggregate([([], "count_all")]).to_batches():
            texts = rows["text"].cast(pa.large_binary()).to_numpy(False)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "block": rows["block"],
                    "copies": rows["count_all"],
                    "text": pa.array(map(compressor.compress, texts), pa.binary()),
                }
            )


def _cut(model: PieceModel, block: pa.Table) -> Chunks:
    # Workers outlive their tasks, and Arrow would keep what earlier blocks needed at their peak.
    pa.default_memory_pool().release_unused()
    return model.chunks(
        zstandard.decompress(text.as_py()).decode() for text in block["text"]
    )


def _placed(
    chunks: Chunks, chunk_ids: pa.ListArray, ends: tuple[int, int] | None
) -> Iterator[tuple[slice, pa.Array]]:
    """A few texts at a time, with their ids between the ``ends``."""
    for span in ragged.spans(np.diff(chunks.offsets), CHUNKS_AT_ONCE):
        ids, offsets = join_ids(
            chunk_ids, chunks.codes, chunks.offsets[span.start : span.stop + 1]
        )
        if ends:
            ids = np.insert(
                ids, np.repeat(offsets, 2)[1:-1], np.tile(ends, len(offsets) - 1)
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        yield span, ragged.binary_array(ids.astype("<u4"), offsets)

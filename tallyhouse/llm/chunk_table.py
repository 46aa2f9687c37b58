"""A table of the corpus's distinct chunks, divided among buckets that blocks of text ask for ids.

A message holds many chunks, sorted and compressed: one row per word would shuffle several times
the size of the corpus. To keep messages large, nobody asks more than a few hundred buckets. Where
there are more, a chunk reaches its own in several hops, each of which sets one digit of the
bucket's number, and buckets on the way pass each chunk on once. So a common word is no hot key,
and every distinct chunk is segmented exactly once.

What is asked does not depend on the order of any rows, so any task can run again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import ragged

MAX_FAN_OUT = 512

# A request holds the bytes of chunks, and its answer their ids in the same order.
MESSAGE = pa.schema(
    {
        "asker": pa.int64(),
        "bucket": pa.int64(),
        "sizes": pa.binary(),
        "values": pa.binary(),
    }
)
MESSAGES = from_arrow_schema(MESSAGE)

# Gives the ids of each chunk of an array.
Segmenter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Hop:
    """Sends a chunk to the bucket numbered like the asker, but for one digit from its hash."""

    fan_out: int
    place_value: int

    def ask(self, asker: int, chunks: pa.Array) -> pa.Table:
        """The requests for some distinct chunks."""
        asked = self._in_order(chunks)
        digits, counts = np.unique(asked["digit"], return_counts=True)
        requests = []
        for digit, start, count in zip(digits, ragged.offsets_of(counts), counts):
            data, offsets = ragged.flat_bytes(asked["chunk"].slice(start, count))
            requests.append(
                {
                    "asker": asker,
                    "bucket": asker + (digit - self._digit(asker)) * self.place_value,
                    "sizes": _pack(np.diff(offsets)),
                    "values": zstandard.compress(data),
                }
            )
        return pa.Table.from_pylist(requests, MESSAGE)

    def read(self, answers: pa.Table, chunks: pa.Array) -> pa.ListArray:
        """The ids of each of the chunks that were asked for."""
        answers = answers.sort_by("bucket")
        ids, sizes = (
            np.concatenate(
                [np.zeros(0, np.int32), *map(_unpack, answers[name].to_pylist())]
            )
            for name in ("values", "sizes")
        )
        if len(sizes) != len(chunks):
            raise RuntimeError("The texts changed while they were being encoded")
        turns = np.argsort(self._in_order(chunks)["code"].to_numpy())
        return ragged.list_array(ids, ragged.offsets_of(sizes)).take(turns)

    def _digit(self, number: np.ndarray | int) -> np.ndarray | int:
        return number // self.place_value % self.fan_out

    def _in_order(self, chunks: pa.Array) -> pa.RecordBatch:
        hashes = np.fromiter(map(zlib.crc32, chunks.to_numpy(False)), np.int64)
        asked = pa.record_batch({"digit": self._digit(hashes), "chunk": chunks})
        codes = pc.sort_indices(asked, [("digit", "ascending"), ("chunk", "ascending")])
        return asked.take(codes).append_column("code", codes)


def plan_hops(buckets: int) -> list[Hop]:
    """The fewest hops that lead from any of so many askers to at least as many buckets."""
    count = max(1, math.ceil(math.log(buckets, MAX_FAN_OUT)))
    fan_out = next(n for n in range(1, buckets + 1) if n**count >= buckets)
    return [Hop(fan_out, fan_out**place) for place in range(count)]


def answer(
    requests: DataFrame, further_hops: Sequence[Hop], segment: Segmenter
) -> GroupedData:
    """The answers to ``requests``, grouped by who asked."""
    buckets = requests.groupBy("bucket")
    if not further_hops:
        return buckets.applyInArrow(
            lambda asked: _reply(asked, segment), MESSAGES
        ).groupBy("asker")
    hop, *later_hops = further_hops

    def pass_on(asked: pa.Table) -> pa.Table:
        return hop.ask(
            asked["bucket"][0].as_py(), pa.concat_arrays(_chunks(asked)).unique()
        )

    def pass_back(asked: pa.Table, answers: pa.Table) -> pa.Table:
        return _reply(asked, partial(hop.read, answers))

    answers = answer(buckets.applyInArrow(pass_on, MESSAGES), later_hops, segment)
    return buckets.cogroup(answers).applyInArrow(pass_back, MESSAGES).groupBy("asker")


def _chunks(requests: pa.Table) -> list[pa.Array]:
    return [
        ragged.binary_array(
            np.frombuffer(zstandard.decompress(request["values"]), np.uint8),
            ragged.offsets_of(_unpack(request["sizes"])),
        )
        for request in requests.to_pylist()
    ]


def _reply(requests: pa.Table, segment: Segmenter) -> pa.Table:
    asked = _chunks(requests)
    coded = pa.concat_arrays(asked).dictionary_encode()
    table = segment(coded.dictionary)
    counts = list(map(len, asked))
    rows = requests.select(["asker", "bucket"]).to_pylist()
    for row, start, count in zip(rows, ragged.offsets_of(counts), counts):
        ids = table.take(coded.indices.slice(start, count))
        row.update(
            sizes=_pack(ids.value_lengths().to_numpy()),
            values=_pack(ids.values.to_numpy()),
        )
    return pa.Table.from_pylist(rows, MESSAGE)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers as their lower halves, then their nearly empty upper halves."""
    return zstandard.compress(
        numbers.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), "<u2")
        .reshape(2, -1)
        .T.flatten()
        .view("<i4")
    )

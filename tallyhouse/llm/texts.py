"""Text preprocessing: sanitize texts and split them into dictionary-encoded chunks."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tallyhouse.llm import memory, ragged

SPACE = ord(" ")
# Token ids are stored as little-endian unsigned integers of this width.
ID_BYTES = 4
BYTES_AT_ONCE = 2**20

# Returns a boolean mask over every byte except the first, true where a chunk starts.
SplitRule = Callable[[np.ndarray], np.ndarray]


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks. The ``distinct`` chunks are in order of first appearance.

    Text ``i`` is the concatenation of the chunks ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, split_rule: SplitRule
    ) -> Chunks:
        """Split at text boundaries and by ``split_rule``, which is applied to batches of texts."""
        chunk_arrays = []
        chunk_counts = np.zeros(len(text_offsets) - 1, np.int64)
        for batch_slice in ragged.batch_slices(np.diff(text_offsets), BYTES_AT_ONCE):
            offsets = text_offsets[batch_slice.start : batch_slice.stop + 1]
            batch = data[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            is_boundary = np.zeros(len(batch) + 1, bool)
            is_boundary[1 : len(batch)] = split_rule(batch)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            chunk_arrays.append(
                ragged.binary_array(batch, boundaries).cast(pa.binary())
            )
            chunk_counts[batch_slice] = np.diff(np.searchsorted(boundaries, offsets))
        encoded = (
            pa.chunked_array(chunk_arrays, pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        chunk_arrays.clear()
        memory.release_unused()
        distinct = encoded.dictionary.cast(pa.large_binary())
        return cls(
            distinct, encoded.indices.to_numpy(), ragged.sizes_to_offsets(chunk_counts)
        )


def concat_chunk_ids(
    chunk_ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the chunks' token ids for the texts that ``offsets`` delimit in ``codes``.

    Returns the token ids of those texts and their offsets.
    """
    gathered = chunk_ids.take(codes[offsets[0] : offsets[-1]])
    id_offsets = gathered.offsets.to_numpy().astype(np.int64)
    return gathered.values.to_numpy(), id_offsets[offsets - offsets[0]]

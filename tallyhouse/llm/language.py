"""Language identification with hyperdimensional profiles.

Each letter has a random bipolar vector. A trigram's vector binds its letter vectors, each rotated
by its position. A text's profile bundles its trigrams, and a language's prototype bundles its
texts. A text is assigned to the prototype with the highest cosine similarity (Joshi, Halseth and
Kanerva, "Language Geometry Using Random Indexing", 2016).

Profiles are integer sums, so they do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.llm import memory, ragged
from tallyhouse.llm.texts import SPACE, sanitize_text

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

CODE_POINTS = 0x110000
BYTES_AT_ONCE = 2**18
TEXTS_AT_ONCE = 96
TRIGRAMS_AT_ONCE = 256


@dataclass(frozen=True)
class Trigrams:
    """Character trigrams of a batch of texts. Anything but letters and marks is a word boundary."""

    alphabet: np.ndarray
    letters: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Trigrams:
        """Extract trigrams. ``letters`` has a row per distinct trigram, ``weights`` one per text.

        Weights are log-scaled (the bit length of each count), so that a frequently repeated word
        does not dominate the profile.
        """
        padded = [text.lower() + " " for text in texts]
        joined = "".join([" ", *padded, " "])
        text_offsets = ragged.sizes_to_offsets(list(map(len, padded)))
        keys = np.zeros(0, np.int64)
        counts = np.zeros((len(texts), 0), np.int64)
        for offset in range(0, text_offsets[-1], BYTES_AT_ONCE):
            chunk_keys, positions = _extract_trigram_keys(
                joined[offset : offset + BYTES_AT_ONCE + 2]
            )
            codes, keys = pd.factorize(np.concatenate([keys, chunk_keys]))
            text_indices = (
                np.searchsorted(text_offsets, offset + positions, "right") - 1
            )
            flat_indices = text_indices * len(keys) + codes[counts.shape[1] :]
            prev_counts = counts
            counts = np.bincount(
                flat_indices, minlength=len(texts) * len(keys)
            ).reshape(len(texts), -1)
            counts[:, : prev_counts.shape[1]] += prev_counts
        code_points = np.stack(np.unravel_index(keys, (CODE_POINTS,) * 3), axis=1)
        alphabet, letters = np.unique(code_points, return_inverse=True)
        return cls(
            alphabet, letters.reshape(-1, 3), np.frexp(counts.astype(np.float32))[1]
        )

    def bundle(self, weights: np.ndarray, dimensions: int) -> np.ndarray:
        """Return the weighted sum of the trigram vectors for each row of ``weights``."""
        # Signs are stored as bits, so binding is an XOR.
        hashes = (
            hashlib.shake_128(chr(code_point).encode()) for code_point in self.alphabet
        )
        random_bytes = b"".join(
            letter_hash.digest(dimensions // 8) for letter_hash in hashes
        )
        letter_bits = np.frombuffer(random_bytes, np.uint8).reshape(-1, dimensions // 8)
        first, second, third = (
            np.roll(letter_bits, shift, axis=1) for shift in (2, 1, 0)
        )
        negative_weights = np.zeros((len(weights), dimensions))
        for start in range(0, len(self.letters), TRIGRAMS_AT_ONCE):
            tile = slice(start, start + TRIGRAMS_AT_ONCE)
            a, b, c = self.letters[tile].T
            trigram_bits = np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)
            negative_weights += weights[:, tile].astype(
                np.float32
            ) @ trigram_bits.astype(np.float32)
        return weights.sum(axis=1, keepdims=True) - 2 * negative_weights


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one prototype per language. ``languages`` is sorted alphabetically."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
        """Fit one prototype per ``lang`` by summing the profile of each full ``text``.

        Rows with a null ``lang`` or no letters are ignored; duplicate rows are counted each
        time. Only one vector per task and language is shuffled.
        """
        if dimensions < 64 or dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 64")
        rows = (
            examples.where(col("lang").isNotNull())
            .select(col("lang").cast("string"), sanitize_text("text").alias("text"))
            .mapInArrow(
                partial(_sum_profiles, dimensions), "lang string, profile array<long>"
            )
            .select("lang", posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("dimension", "value")))["value"])
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
        prototypes = {lang: prototype for lang, prototype in rows if any(prototype)}
        return cls(
            list(prototypes),
            np.array(list(prototypes.values()), float).reshape(-1, dimensions),
        )

    @property
    def chance_score(self) -> float:
        """The standard deviation of the cosine similarity between two unrelated profiles."""
        return 1 / math.sqrt(self.prototypes.shape[1])

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``lang`` and its cosine similarity ``score`` in [0, 1].

        Texts are never truncated. The result is ``und`` with score 0 if the text is null or has
        no letters, or if the model is empty. Ties go to the first language alphabetically.
        """

        @arrow_udf("lang string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            memory.release_unused()
            spans = _batch_slices(texts)
            return pa.concat_arrays(
                [self._nearest(texts[span].to_pylist()) for span in spans]
            )

        return nearest_language(sanitize_text(text))

    def _nearest(self, texts: list[str]) -> pa.StructArray:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        alpha_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if alpha_rows and self.languages:
            trigrams = Trigrams.of([texts[row] for row in alpha_rows])
            profiles = trigrams.bundle(trigrams.weights, self.prototypes.shape[1])
            norm_products = np.outer(
                *(np.linalg.norm(m, axis=1) for m in (profiles, self.prototypes))
            )
            cosines = profiles @ self.prototypes.T / np.maximum(norm_products, 1)
            langs[alpha_rows] = np.array(self.languages, object)[cosines.argmax(axis=1)]
            scores[alpha_rows] = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def _extract_trigram_keys(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer key and start offset of each trigram centred on a letter or mark."""
    codes, code_points = pd.factorize(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    in_word = np.array(
        [unicodedata.category(chr(code_point))[0] in "LM" for code_point in code_points]
    )
    symbols = np.where(in_word, code_points, SPACE).astype(np.int64)[codes]
    starts = np.flatnonzero(symbols[1:-1] != SPACE)
    keys = (symbols[:-2] * CODE_POINTS + symbols[1:-1]) * CODE_POINTS + symbols[2:]
    return keys[starts], starts


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return ragged.batch_slices(ragged.byte_sizes(texts), BYTES_AT_ONCE, TEXTS_AT_ONCE)


def _sum_profiles(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in batches:
        memory.release_unused()
        codes, langs = pd.factorize(batch["lang"].to_numpy(False))
        for code, lang in enumerate(langs):
            texts = batch["text"].filter(codes == code)
            for span in _batch_slices(texts):
                trigrams = Trigrams.of(texts[span].to_pylist())
                total_weights = trigrams.weights.sum(axis=0, keepdims=True)
                sums[lang] += trigrams.bundle(total_weights, dimensions)[0].astype(
                    np.int64
                )
    if sums:
        yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

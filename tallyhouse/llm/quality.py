"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad. A text's margin is the number of
bytes that the good dictionary saves over the bad one, per byte of text. Each passage is compressed
separately, because in longer inputs back-references to earlier text outweigh the dictionary.

Margins are converted to probabilities by isotonic calibration on out-of-fold examples. The
calibration is only valid for the dictionaries it was fitted with, so the model keeps every fold's
pair and averages their margins when scoring new text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    sequence,
    substr,
    transform,
)

from tallyhouse.cluster import short_lived_scratch
from tallyhouse.llm import ragged
from tallyhouse.llm.calibration import IsotonicCalibrator
from tallyhouse.llm.sampling import hash_sample, sample_labelled_examples
from tallyhouse.llm.texts import sanitize_text

MAX_EXAMPLES = 10_000
MAX_PASSAGES = 4_000
FOLDS = 3
PASSAGE_BYTES = 1024
DICTIONARY_BYTES = 64 * 2**10
LEVEL = 3
# Zstandard trainer parameters: it selects k-byte segments by the frequency of d-byte substrings.
SEGMENT_BYTES, SUBSTRING_BYTES = 200, 8
# Prior weight, in bytes, for smoothing toward the median margin, since short texts are noisy.
PRIOR_BYTES = 64

# (passage, fold) pairs; each passage inherits the fold of its source example.
Passages = list[tuple[bytes, int]]


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for label 0 (bad) and label 1 (good)."""

    bad: bytes
    good: bytes

    @classmethod
    def trained(
        cls, bad_passages: Passages, good_passages: Passages, without: int
    ) -> CompressionDictionaries:
        """Train both dictionaries, holding out the fold given by ``without``."""
        training_sets = (
            [passage for passage, fold in passages if fold != without]
            for passages in (bad_passages, good_passages)
        )
        return cls(*map(_train_dictionary, training_sets))

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return the total bytes saved per text by the good dictionary relative to the bad one."""
        compress_bad, compress_good = (
            _build_compressor(dictionary).compress
            for dictionary in (self.bad, self.good)
        )

        def count_bytes_saved(text: bytes) -> int:
            passages = (
                text[start : start + PASSAGE_BYTES]
                for start in range(0, len(text), PASSAGE_BYTES)
            )
            return sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in passages
            )

        return np.array(
            [count_bytes_saved(text.as_py()) for text in texts.cast(pa.large_binary())],
            np.int64,
        )


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with per-fold dictionaries, a median training margin and a calibrator."""

    dictionaries: list[CompressionDictionaries]
    usual_margin: float
    calibrate: IsotonicCalibrator

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_passages: int = MAX_PASSAGES,
    ) -> QualityModel:
        """Fit the model on at most ``max_examples`` labelled documents.

        Each dictionary is trained on at most ``max_passages`` sampled from the full texts.
        ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (1 for
        good). Null labels and ids are ignored, and examples are deduplicated. With a single class,
        every score is close to that label; with no labels, scores are 0.5.
        """
        with short_lived_scratch(documents.sparkSession):
            examples_df = sample_labelled_examples(
                documents, labels, max_examples, FOLDS
            )
            passages_by_label = [
                _sample_passages(examples_df.where(col("label") == label), max_passages)
                for label in (0, 1)
            ]
            dictionaries = [
                CompressionDictionaries.trained(*passages_by_label, without=fold)
                for fold in range(FOLDS)
            ]
            savings_df = examples_df.mapInArrow(
                partial(_measure_by_fold, dictionaries),
                "saving long, size long, label int",
            )
            savings, sizes, targets = (
                column.to_numpy() for column in savings_df.toArrow().columns
            )
        median_margin = (
            float(np.median(_smoothed_margins(savings, sizes, 0)))
            if len(sizes)
            else 0.0
        )
        return cls(
            dictionaries,
            median_margin,
            IsotonicCalibrator.fit(
                _smoothed_margins(savings, sizes, median_margin), targets
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, based on its full content.

        Null and empty texts fall back to the prior and score like the median training example.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            savings = np.mean(
                [pair.savings(texts) for pair in self.dictionaries], axis=0
            )
            margins = _smoothed_margins(
                savings, ragged.byte_sizes(texts), self.usual_margin
            )
            return pa.array(self.calibrate(margins))

        return quality(sanitize_text(text))


def _smoothed_margins(
    savings: np.ndarray, sizes: np.ndarray, prior_margin: float
) -> np.ndarray:
    return (savings + prior_margin * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def _sample_passages(examples_df: DataFrame, max_passages: int) -> Passages:
    """Sample at most ``max_passages`` distinct passages, in deterministic pseudorandom order."""
    text_bytes = col("text").cast("binary")
    starts = sequence(lit(1), length("data"), lit(PASSAGE_BYTES))
    passage_array = transform(
        starts, lambda start: substr("data", start, lit(PASSAGE_BYTES))
    )
    passages_df = (
        examples_df.where(col("text") != "")
        .select(text_bytes.alias("data"), "fold")
        .select(explode(passage_array).alias("passage"), "fold")
    )
    sampled_rows = set(
        map(tuple, hash_sample(passages_df, max_passages, "passage", "fold").collect())
    )
    return sorted(sampled_rows, key=lambda row: (zlib.crc32(row[0]), row))


def _train_dictionary(passages: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the concatenated passages if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, passages, k=SEGMENT_BYTES, d=SUBSTRING_BYTES, level=LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(passages)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )


def _measure_by_fold(
    dictionaries: list[CompressionDictionaries], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, pair in enumerate(dictionaries):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            sizes = ragged.byte_sizes(held_out["text"]).astype(np.int64)
            columns = [pair.savings(held_out["text"]), sizes, held_out["label"]]
            yield pa.record_batch(columns, ["saving", "size", "label"])

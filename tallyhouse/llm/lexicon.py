"""Normalise obfuscated words and learn lexicons of the words and stems that predict label 1."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, left, lit, when

from tallyhouse.llm import ragged

# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…–—"

# A term is a stem (prefix) of one of these lengths, or a whole word followed by WORD_END.
STEM_LENGTHS = range(3, 9)
WORD_END = " "

FOLDS, MAX_TERMS = 5, 50_000
MIN_PRECISION, MIN_EVIDENCE = 0.5, 9.0
BYTES_AT_ONCE = 2 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: ``codes`` into the distinct tokens, and ``counts`` per text.

    Each distinct token has three forms: ``written`` (raw), ``trimmed`` (outer punctuation
    stripped) and ``plain`` (lowercased, with leetspeak decoded and other non-letters removed).
    """

    written: pa.Array
    trimmed: pa.Array
    plain: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on whitespace. An empty text yields one empty token."""
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        leading_punctuation = "".join(
            char for char in EDGE_PUNCTUATION if char not in "$@"
        )
        trimmed = pc.utf8_ltrim(
            pc.utf8_rtrim(encoded.dictionary, EDGE_PUNCTUATION), leading_punctuation
        )
        normalised = pc.utf8_lower(trimmed)
        is_non_alpha = pc.invert(pc.utf8_is_alpha(normalised))
        non_alpha = normalised.filter(is_non_alpha)
        non_alpha = pc.if_else(
            pc.match_substring_regex(non_alpha, r"\pL"), non_alpha, ""
        )
        for symbol, letter in LEETSPEAK_MAP.items():
            non_alpha = pc.replace_substring(non_alpha, symbol, letter)
        non_alpha = pc.replace_substring_regex(non_alpha, r"[^\pL\pM]+", "")
        normalised = pc.replace_with_mask(normalised, is_non_alpha, non_alpha)
        counts = tokens.value_lengths().to_numpy()
        return cls(
            encoded.dictionary, trimmed, normalised, encoded.indices.to_numpy(), counts
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms and their precisions: the fraction of occurrences in texts with label 1."""

    terms: pa.Array
    precisions: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the precision of each word's longest matching term, or 0 if none matches."""
        stems = [
            pc.utf8_slice_codeunits(words, 0, length)
            for length in reversed(STEM_LENGTHS)
        ]
        whole_words = pc.binary_join_element_wise(words.cast(pa.string()), WORD_END, "")
        term_indices = pc.coalesce(
            *(pc.index_in(terms, self.terms) for terms in (whole_words, *stems))
        )
        return np.append(self.precisions, 0)[term_indices.fill_null(-1).to_numpy()]


def learn_lexicons(examples: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Return a lexicon learned from all examples, and an out-of-fold lexicon for each fold.

    A word's count is its document frequency, and a stem's is the sum over its words. A term is
    selected if most occurrences have label 1 and its log-likelihood ratio is significant. Spark
    computes the counts; only the top ``MAX_TERMS`` candidates are collected to the driver.
    """
    count_cols = [f"uses_{label}_{fold}" for label in (0, 1) for fold in range(FOLDS)]
    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    word = col("word")
    # The empty stem matches every word, so its row holds the totals.
    stems = [when(F.length(word) >= n, left(word, lit(n))) for n in (0, *STEM_LENGTHS)]
    term = explode(array(concat(word, lit(WORD_END)), *stems)).alias("term")
    negatives, positives = (
        sum(map(col, names)) for names in (count_cols[:FOLDS], count_cols[FOLDS:])
    )
    is_total = col("term") == ""
    candidates = (
        examples.mapInArrow(
            lambda batches: _count_word_occurrences(count_cols, batches), schema
        )
        .select(term, *count_cols)
        .where(col("term").isNotNull())
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .where(is_total | (positives >= 3) & (2 * positives >= negatives))
        .orderBy(is_total.desc(), negatives - positives, "term")
        .limit(MAX_TERMS + 1)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    counts = np.column_stack([candidates[name] for name in count_cols]).reshape(
        -1, 2, FOLDS
    )
    total_counts = counts.sum(axis=2)
    out_of_fold = [
        _select_terms(terms, total_counts - counts[:, :, fold]) for fold in range(FOLDS)
    ]
    return _select_terms(terms, total_counts), out_of_fold


def _count_word_occurrences(
    count_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in ragged.batch_slices(
            ragged.byte_sizes(batch["text"]), BYTES_AT_ONCE
        ):
            tokens = TokenizedTexts.of(batch["text"][span])
            encoded = tokens.plain.dictionary_encode()
            vocab_size = len(encoded.dictionary)
            pair_keys = (
                ragged.row_indices(tokens.counts) * vocab_size
                + encoded.indices.to_numpy()[tokens.codes]
            )
            text_indices, word_indices = np.divmod(pd.unique(pair_keys), vocab_size)
            col_indices = (
                batch["label"][span].to_numpy() * FOLDS + batch["fold"][span].to_numpy()
            )
            flat_indices = (
                col_indices[text_indices].astype(np.int64) * vocab_size + word_indices
            )
            counts = np.bincount(
                flat_indices, minlength=len(count_cols) * vocab_size
            ).reshape(len(count_cols), vocab_size)
            yield pa.record_batch([encoded.dictionary, *counts], ["word", *count_cols])


def _select_terms(terms: pa.Array, counts: np.ndarray) -> Lexicon:
    """Build a lexicon from per-term ``counts`` of labels 0 and 1. Row 0 holds the totals."""
    precision = (counts[:, 1] + 0.5) / (counts.sum(axis=1) + 1.5)
    base_rate = precision[:1]
    evidence = counts[:, 1] * np.log(precision / base_rate)
    evidence += counts[:, 0] * np.log((1 - precision) / (1 - base_rate))
    is_selected = (precision >= np.maximum(MIN_PRECISION, base_rate)) & (
        evidence >= MIN_EVIDENCE
    )
    return Lexicon(terms.filter(is_selected), precision[is_selected])

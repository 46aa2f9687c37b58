"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are the densities of a predefined and a learned lexicon, the proximity of their matches
to second-person words, and rates of capitals, punctuation and obfuscation. Training features use
out-of-fold lexicons and calibration uses out-of-fold predictions; otherwise target leakage would
make the trees rely on the lexicon far more than is justified on unseen texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.cluster import short_lived_scratch
from tallyhouse.llm import memory, ragged
from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.calibration import IsotonicCalibrator
from tallyhouse.llm.lexicon import (
    BYTES_AT_ONCE,
    FOLDS,
    Lexicon,
    TokenizedTexts,
    learn_lexicons,
)
from tallyhouse.llm.sampling import sample_labelled_examples
from tallyhouse.llm.texts import sanitize_text

MAX_EXAMPLES = 20_000

# Common English insults, used as the predefined lexicon unless the caller provides one.
INSULTS = (
    "asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak idiot idiots "
    "imbecile jerk liar loser losers moron morons pathetic scum scumbag stupid trash ugly useless "
    "worthless"
).split()

# Second-person words in English, German, French and Spanish, without apostrophes.
SECOND_PERSON = (
    "you your youre yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton vous votre "
    "tú tus usted ustedes vosotros"
).split()

NEAR_WORDS = 5
PASSAGE_WORDS = 100
SURE_PRECISION = 0.85

# Maps each feature to whether it has an increasing monotonic constraint. Rates are per word.
FEATURES = {
    "lexicon_density": True,
    "sure_lexicon_density": True,
    "insult_density": True,
    "lexicon_variety": True,
    "densest_passage": True,
    "second_person_proximity": True,
    "second_person_rate": False,
    "capitals_rate": False,
    "exclamation_rate": False,
    "punctuation_rate": False,
    "obfuscation_rate": True,
    "words": False,
}


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts texts into rows of ``FEATURES``."""

    learned: Lexicon
    insults: Sequence[str]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        memory.release_unused()
        slices = ragged.batch_slices(ragged.byte_sizes(texts), BYTES_AT_ONCE)
        feature_batches = (
            self.features(TokenizedTexts.of(texts[batch_slice]))
            for batch_slice in slices
        )
        matrices = [
            np.column_stack([batch[name] for name in FEATURES])
            for batch in feature_batches
        ]
        return np.concatenate([np.zeros((0, len(FEATURES))), *matrices])

    def features(self, tokens: TokenizedTexts) -> dict[str, np.ndarray]:
        """Compute each feature as an array with one value per text."""
        num_texts = len(tokens.counts)
        text_indices = ragged.row_indices(tokens.counts)
        # Tokens without letters do not count as words; otherwise padding could dilute any density.
        is_word = (ragged.byte_sizes(tokens.plain) > 0)[tokens.codes]
        word_counts = np.maximum(np.bincount(text_indices, is_word, num_texts), 1)
        # Separate texts by a passage length so that proximity windows never span two texts.
        positions = is_word.cumsum() + PASSAGE_WORDS * text_indices

        def is_in(vocabulary: Sequence[str]) -> np.ndarray:
            return np.asarray(pc.is_in(tokens.plain, pa.array(vocabulary, pa.string())))

        def rate(per_token: np.ndarray | pa.Array) -> np.ndarray:
            return (
                np.bincount(
                    text_indices, np.asarray(per_token)[tokens.codes], num_texts
                )
                / word_counts
            )

        is_insult = is_in(self.insults)
        is_second_person = is_in(SECOND_PERSON)
        weights = self.learned.weigh(tokens.plain)
        hits = np.flatnonzero(((weights > 0) | is_insult)[tokens.codes])
        near_second_person = (
            _count_within_distance(
                positions[is_second_person[tokens.codes]], positions[hits], NEAR_WORDS
            )
            > 0
        )
        max_passage_hits = np.zeros(num_texts)
        np.maximum.at(
            max_passage_hits,
            text_indices[hits],
            _count_within_distance(
                positions[hits], positions[hits], PASSAGE_WORDS // 2
            ),
        )
        hit_codes = (
            tokens.plain.take(tokens.codes[hits]).dictionary_encode().indices.to_numpy()
        )
        distinct_hit_texts = (
            np.unique(hit_codes.astype(np.int64) * num_texts + text_indices[hits])
            % num_texts
        )
        trimmed_lengths = pc.utf8_length(tokens.trimmed).to_numpy()
        is_obfuscated = pc.match_substring_regex(
            tokens.trimmed, r"\pL[\d@$!*._]+\pL|^[\d@$]\pL{3}"
        )
        return {
            "lexicon_density": rate(weights),
            "sure_lexicon_density": rate(weights >= SURE_PRECISION),
            "insult_density": rate(is_insult),
            "lexicon_variety": np.bincount(distinct_hit_texts, minlength=num_texts)
            / np.sqrt(word_counts),
            "densest_passage": max_passage_hits,
            "second_person_proximity": np.bincount(
                text_indices[hits], near_second_person, num_texts
            )
            / word_counts,
            "second_person_rate": rate(is_second_person),
            "capitals_rate": rate(
                np.asarray(pc.utf8_is_upper(tokens.trimmed)) & (trimmed_lengths > 1)
            ),
            "exclamation_rate": rate(pc.count_substring(tokens.written, "!")),
            "punctuation_rate": rate(
                pc.utf8_length(tokens.written).to_numpy() - trimmed_lengths
            ),
            "obfuscation_rate": rate(is_obfuscated),
            "words": word_counts,
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A feature extractor, boosted trees and calibrator. Its size is independent of the corpus."""

    describe: FeatureExtractor
    trees: BoostedTrees
    calibrate: IsotonicCalibrator

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        insults: Sequence[str] = INSULTS,
    ) -> ToxicityModel:
        """Train on the full texts of at most ``max_examples`` labelled documents.

        ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``, 1 for
        toxic. Null labels and ids are ignored, and duplicates count once. With only one class,
        every score is close to that label; without labels, close to 0.5.
        """
        with short_lived_scratch(documents.sparkSession):
            examples = sample_labelled_examples(documents, labels, max_examples, FOLDS)
            lexicon, out_of_fold_lexicons = learn_lexicons(examples)
            featurized = examples.mapInArrow(
                partial(
                    _extract_features_by_fold,
                    [FeatureExtractor(lex, insults) for lex in out_of_fold_lexicons],
                ),
                "example array<double>",
            )
            values = pc.list_flatten(featurized.toArrow()["example"]).to_numpy()
        matrix = values.reshape(-1, len(FEATURES) + 2)
        matrix = matrix[np.lexsort(matrix.T)]
        features = matrix[:, :-2]
        targets = matrix[:, -2]
        folds = matrix[:, -1]
        fit_trees = partial(BoostedTrees.fit, rising=np.array(list(FEATURES.values())))
        margins = np.zeros(len(features))
        for fold in range(FOLDS):
            in_fold = folds == fold
            margins[in_fold] = fit_trees(features[~in_fold], targets[~in_fold])(
                features[in_fold]
            )
        trees = fit_trees(features, targets)
        calibrator = IsotonicCalibrator.fit(margins, targets)
        return cls(FeatureExtractor(lexicon, insults), trees, calibrator)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.calibrate(self.trees(self.describe(texts))))

        return toxicity(sanitize_text(text))


def _count_within_distance(
    positions: np.ndarray, centres: np.ndarray, max_distance: int
) -> np.ndarray:
    """Count the sorted ``positions`` within ``max_distance`` of each centre, inclusive."""
    end_indices = np.searchsorted(positions, centres + max_distance, "right")
    return end_indices - np.searchsorted(positions, centres - max_distance)


def _extract_features_by_fold(
    extractors: list[FeatureExtractor], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each example to an array of features, label and fold, using its fold's extractor."""
    for batch in batches:
        for fold, extractor in enumerate(extractors):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            rows = np.column_stack(
                [extractor(fold_batch["text"]), fold_batch["label"], fold_batch["fold"]]
            )
            yield pa.record_batch(
                {"example": pa.array(list(rows), pa.list_(pa.float64()))}
            )

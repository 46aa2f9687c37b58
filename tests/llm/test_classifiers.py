"""Tests for the toxicity and quality classifiers, using synthetic insults and spam."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.calibration import IsotonicCalibrator
from tallyhouse.llm.lexicon import Lexicon, TokenizedTexts
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.sampling import sample_labelled_examples
from tallyhouse.llm.toxicity import INSULTS, FeatureExtractor, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    make_documents_df,
    make_labels_df,
    prose,
)
from tests.support import collect_tuples

MODELS = [ToxicityModel, QualityModel]


def rude(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(
            rng.randrange(words), rng.choice(["grulk", "grulkish", "zwerf", "vosh"])
        )
    return " ".join(tokens)


def junk(seed: int, words: int = 80) -> str:
    return prose(seed, words, "BUY NOW!!! $$$ CLICK| 100% ###")


def fit_model(spark, model_cls, make_negative, make_positive, **options):
    texts = [
        make_positive(n, 80) if n % 3 == 0 else make_negative(n, 80) for n in range(240)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (300, "unlabelled")]
    labels = [(n, int(n % 3 == 0)) for n in range(240)] + [
        (0, 1),
        (300, None),
        (None, 1),
        (999, 1),
    ]
    return model_cls.fit(
        make_documents_df(spark, rows), make_labels_df(spark, labels), **options
    )


def test_toxicity_model_detects_unseen_and_obfuscated_toxic_texts(spark):
    model = fit_model(spark, ToxicityModel, prose, rude)
    toxic = [
        rude(n, words) for n, words in zip(range(500, 512), [20, 80, 400, 30_000] * 3)
    ]
    obfuscated = rude(600).replace("vosh", "V0$H!").replace("zwerf", "z.w.e.r.f")
    clean = [prose(n, 80) for n in range(700, 720)] + EDGE_CASE_TEXTS
    assert min(apply_to_texts(spark, model.score, [*toxic, obfuscated])) >= 0.7
    assert 0 <= max(apply_to_texts(spark, model.score, clean)) < 0.3


def test_features_are_computed_per_text():
    extractor = FeatureExtractor(
        Lexicon(pa.array(["grul", "grulp "]), np.array([0.6, 0.9])), INSULTS
    )
    texts = ["YOU are an 1d10t!!", "you", "grulk | grulp - - grulp ba", ""]
    features = extractor.features(TokenizedTexts.of(pa.array(texts)))
    assert {name: values.round(3).tolist() for name, values in features.items()} == {
        "lexicon_density": [0, 0, 0.6, 0],
        "sure_lexicon_density": [0, 0, 0.5, 0],
        "insult_density": [0.25, 0, 0, 0],
        "lexicon_variety": [0.5, 0, 1, 0],
        "densest_passage": [1, 0, 3, 0],
        "second_person_proximity": [0.25, 0, 0, 0],
        "second_person_rate": [0.25, 1, 0, 0],
        "capitals_rate": [0.25, 0, 0, 0],
        "exclamation_rate": [0.5, 0, 0, 0],
        "punctuation_rate": [0.5, 0, 0.75, 0],
        "obfuscation_rate": [0.25, 0, 0, 0],
        "words": [4, 1, 4, 1],
    }


def test_quality_model_separates_unseen_good_texts_from_spam(spark):
    model = fit_model(spark, QualityModel, junk, prose, max_passages=60)
    good = [prose(n, words) for n, words in zip(range(500, 509), [40, 400, 50_000] * 3)]
    bad = [*(junk(n) for n in range(600, 609)), f"{prose(0, 500)} {junk(0, 20_000)}"]
    assert (
        min(apply_to_texts(spark, model.score, good))
        > 0.5
        > max(apply_to_texts(spark, model.score, bad))
    )
    null_score, empty_score, *other_scores = apply_to_texts(
        spark, model.score, EDGE_CASE_TEXTS
    )
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in [empty_score, *other_scores]
    )


@pytest.mark.parametrize("kind", MODELS)
@pytest.mark.parametrize("label, expected", [(None, 0.5), (0, 0), (1, 1)])
def test_single_class_or_empty_training_set_gives_constant_score(
    spark, kind, label, expected
):
    rows = [] if label is None else list(enumerate(EDGE_CASE_TEXTS))
    model = kind.fit(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, label) for n, _ in rows]),
    )
    scores = apply_to_texts(spark, model.score, [None, "any words"])
    assert scores == pytest.approx([expected] * 2, abs=0.01)


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    documents_df = make_documents_df(
        spark, [(n, prose(min(n, 100), 30)) for n in range(200)]
    )
    labels_df = make_labels_df(spark, [(n, 1) for n in range(200)])
    sample_df = sample_labelled_examples(
        documents_df.coalesce(1), labels_df.coalesce(1), 40, folds=5
    )
    repartitioned_sample_df = sample_labelled_examples(
        documents_df.repartition(5), labels_df.repartition(5), 40, folds=5
    )
    texts = sorted(text for text, *_ in collect_tuples(sample_df))
    assert 10 < len(set(texts)) == len(texts) < 35
    assert sorted(collect_tuples(repartitioned_sample_df)) == sorted(
        collect_tuples(sample_df)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 1] < 0.5)
    trees = BoostedTrees.fit(
        features[:2000], labels[:2000] * 1.0, np.array([True, False, False])
    )
    assert ((trees(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_calibration_matches_reference_isotonic_regression():
    rng = np.random.default_rng(0)
    margins = np.sort(rng.normal(size=40))
    labels = (rng.random(40) < 1 / (1 + np.exp(-margins))) * 1.0
    expected = [
        max(
            min(labels[low : high + 1].mean() for high in range(i, 40))
            for low in range(i + 1)
        )
        for i in range(40)
    ]
    actual = IsotonicCalibrator.fit(margins[::-1], labels[::-1])(margins)
    assert actual == pytest.approx(expected, abs=0.002)
    assert (np.diff(actual) > 0).all()

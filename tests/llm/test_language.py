"""Tests for hyperdimensional trigram profiles and language detection on synthetic languages."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.language import LanguageModel, Trigrams
from tests.llm.support import apply_to_texts, prose, with_clashing_columns
from tests.support import make_df

SYLLABLES = {
    "aa": "ba ko mi tu",
    "bb": "sch ung ei öl",
    "cc": "жи да ло ву",
    "dd": "ab ok im ut",
}
EXAMPLES = [
    (prose(n, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(8)
]


def make_examples_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("unlabelled", None),
        ("1234", "digits"),
        EXAMPLES[0],
    ]
    return LanguageModel.fit(make_examples_df(spark, EXAMPLES + edge_cases))


@pytest.mark.parametrize("window", [4, 1000])
def test_profile_equals_weighted_sum_of_trigram_vectors(monkeypatch, window):
    monkeypatch.setattr("tallyhouse.llm.language.BYTES_AT_ONCE", window)

    def encode_char(char):
        hash_bytes = np.frombuffer(
            hashlib.shake_128(char.encode()).digest(16), np.uint8
        )
        return 1 - 2 * np.unpackbits(hash_bytes).astype(int)

    words = [" banana ", " a ", " banana ", " öl "]
    counts = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    expected = sum(
        count.bit_length()
        * np.roll(encode_char(a), 16)
        * np.roll(encode_char(b), 8)
        * encode_char(c)
        for (a, b, c), count in counts.items()
    )
    trigrams = Trigrams.of(["before", "Banana, a\n1banana ÖL", "after"])
    assert trigrams.bundle(trigrams.weights, 128)[1].tolist() == expected.tolist()


def test_detects_language_of_unseen_texts(spark, model):
    lang_by_text = {
        prose(n, 12, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for n in range(50, 60)
    }
    predictions = apply_to_texts(spark, model.predict, lang_by_text)
    assert model.languages == list(SYLLABLES)
    assert [row.lang for row in predictions] == list(lang_by_text.values())
    assert all(5 * model.chance_score < row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = "baba " * 3000 + prose(0, 150_000, SYLLABLES["bb"])
    assert apply_to_texts(spark, model.predict, [text])[0].lang == "bb"


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        apply_to_texts(spark, model.predict, [None, "", "12 !? 🙂", "́"])
        == [("und", 0.0)] * 4
    )


def test_unknown_script_scores_near_chance(spark, model):
    (prediction,) = apply_to_texts(
        spark, model.predict, [prose(0, 300, "日本 語 の 文字")]
    )
    assert prediction.lang in model.languages
    assert prediction.score < 3 * model.chance_score


def test_prototypes_do_not_depend_on_partitioning(spark):
    single_partition_model, multi_partition_model = (
        LanguageModel.fit(make_examples_df(spark, EXAMPLES).repartition(n))
        for n in (1, 5)
    )
    assert np.array_equal(
        single_partition_model.prototypes, multi_partition_model.prototypes
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_examples_df(spark, [("same words", "zz"), ("same words", "yy")])
    )
    assert apply_to_texts(spark, tied_model.predict, ["same words"]) == [
        ("yy", pytest.approx(1))
    ]


def test_model_with_empty_training_set_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(make_examples_df(spark, []))
    assert apply_to_texts(spark, empty_model.predict, ["words"]) == [("und", 0.0)]
    assert apply_to_texts(spark, empty_model.predict, []) == []

"""Test data helpers for the corpus operators. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use themselves, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "block bucket cell component_id copies count digest fingerprint fold ids key label length "
    "mask new_text node offset payload piece rank root row score sequence_id shard start turn "
    "vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "one",
    " leading and trailing ",
    "two  spaces,   three" + " " * 40 + "forty\t\ttabs \n\r\n lines\x0b\x0c",
    "it's 12,345.6 — naïve café ÉCOLE İstanbul ẞ",
    "日本語 の　テキスト 🙂🙂     \u0085 é 　 x",
    "a marker ▁ inside▁▁ and <s> </s> <unk> <|endoftext|> x<|endoftext|>  y",
    "\x00nul \x1c \x7f ﻿ �",
    "x" * 5000,
]


def prose(seed: int, words: int, syllables: str = "ba ko mi tu re sa no li") -> str:
    """Generate seeded random text in which each word has one to three of the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus the extra ``CLASHING_COLUMNS``."""
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, rows, "doc_id long, label int"))


def apply_to_texts(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", column_fn("text")
    )
    return [value for _, value in sorted(result_df.collect())]

"""Tests for the corpus pipeline on a synthetic corpus with a test case for each stage."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.cluster import materialize
from tallyhouse.llm.corpus import PACKING_TOKENIZER
from tallyhouse.llm.texts import get_tokenizer_path
from tests.llm.support import prose, with_clashing_columns
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {n: prose(n, 120) for n in range(60)}
TOXIC_TEXTS = {n: f"you stupid clown {prose(n, 80)} idiot" for n in range(100, 120)}
UNREADABLE_TEXTS = {
    200: None,
    201: "",
    202: "12 34 !!",
    203: prose(0, 200, "日本 語 の 文字"),
}
DUPLICATE_TEXTS = {300: CLEAN_TEXTS[0], 301: CLEAN_TEXTS[1].upper()}
PII_TEXTS = {400: f"{prose(400, 30_000)} ann@example.com, born May 1, 1990"}
TEXTS = CLEAN_TEXTS | TOXIC_TEXTS | UNREADABLE_TEXTS | DUPLICATE_TEXTS | PII_TEXTS


def write_corpus(output_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, "aa" if doc_id in CLEAN_TEXTS else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (rows + rows[:3], DOCUMENTS_SCHEMA),
        "labels": (
            [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in texts if doc_id % 4],
            "doc_id long, toxic int",
        ),
    }
    for name, (table_rows, schema_ddl) in tables.items():
        table = make_arrow_table(table_rows, StructType.fromDDL(schema_ddl))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def corpus(spark, tmp_path):
    return write_corpus(tmp_path, TEXTS)


def test_each_stage_cleans_expected_documents_and_preserves_schema(spark, corpus):
    docs_df = with_clashing_columns(spark.read.parquet(f"{corpus}/documents.parquet"))
    expected_ids = set(TEXTS)
    expected_dtypes = docs_df.dtypes
    for (name, stage), dropped_texts in zip(
        corpus_pipeline.STAGES, [UNREADABLE_TEXTS, TOXIC_TEXTS, DUPLICATE_TEXTS, {}]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        expected_ids -= set(dropped_texts)
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids, name
    rows = sorted(docs_df.collect())
    assert [row.text for row in rows[:-1]] == list(CLEAN_TEXTS.values())
    assert "ann@example" not in rows[-1].text and "May 1, 1990" not in rows[-1].text
    assert all(row.n_chars == len(row.text) and row.new_text == "extra" for row in rows)


def test_packs_retained_documents(spark, corpus):
    pieces_by_doc = (
        corpus_pipeline.run(spark, corpus).orderBy("start").toPandas().groupby("doc_id")
    )
    decode = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER)).decode
    texts = {
        doc_id: decode(np.frombuffer(b"".join(ids), "<u4")[:-1])
        for doc_id, ids in pieces_by_doc.ids
    }
    assert "ann@example" not in texts.pop(400)
    assert texts == CLEAN_TEXTS


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []

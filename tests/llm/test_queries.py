"""Tests for the built-in queries on a full corpus, against reference SQL or held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm import queries
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def run_with_ground_truth(spark, query, folder, table_name: str) -> pd.DataFrame:
    result_pdf = query(spark, str(folder)).toPandas()
    assert sorted(result_pdf.doc_id) == sorted(
        pd.read_parquet(folder / "documents.parquet").doc_id
    )
    assert result_pdf.score.between(0, 1).all()
    return result_pdf.merge(
        pd.read_parquet(folder / f"{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.exact_neighbours, queries.EXACT_NEIGHBOURS_SQL),
    ],
    ids=["archived_pages", "exact_neighbours"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_table(query(spark, str(folder)).toArrow(), run_sql(statement, folder))


def test_language_detection_accuracy_on_held_out_documents(spark, folder):
    result_pdf = run_with_ground_truth(
        spark, queries.document_languages, folder, "documents"
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, folder, tmp_path, query, label
):
    result_pdf = run_with_ground_truth(spark, query, folder, "labels")
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.predicted == result_pdf[label])[
        result_pdf.held_out
    ].mean() >= 0.96
    flipped_pdf = result_pdf.assign(**{label: result_pdf[label] ^ result_pdf.held_out})
    flipped_pdf[["doc_id", label]].astype({label: "int32"}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    rerun_pdf = run_with_ground_truth(spark, query, tmp_path, "labels")
    assert dict(zip(rerun_pdf.doc_id, rerun_pdf.score)) == dict(
        zip(result_pdf.doc_id, result_pdf.score)
    )


def test_approximate_neighbours_recall(spark, folder):
    embeddings_pdf = pd.read_parquet(folder / "embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    top_k_ids = ids[np.argsort(-scores, axis=1)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, top_k_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    result_pdf = queries.approximate_neighbours(spark, str(folder)).toPandas()
    assert len(result_pdf) == len(expected)
    assert len(
        expected & set(zip(result_pdf.query_id, result_pdf.vec_id))
    ) >= 0.9 * len(expected)


def test_decoded_text_digests_match_originals(spark, folder):
    result_df = queries.sentence_piece_digests(spark, str(folder)).select(
        "doc_id", "decoded_sha256"
    )
    statement = "SELECT doc_id, sha256(text) AS decoded_sha256 FROM documents"
    assert_same_table(result_df.toArrow(), run_sql(statement, folder))


def test_exact_duplicates_share_component(spark, folder):
    result_pdf = queries.near_duplicate_components(spark, str(folder)).toPandas()
    result_pdf = result_pdf.merge(pd.read_parquet(folder / "documents.parquet"))
    assert result_pdf.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (result_pdf.groupby("text").component_id.nunique() == 1).all()


def test_replaces_all_emails_phone_numbers_and_ip_addresses(spark, folder):
    result_pdf = queries.pseudonymized_documents(spark, str(folder)).toPandas()
    result_pdf = result_pdf.merge(
        pd.read_parquet(folder / "documents.parquet"), on="doc_id"
    )
    pii_matches = result_pdf.text_y.str.findall(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    assert pii_matches.str.len().sum() > 0
    assert not any(
        value in text
        for text, values in zip(result_pdf.text_x, pii_matches)
        for value in values
    )
    assert (
        (result_pdf.text_x == result_pdf.text_y) == (result_pdf.n_replacements == 0)
    ).all()


def test_packed_sequences_have_little_padding(spark, folder):
    result_pdf = queries.packed_documents(spark, str(folder)).toPandas()
    sequence_lengths = result_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048

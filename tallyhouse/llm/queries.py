"""Queries that run each operator on a full corpus table, all taking ``(spark, data_dir)``.

Large outputs, such as token ids and payloads, are summarized by size and digest. The two queries
that can be expressed in SQL have an equivalent DuckDB statement next to them.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha1, size

from tallyhouse.cluster import new_scratch_location
from tallyhouse.llm import corpus, sentence_pieces
from tallyhouse.llm.adaptive_scan import ApproximateIndex
from tallyhouse.llm.corpus import Corpus
from tallyhouse.llm.pivot_search import ExactIndex
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.texts import ID_BYTES, get_tokenizer_path
from tallyhouse.llm.web_archive import WebArchive


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    model = sentence_pieces.SentencePieceModel(get_tokenizer_path(corpus.PIECE_MODEL))
    documents_df = Corpus(spark, data_dir).table("documents")
    return sentence_pieces.encode(documents_df, model, with_decoded=True).selectExpr(
        "doc_id",
        f"length(ids) div {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    dataset = Corpus(spark, data_dir)
    predictions_df = dataset.table("documents").select(
        "doc_id",
        corpus.LANGUAGE_HOLD_OUT.covers_row().alias("held_out"),
        dataset.language_model().predict("text").alias("nearest"),
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "nearest.lang AS lang_pred", "nearest.score"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its list of PII replacements."""
    result = pseudonymize("text", corpus.get_pseudonym_secret(spark)).alias("result")
    pseudonymized_df = (
        Corpus(spark, data_dir).table("documents").select("doc_id", result)
    )
    replacement_count = size("result.replacements").alias("n_replacements")
    return pseudonymized_df.select(
        "doc_id", "result.text", replacement_count, "result.replacements"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return corpus.build_packed_pieces(
        Corpus(spark, data_dir).table("documents"), with_ids=False
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 approximate nearest neighbours of each id divisible by 20."""
    embeddings_df = Corpus(spark, data_dir).table("embeddings")
    index = ApproximateIndex.build(embeddings_df, k=20)
    return index.search(embeddings_df.where(col("vec_id") % 20 == 0), k=20)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive, then look up each URL and summarize its record."""
    pages_df = Corpus(spark, data_dir).table("pages")
    location = new_scratch_location(spark, "archive")
    archive = WebArchive.write(pages_df, location, datetime.now(timezone.utc))
    return archive.fetch(pages_df).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    dataset = Corpus(spark, data_dir)
    return _predict_labels(
        dataset, dataset.toxicity_model().score("text"), corpus.TOXIC_FROM
    )


EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by integer inner product for each vector id divisible by 50."""
    embeddings_df = Corpus(spark, data_dir).table("embeddings")
    index = ExactIndex.build(embeddings_df, scale=256)
    return index.search(embeddings_df.where(col("vec_id") % 50 == 0), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether its label was held out."""
    dataset = Corpus(spark, data_dir)
    return _predict_labels(
        dataset, dataset.quality_model().score("text"), corpus.GOOD_FROM
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(Corpus(spark, data_dir).table("documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _predict_labels(dataset: Corpus, score: Column, threshold: float) -> DataFrame:
    held_out = corpus.LABEL_HOLD_OUT.covers_row().alias("held_out")
    scored_df = dataset.table("documents").select(
        "doc_id", held_out, score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))

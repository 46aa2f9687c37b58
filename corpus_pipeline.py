"""Pipeline that turns raw documents into token ids packed into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes every row of ``docs``; models
are trained on the corpus in ``sf_dir``. All stages but the last preserve the columns of ``docs``,
regardless of their names, and every stage returns an empty result for empty input.

Stages that run Python set a small Arrow batch size, unless the session already configures one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, struct, zeroifnull

from tallyhouse.cluster import materialize
from tallyhouse.llm.corpus import (
    TOXIC_FROM,
    Corpus,
    build_packed_pieces,
    get_pseudonym_secret,
)
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.row_streams import limit_arrow_batch_size
from tallyhouse.llm.simhash import drop_near_duplicates

# A text matches a language if its cosine similarity is this many standard deviations above chance.
MIN_LANGUAGE_EVIDENCE = 6
# Executors retain the memory of their largest batch, so a stage's batch size affects later stages.
BATCH_BYTES = 3 * 2**20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including null text and text with no letters.

    If the corpus has no language labels, nothing can match and every document is dropped.
    """
    limit_arrow_batch_size(spark, BATCH_BYTES)
    model = Corpus(spark, sf_dir).language_model()
    return docs.where(
        model.predict("text")["score"] >= MIN_LANGUAGE_EVIDENCE * model.chance_score
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents. Null text is scored as empty; without labels, all are kept."""
    limit_arrow_batch_size(spark, BATCH_BYTES)
    return docs.where(Corpus(spark, sf_dir).toxicity_model().score("text") < TOXIC_FROM)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Null and empty texts form one group. Rows with a null id are dropped.
    """
    limit_arrow_batch_size(spark, BATCH_BYTES)
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with pseudonyms, preserving all rows and nulls.

    ``n_chars`` is adjusted to the new text length, which changes only when a date is rewritten.
    """
    new_text = pseudonymize("text", get_pseudonym_secret(spark))["text"].alias(
        "new_text"
    )
    nested_df = docs.select(struct("*").alias("row"), new_text)
    updated_row = col("row").withField("text", col("new_text"))
    if "n_chars" in docs.columns:
        length_delta = zeroifnull(octet_length("new_text") - octet_length("row.text"))
        updated_row = updated_row.withField(
            "n_chars", col("row.n_chars") + length_delta
        )
    return nested_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. Null counts as empty."""
    limit_arrow_batch_size(spark, BATCH_BYTES)
    return build_packed_pieces(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

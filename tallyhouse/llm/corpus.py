"""A corpus stored as a directory of Parquet tables, with production settings for its operators."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm import packing
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.texts import get_tokenizer_path
from tallyhouse.llm.toxicity import ToxicityModel

logger = logging.getLogger(__name__)

SECRET_SETTING = "spark.tallyhouse.pseudonymSecret"
DEFAULT_PUBLIC_SECRET = "public secret for trial runs"

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 2048, 1
TOXIC_FROM, GOOD_FROM = 0.7, 0.5


class HoldOut(NamedTuple):
    """A hash-based holdout split: documents excluded from training and used for evaluation."""

    modulus: int
    remainder: int

    def covers_row(self) -> Column:
        """Return whether the CRC32 of ``doc_id`` falls in the holdout; null for a null id."""
        return crc32(col("doc_id").cast("string")) % self.modulus == self.remainder


LANGUAGE_HOLD_OUT = HoldOut(5, 0)
LABEL_HOLD_OUT = HoldOut(3, 1)


@dataclass(frozen=True)
class Corpus:
    """The ``documents``, ``labels``, ``pages`` and ``embeddings`` tables stored in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def language_model(self) -> LanguageModel:
        """Fit a language classifier on the documents' ``lang`` column, excluding the holdout."""
        return LanguageModel.fit(
            self.table("documents").where(~LANGUAGE_HOLD_OUT.covers_row())
        )

    def toxicity_model(self) -> ToxicityModel:
        """Fit a toxicity model on the ``toxic`` labels, excluding the holdout."""
        return ToxicityModel.fit(self.table("documents"), self._labels("toxic"))

    def quality_model(self) -> QualityModel:
        """Fit a quality model on the ``quality`` labels, excluding the holdout."""
        return QualityModel.fit(self.table("documents"), self._labels("quality"))

    def _labels(self, label_col: str) -> DataFrame:
        train_labels = self.table("labels").where(~LABEL_HOLD_OUT.covers_row())
        return train_labels.select("doc_id", col(label_col).alias("label"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or log a warning and fall back to the public default."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or DEFAULT_PUBLIC_SECRET


def build_packed_pieces(documents: DataFrame, with_ids: bool) -> DataFrame:
    """Pack documents and return each piece's position, token checksum and, optionally, ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["ids"] if with_ids else []
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_cols, *payload_cols
    )
    packed = packing.pack(checksummed, SEQUENCE_TOKENS)
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)

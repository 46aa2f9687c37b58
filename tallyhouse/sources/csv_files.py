"""Read source CSV files as typed, validated records."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.cluster import run_concurrently, materialize
from tallyhouse.functions.fields import parse_field
from tallyhouse.sources import csv_inference
from tallyhouse.sources.csv_lines import ScannedLines

FILE_ORDER = ["file_name", "line_no"]


@dataclass(frozen=True)
class ParsedFiles:
    """The raw ``lines`` and parsed ``records`` of a set of CSV files.

    Each record has ``file_name``, ``line_no``, a ``source_row_number`` ordered by those two
    columns, and its typed fields. Malformed records list their invalid fields in ``bad_fields``
    and keep their raw text in ``line_text``; both are null for valid records.
    """

    lines: ScannedLines
    records: DataFrame

    @property
    def names(self) -> DataFrame:
        """The ``file_name`` of every file, including header-only files."""
        return self.lines.splits.where("has_header").select("file_name")

    def well_formed(self) -> DataFrame:
        """Return the records that pass validation."""
        return self.records.where(col("bad_fields").isNull()).drop(
            "bad_fields", "line_text"
        )

    def malformed(self) -> DataFrame:
        """Return the file, line number, raw text and invalid fields of each malformed record."""
        malformed_df = self.records.where(col("bad_fields").isNotNull())
        return malformed_df.select(*FILE_ORDER, "line_text", "bad_fields")

    def stored(self) -> ParsedFiles:
        """Materialize the parsed records for jobs that read them more than once."""
        return replace(self, records=materialize(self.records, "records"))


@dataclass(frozen=True)
class SourceFiles:
    """Source file locations. Each is a file, a directory or a glob.

    Set ``multiline`` if quoted fields may contain line breaks.
    """

    transactions: str
    rates: str
    multiline: bool = False

    def parse(self, spark: SparkSession) -> list[ParsedFiles]:
        """Parse and materialize the transaction files and the rate files."""

        def parse_source(location: str, schema: StructType) -> ParsedFiles:
            return read_files(spark, location, schema, self.multiline).stored()

        return run_concurrently(
            spark,
            lambda: parse_source(self.transactions, schemas.TRANSACTIONS),
            lambda: parse_source(self.rates, schemas.RATE_RECORDS),
        )

    def infer_columns(self, spark: SparkSession) -> DataFrame:
        """Return the columns and inferred types of every file in both sources."""
        transactions, rates = run_concurrently(
            spark,
            lambda: csv_inference.infer_columns(
                spark, self.transactions, self.multiline
            ),
            lambda: csv_inference.infer_columns(spark, self.rates, self.multiline),
        )
        return union_by_source(transactions, rates)


def read_files(
    spark: SparkSession, location: str, schema: StructType, multiline: bool = False
) -> ParsedFiles:
    """Read the CSV files at ``location`` with ``schema``; see ``parse_lines``."""
    return parse_lines(ScannedLines.read(spark, location), schema, multiline)


def parse_lines(
    lines: ScannedLines, schema: StructType, multiline: bool = False
) -> ParsedFiles:
    """Map each record to ``schema`` using its own file's header names, and validate it.

    Empty and missing fields become null. Numeric fields are required, dates and timestamps must
    be valid, and strings must not exceed their maximum length.
    """
    indexes = {
        f"{name}_index": (array_position(lines.column_names(), name) - 1).cast("int")
        for name in schema.names
    }
    raw_fields = {
        f"{name}_text": get("fields", f"{name}_index") for name in schema.names
    }
    raw_df = (
        lines.records(multiline, **indexes)
        .withColumn("fields", lines.fields("line_text"))
        .withColumns(
            {name: when(text != "", text) for name, text in raw_fields.items()}
        )
    )
    return ParsedFiles(lines, _validate(raw_df, schema))


def union_by_source(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Union two reports with the same schema, adding a leading ``source`` column."""
    return transactions.select(lit("transactions").alias("source"), "*").unionByName(
        rates.select(lit("currencies").alias("source"), "*")
    )


def _validate(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the fields and list the invalid ones. Only malformed records keep their raw text."""
    values = {
        field.name: parse_field(col(f"{field.name}_text"), field.dataType)
        for field in schema
    }
    errors = concat_ws(
        ",", *(when(_is_invalid_field(schema[name]), name) for name in sorted(values))
    )
    has_errors = col("faults") != ""
    record = struct(
        *FILE_ORDER,
        "source_row_number",
        *schema.names,
        when(has_errors, col("faults")).alias("bad_fields"),
        when(has_errors, col("line_text")).alias("line_text"),
    )
    # The generator blocks predicate pushdown, which would reparse the line for each filter.
    return (
        raw_df.withColumns(values)
        .withColumn("faults", errors)
        .select(inline(array(record)))
    )


def _is_invalid_field(field: StructField) -> Column:
    text = col(f"{field.name}_text")
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return length(text) > schemas.TEXT_WIDTHS[field.name]
    if isinstance(field.dataType, NumericType):
        return value.isNull()
    return text.isNotNull() & value.isNull()

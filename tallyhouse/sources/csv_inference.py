"""Infer the column types of each CSV file to detect schema drift before a load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.fields import infer_narrowest_type
from tallyhouse.sources.csv_lines import ScannedLines

COLUMN_KEY = ["file_name", "index"]


def infer_columns(
    spark: SparkSession, location: str, multiline: bool = False
) -> DataFrame:
    """Return the record count, null count and narrowest common type per file and header column."""
    field_type, count = col("kind"), col("count")
    has_value = field_type != "empty"
    distinct_types = collect_set(when(has_value, field_type))
    common_type = (
        when(size(distinct_types) == 0, "empty")
        .when(size(distinct_types) == 1, get(distinct_types, 0))
        .when(sort_array(distinct_types) == lit(["decimal", "integer"]), "decimal")
        .otherwise("text")
    )
    # Every record has a first field, so the highest per-column count equals the record count.
    record_count = F.max("fields").over(Window.partitionBy("file_name"))
    return (
        _count_fields_by_type(ScannedLines.read(spark, location), multiline)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max("column_name").alias("column_name"),
            F.sum(count).alias("fields"),
            F.sum(when(has_value, count).otherwise(0)).alias("values"),
            common_type.alias("inferred_type"),
        )
        .where(col("column_name").isNotNull())
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            "column_name",
            record_count.alias("records"),
            (record_count - col("values")).alias("null_count"),
            "inferred_type",
        )
    )


def _count_fields_by_type(lines: ScannedLines, multiline: bool) -> DataFrame:
    """Count fields by file, column index and type, and append a row naming each header column."""
    counts = (
        lines.records(multiline)
        .select(
            "file_name", posexplode(lines.fields("line_text")).alias("index", "field")
        )
        .groupBy(*COLUMN_KEY, infer_narrowest_type(col("field")).alias("kind"))
        .count()
    )
    names = posexplode(lines.column_names()).alias("index", "column_name")
    headers = lines.splits.where("has_header").select(
        "file_name", lit(0).alias("count"), names
    )
    return counts.unionByName(
        headers.fillna({"column_name": ""}), allowMissingColumns=True
    )

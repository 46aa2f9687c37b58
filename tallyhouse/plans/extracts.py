"""Diff two full source extracts by operation.

Nearly all rows are unchanged, so a first pass shuffles only ids and row hashes. The full
comparison then runs only on the operations that differ. Comparisons are null-safe, and rows
with a null id are treated as a single operation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tallyhouse.cluster import checkpoint, shuffle_tasks
from tallyhouse.functions.dates import day_of
from tallyhouse.operators.compare import row_hash
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import TRANSACTIONS

COMPARED_COLUMNS = [name for name in TRANSACTIONS.names if name != "operation_id"]


def operation_key() -> Column:
    """Build a null-safe join key from ``operation_id``."""
    return coalesce(concat(lit("="), "operation_id"), lit("null"))


def get_changed_operation_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return all rows of the operations that differ, with ``is_new`` and ``operation_key``."""
    old_df = old_df.to(TRANSACTIONS)
    new_df = new_df.to(TRANSACTIONS)
    combined = old_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )
    combined = combined.withColumn("operation_key", operation_key())
    changed_keys = (
        combined.groupBy("operation_key", row_hash(old_df))
        .agg(F.sum(when(col("is_new"), 1).otherwise(-1)).alias("balance"))
        .where("balance != 0")
        .select("operation_key")
        .distinct()
    )
    return lookup_join(
        combined, checkpoint(changed_keys), ["operation_key"], "left_semi"
    )


def describe_changes(changed_rows: DataFrame) -> DataFrame:
    """Summarize each operation's ``change`` type, row counts, changed columns and date range.

    A column has changed if one of its values for the operation appears in only one extract.
    """
    string_cols = [col(name).cast("string").alias(name) for name in COMPARED_COLUMNS]
    id_cols = ["operation_id", "is_new", "day"]
    # Unpivoting turns each row into one group per column, so a whole input split is too large for
    # one task. Include the source partition id so that identical rows are also distributed.
    repartitioned = (
        changed_rows.select(
            *TRANSACTIONS.names, "is_new", spark_partition_id().alias("_origin")
        )
        .repartition(
            shuffle_tasks(changed_rows.sparkSession), *TRANSACTIONS.names, "_origin"
        )
        .drop("_origin")
    )
    value_counts = (
        repartitioned.select(
            "operation_id",
            "is_new",
            day_of("transaction_dt").alias("day"),
            *string_cols
        )
        .unpivot(id_cols, COMPARED_COLUMNS, "column_name", "value")
        .groupBy("operation_id", "column_name", "value")
        .agg(
            count_if(~col("is_new")).alias("in_old"),
            count_if("is_new").alias("in_new"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    name = col("column_name")
    in_one_extract_only = (col("in_old") == 0) | (col("in_new") == 0)
    operations = value_counts.groupBy("operation_id").agg(
        F.sum(when(name == COMPARED_COLUMNS[0], col("in_old"))).alias("old_rows"),
        F.sum(when(name == COMPARED_COLUMNS[0], col("in_new"))).alias("new_rows"),
        sort_array(collect_set(when(in_one_extract_only, name))).alias("columns"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    change_type = (
        when(col("old_rows") == 0, "inserted")
        .when(col("new_rows") == 0, "deleted")
        .otherwise("updated")
    )
    return operations.select(
        "operation_id",
        change_type.alias("change"),
        "old_rows",
        "new_rows",
        when(change_type == "updated", array_join("columns", ",")).alias(
            "changed_columns"
        ),
        "first_day",
        "last_day",
    )

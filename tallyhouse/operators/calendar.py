"""Daily counts with missing dates filled with zeros."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tallyhouse.functions.dates import DateWindow


def count_daily_with_zero_fill(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    window: DateWindow,
    **conditions: Column
) -> DataFrame:
    """For every key in ``df`` and day of ``window``, count the rows meeting each condition.

    A key with no rows in the window gets zeros for every day. Rows are aggregated first, and
    each result is then exploded to fill the date gap after it, so a key never has more rows
    than the window has days.
    """
    in_window = window.covers(date_col)
    counts = df.groupBy(
        *keys,
        when(in_window, col(date_col)).otherwise(window.start).alias("_counted_day"),
    ).agg(
        *(
            count_if(in_window & condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    by_day = Window.partitionBy(*keys).orderBy("_counted_day")
    is_first = row_number().over(by_day) == 1
    date_ranges = counts.select(
        "*",
        when(is_first, window.start).otherwise(col("_counted_day")).alias("_from"),
        coalesce(lead("_counted_day").over(by_day) - 1, lit(window.end)).alias("_to"),
    )
    has_counts = col(date_col) == col("_counted_day")
    return date_ranges.withColumn(date_col, explode(sequence("_from", "_to"))).select(
        *keys,
        date_col,
        *(when(has_counts, col(name)).otherwise(0).alias(name) for name in conditions),
    )

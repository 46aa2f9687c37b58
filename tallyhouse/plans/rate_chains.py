"""USD cross rates for currencies that are quoted only against other currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.cluster import checkpoint
from tallyhouse.plans.rates import filter_valid_rates
from tallyhouse.schemas import USD

NODE_KEY = ["date_update", "currency_code"]


def find_shortest_paths_to_usd(rates: DataFrame) -> DataFrame:
    """Find each currency's shortest conversion path to USD using each day's current quotes.

    Ties are broken by the lowest next currency code. ``hops``, ``next_currency`` and
    ``usd_rate`` are null where USD is unreachable.

    Runs a breadth-first search from USD for all days at once, one hop per iteration, until no
    new currency is reached. Paths may have any length, and cycles are handled safely.
    """
    base = col("currency_code")
    quote = col("currency_code_with")
    edges = checkpoint(
        filter_valid_rates(rates)
        .where((base != quote) & (base != USD))
        .select(
            *NODE_KEY,
            quote.alias("next_currency"),
            col("currency_with_div").cast("double").alias("rate"),
        )
    )
    direct_paths = edges.where(col("next_currency") == USD).select(
        *NODE_KEY, lit(1).alias("hops"), "next_currency", col("rate").alias("usd_rate")
    )
    paths, hops = direct_paths, 1
    while True:
        paths = checkpoint(
            _select_shortest_paths(direct_paths.union(_extend_paths(paths, edges)))
        )
        hops = hops + 1
        if paths.where(col("hops") == hops).isEmpty():
            return edges.select(*NODE_KEY).distinct().join(paths, NODE_KEY, "left")


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend paths by one hop, joining each edge to the known path from its quote currency."""
    next_paths = paths.select(
        "date_update", col("currency_code").alias("next_currency"), "hops", "usd_rate"
    )
    return edges.join(next_paths, ["date_update", "next_currency"]).select(
        *NODE_KEY, col("hops") + 1, "next_currency", col("rate") * col("usd_rate")
    )


def _select_shortest_paths(candidates: DataFrame) -> DataFrame:
    shortest_path = F.min(struct("hops", "next_currency", "usd_rate"))
    return (
        candidates.groupBy(*NODE_KEY)
        .agg(shortest_path.alias("best"))
        .select(*NODE_KEY, "best.*")
    )

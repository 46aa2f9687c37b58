"""A Spark session configured for the warehouse jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # A total that overflows its type must fail the job instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, a long-running stream keeps every batch's checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, ``spark-submit`` chooses the cluster."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()

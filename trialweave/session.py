"""SparkSession setup for running the jobs standalone. They produce the same results in any other session."""

from pyspark.sql import SparkSession

TUNING_SETTINGS = {
    # Let AQE detect skewed keys even in shuffles with thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when the build side's measured partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # No job adds classes to its session, and isolation triggers a network lookup for every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # The longer jobs have more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from ``spark-submit`` or the Spark defaults."""
    builder = SparkSession.builder.appName("trialweave").config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

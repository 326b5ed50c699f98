"""SparkSession helpers with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# JSON allows duplicate object keys, but Spark's parser rejects them unless this is enabled.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
SETTINGS = {
    **JSON_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default codegen cache holds (100), and loops reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("filingmill")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Apply ``JSON_SETTINGS`` to an existing session. Jobs that read JSON call this at startup."""
    for key, value in JSON_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession for tests and development."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": "8",
            # Listing a few hundred local date partitions on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )

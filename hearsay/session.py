"""SparkSession setup and default configuration for these jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stream reuses a few hundred generated classes in every micro-batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hearsay", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these defaults, so any other session works too."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    for key, value in filter_unset_settings(spark, local_defaults(spark)).items():
        spark.conf.set(key, value)
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, so a stream does not keep 200 state stores."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def filter_unset_settings(
    spark: SparkSession, settings: dict[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` that is not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the context and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Plan tuning helpers that control where and how often Spark evaluates expensive expressions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

# Repartitioning by key sends all rows of a hot key to one task. This cap keeps that task near the size of a split.
_SMALL_SCAN_SPLITS = 4


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter or lambda that references it, so a single
    ``where("score > 0")`` would tokenize each text dozens of times. It never inlines the output of a
    generator, hence the explode of a single-element array.
    """
    return rows.withColumn(name, expr).withColumn(name, explode(array(name)))


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few splits that would leave cores idle. Larger inputs are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if rows.rdd.getNumPartitions() <= min(cores // 2, _SMALL_SCAN_SPLITS)
        else rows
    )


def coalesce_single_split(rows: DataFrame) -> DataFrame:
    """Mark a single-split input as a single partition, so that Spark can group it without a shuffle."""
    return rows.coalesce(1) if rows.rdd.getNumPartitions() == 1 else rows


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so that joins and unions with it are optimized away."""
    return spark.read.schema(schema).parquet().limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Cached blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Concurrently run independent steps, each too small to saturate the cluster, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

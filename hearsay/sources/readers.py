"""Batch and streaming file readers with explicit schemas."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearsay.plans.shaping import repartition_small_scan
from hearsay.sources import schemas
from hearsay.sources.feed import first_lines, ingested_posts_table
from hearsay.sources.files import Folder
from hearsay.sources.table import Table, get_published_columns


def read_table(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory. Schema columns missing from the files are null."""
    return spark.read.schema(schema).format(file_format).load(path)


def read_any_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet or a ``Table`` committed by a job. A ``Table`` is read with its superseded rows."""
    if get_published_columns(spark, path):
        return Table(spark, path, schema).read_unmerged()
    return read_table(spark, path, schema)


def read_posts(spark: SparkSession, path: str, where: Column) -> DataFrame:
    """Read archived posts matching ``where`` from plain Parquet, which may lack IDs, or an ingested posts table."""
    if get_published_columns(spark, path):
        lines = repartition_small_scan(
            ingested_posts_table(spark, path).read_unmerged(), "post_id"
        )
        return first_lines(lines).drop("line_id", "id_range").filter(where)
    return repartition_small_scan(
        fill_missing_ids(read_table(spark, path, schemas.POSTS).filter(where), path),
        "post_id",
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file, or a directory that keeps receiving files, as a stream."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, name = posixpath.split(path)
    if name and Folder(spark, parent or ".").is_file(name):
        # Spark streams only from directories and glob patterns, so express a single file as a glob.
        path = posixpath.join(parent, "{" + name + "}")
    return reader.load(path)


def with_missing_post_columns(df: DataFrame) -> DataFrame:
    """Add any missing columns of the post schema as typed nulls."""
    missing_fields = [
        field
        for field in StructType.fromDDL(schemas.POSTS)
        if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def fill_missing_timestamps(posts: DataFrame) -> DataFrame:
    """Fill a null ``ts`` or ``arrived_at`` from the other column, falling back to the current time.

    Also add ``replay_ts``, which is stable across duplicates even with that fallback, and null for posts without an ID.
    """
    now = current_timestamp()
    source_ts = coalesce("ts", "arrived_at")
    return posts.withColumns(
        {
            "ts": coalesce(source_ts, now),
            "arrived_at": coalesce("arrived_at", "ts", now),
            "replay_ts": when(
                col("post_id").isNotNull(),
                coalesce(source_ts, timestamp_seconds(lit(0))),
            ),
        }
    )


def fill_missing_ids(posts: DataFrame, source: object) -> DataFrame:
    """Fill each null ``post_id`` with a negative surrogate key hashed from ``source`` and the row's position in it.

    This keeps posts with identical text distinct. Two rows collide with probability 1 in 2^63, and a collision
    matters only within the same campaign and day.
    """
    surrogate_id = xxhash64(lit(str(source)), monotonically_increasing_id()).bitwiseOR(
        lit(-(2**63))
    )
    return posts.withColumn("post_id", coalesce("post_id", surrogate_id))

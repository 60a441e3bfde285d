"""Helpers for building small test inputs."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearsay.sources import schemas
from hearsay.sources.readers import read_stream

START = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds)


def post(post_id: int, text: str | None, seconds: float = 0, **overrides) -> dict:
    """Build an English post whose arrival time equals its event time, then apply ``overrides``."""
    return {
        "post_id": post_id,
        "text": text,
        "lang": "en",
        "ts": at(seconds),
        "arrived_at": at(seconds),
    } | overrides


def write(write_id: int, row_key: str, **cells) -> dict:
    """Build a keyed store write record with valid defaults, overridden by ``cells``."""
    defaults = {
        "date_stamp": "2024-01-01-00-00",
        "score": "0.0",
        **dict.fromkeys(schemas.WORD_COLUMNS, ""),
    }
    return {"write_id": write_id, "row_key": row_key} | defaults | cells


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a flat Spark DDL schema and tuple or dict rows. Dicts may omit columns."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` via ``arrow_table``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def create_posts_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the posts schema."""
    return create_df(spark, schemas.POSTS, posts)


class FileStreamSource:
    """A streaming source backed by a directory that tests add input files to."""

    def __init__(self, spark, folder: Path, schema: str = schemas.POSTS):
        self.folder = folder / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), schema)

    def add(self, rows: list):
        pq.write_table(arrow_table(self.schema, rows), self.folder / "_incoming")
        (self.folder / "_incoming").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream

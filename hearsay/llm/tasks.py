"""Helpers for running vectorized functions on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hearsay.llm.arrays import lengths_to_offsets
from hearsay.plans.shipping import ship_library
from hearsay.session import temporary_settings, filter_unset_settings

MEGABYTE = 1024 * 1024

# Fixed per-row overhead added to string and list sizes, so that batches of empty strings are also bounded.
_ROW_BYTES = 32

# Sending a batch to Python holds several off-heap copies of it, so lower the 64 MB default limit.
_TASK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Columns = dict[str, np.ndarray | pa.Array | list]


def map_runs(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to record batches of approximately ``batch_bytes``."""
    configure_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, batch_bytes):
            yield pa.record_batch(func(batch), output_schema)

    return df.mapInArrow(apply, schema)


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    batch_bytes: int = MEGABYTE,
) -> Column:
    """Compute one small value per text by applying ``func`` to batches of approximately ``batch_bytes``."""
    configure_session(SparkSession.active())

    @arrow_udf(data_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in runs([pa.record_batch({"text": texts})], batch_bytes)
            ]
        )

    return apply(text)


def runs(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by size, ending each batch with the row that brings it to at least ``batch_bytes``."""
    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            sum(map(_value_bytes, batch.columns), np.full(batch.num_rows, _ROW_BYTES))
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch[start:end])
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], batch_bytes
    if pending:
        yield pa.concat_batches(pending)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which a query's shuffle files are deleted as soon as its result is written."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and apply its default configs without overriding existing settings."""
    ship_library(spark)
    for key, value in filter_unset_settings(spark, _TASK_DEFAULTS).items():
        spark.conf.set(key, value)


def _value_bytes(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy() * np.int64(
            column.type.value_type.byte_width
        )
    return (
        0
        if pa.types.is_primitive(column.type)
        else pc.binary_length(column).fill_null(0).to_numpy()
    )

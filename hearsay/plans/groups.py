"""Skew-safe aggregation and ranking that never shuffles an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from hearsay.plans.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in a new ``place`` column.

    Spark also applies the group limit before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups do not cause skew.
    """
    if limit < 1:
        raise ValueError(f"the number of rows to keep must be at least 1, not {limit}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Tied rows must be duplicates."""
    latest_values = [
        max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def digest(df: DataFrame) -> str:
    """Return a short, order-independent hash of a DataFrame's distinct rows."""
    hashes_df = df.select(xxhash64(to_json(struct("*"))).alias("hash")).distinct()
    return hashes_df.agg(
        format_string("%016x", coalesce(bit_xor("hash"), lit(0)))
    ).first()[0]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column for each of ``values`` with its running total within the group, including the current row.

    ``order_by`` must be unique within a group, and keys must not be null. Rows are range-partitioned evenly;
    each partition is summed independently and offset by the group's total from the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumn(
            "_carried",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in values)
            ),
        )
        .withColumn("_earlier", count("*").over(preceding_window))
        .filter(col("_earlier") > 0)
        .select(*keys, "_slice", "_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: coalesce(col("_carried")[name], lit(0))
        + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    return (
        partitioned_df.join(broadcast(offsets_df), [*keys, "_slice"], "left")
        .withColumns(totals)
        .drop("_slice", "_carried")
    )

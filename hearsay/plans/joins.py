"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from hearsay.plans.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from hearsay.plans.shaping import cached

FIELD_BYTES = 8

# Maximum number of hot keys to salt. Any other key accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1_000

# Salts are hash-partitioned. With only one salt per task, some tasks would get several and others none.
_SALTS_PER_TASK = 4

# Sizes are estimated per log-scale frequency bucket, which gives a few hundred buckets at most.
_RANKS_PER_DOUBLING = 4


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame in bytes with a single scan."""
    return df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0


class LookupJoin:
    """The left ("many") side of a many-to-one join, prepared for lookup tables of up to ``lookup_bytes``.

    Lookup tables within the broadcast limit are broadcast. For larger ones, the hot keys of ``left_df`` are
    detected once and salted across all tasks, and the matching lookup rows are replicated for each salt.
    """

    def __init__(self, left_df: DataFrame, join_keys: Sequence[str], lookup_bytes: int):
        self._many = left_df
        self._keys = list(join_keys)
        self._broadcast = lookup_bytes <= BROADCAST_BYTES.of(left_df.sparkSession)
        self._salts = None if self._broadcast else _salts_per_key(left_df, join_keys)
        if self._salts is not None:
            # Salting by input partition also separates identical rows, and is deterministic across task retries.
            self._many = left_df.withColumn("_salt", spark_partition_id() % self._salts)
            self._keys.append("_salt")

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with few rows per key. ``how`` must be 'inner' or one of the left joins."""
        if self._broadcast:
            lookup_df = broadcast(lookup_df)
        elif self._salts is not None:
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), self._salts - 1))
            )
        return self._many.join(lookup_df, self._keys, how).drop("_salt")

    @contextmanager
    def repeatedly(self, *downstream_keys: str) -> Iterator["LookupJoin"]:
        """Cache the left side for repeated joins, pre-partitioned so that none of them shuffles it.

        A broadcast join needs no partitioning, so in that case partition by ``downstream_keys`` for the next step.
        """
        original_df = self._many
        partition_keys = downstream_keys if self._broadcast else self._keys
        partitioned_df = (
            original_df.repartition(*partition_keys).sortWithinPartitions(
                *partition_keys
            )
            if partition_keys
            else original_df
        )
        self._many = partitioned_df
        with cached(partitioned_df):
            yield self
        self._many = original_df


def lookup_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Size ``lookup_df`` and join it to ``left_df``. Either may be scanned twice, so both should be cheap to read."""
    return LookupJoin(left_df, join_keys, size_in_bytes(lookup_df)).join(lookup_df, how)


def long_tail_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    frequency_col: str,
) -> DataFrame:
    """Perform an inner ``lookup_join`` on long-tailed keys such as words, where a few keys cover most rows.

    ``lookup_df`` has one row per key, with a positive ``frequency_col`` indicating how common it is in ``left_df``.
    The most frequent keys are broadcast, up to the broadcast limit, and only rows with other keys are shuffled.
    """
    bucket = floor(log2(frequency_col) * _RANKS_PER_DOUBLING)
    bucket_bytes = dict(
        lookup_df.groupBy(bucket).agg(F.sum(_estimate_row_bytes(lookup_df))).collect()
    )
    remaining_bytes = BROADCAST_BYTES.of(left_df.sparkSession)
    while bucket_bytes and bucket_bytes[max(bucket_bytes)] <= remaining_bytes:
        remaining_bytes -= bucket_bytes.pop(max(bucket_bytes))
    if not bucket_bytes:
        return left_df.join(broadcast(lookup_df), list(join_keys))
    common_df = broadcast(lookup_df.filter(bucket > max(bucket_bytes)))
    rare_df = lookup_df.filter(bucket <= max(bucket_bytes))
    tail_join = LookupJoin(
        left_df.join(common_df, list(join_keys), "left_anti"),
        join_keys,
        sum(bucket_bytes.values()),
    )
    return left_df.join(common_df, list(join_keys)).unionByName(tail_join.join(rare_df))


def _estimate_row_bytes(df: DataFrame) -> Column:
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    return sum(lengths, lit(FIELD_BYTES * len(df.columns)))


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's number of salts, or None if there are no hot keys."""
    spark = df.sparkSession
    key_hash = xxhash64(*join_keys)
    counts_df = df.groupBy(key_hash.alias("hash")).count()
    hot_keys = (
        counts_df.filter(col("count") > HOT_KEY_ROWS.of(spark))
        .orderBy(desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return None
    salt_count = int(spark.conf.get("spark.sql.shuffle.partitions")) * _SALTS_PER_TASK
    return when(key_hash.isin([row.hash for row in hot_keys]), salt_count).otherwise(1)

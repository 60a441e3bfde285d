"""Shuffle large numbers of small records in compressed batches.

Spark's per-row overhead exceeds the few integers stored for each word of a corpus. Each task therefore packs all its
records for a shard into one compressed row, called a parcel, and Spark shuffles the parcels instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from hearsay.llm.arrays import (
    group_starts,
    downcast_integers,
    lengths_to_offsets,
    stable_argsort,
)
from hearsay.llm.tasks import Columns, arrow_schema, configure_session
from hearsay.plans.limits import Limit

PARCEL_SCHEMA = "shard int, parcel binary"

# Maximum number of parcels that one batch of records is split into.
PARCELS_PER_RUN = Limit("spark.hearsay.parcelsPerRun", 512)

# Smaller parcels are compressed in one block, since an entropy table per byte plane would cost more than it saves.
_MIN_RECORDS_FOR_SEPARATE_BLOCKS = 64

# Above this many shards, each task processes several shards sequentially.
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Route:
    """A shuffle plan that routes each record to one of ``shards`` shards.

    With very many shards, a batch would have only a record or two per shard. Parcels are then shuffled to shard ranges
    first, where they are merged and repacked, so that parcel size does not shrink as the corpus grows. ``spans``
    holds the number of shards per range at each shuffle stage, ending with 1.
    """

    shards: int
    spans: tuple[int, ...]

    @classmethod
    def to(cls, spark: SparkSession, num_shards: int) -> "Route":
        """Build the route with the fewest shuffle stages."""
        bits_per_stage = max(PARCELS_PER_RUN.of(spark).bit_length() - 1, 1)
        return cls(
            num_shards,
            (
                *(
                    1 << bits
                    for bits in range(
                        (num_shards - 1).bit_length() - bits_per_stage,
                        0,
                        -bits_per_stage,
                    )
                ),
                1,
            ),
        )

    def send(self, columns: Sequence[np.ndarray], shard_ids: np.ndarray) -> Columns:
        """Pack records into parcels for the first shuffle stage."""
        return _pack_by_shard_range(columns, shard_ids, self.spans[0])

    def receive(
        self, parcels: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Shuffle records to their destination shards and apply ``func`` to each shard's parcels."""
        for span, next_span in pairwise(self.spans):
            salted = parcels.withColumn(
                "shard", col("shard") + spark_partition_id() % span
            )
            parcels = map_shards(
                salted,
                self.shards,
                partial(_repack_to_subranges, span, next_span),
                PARCEL_SCHEMA,
            )
        return map_shards(parcels, self.shards, func, schema)


def pack(columns: Sequence[np.ndarray], shard_ids: np.ndarray) -> Columns:
    """Pack records, given as integer columns, into one parcel per non-empty destination shard.

    Records are sorted by their first column, which is delta-encoded and compresses to almost nothing.
    """
    sort_indices = stable_argsort(
        shard_ids.astype(np.uint64) << 32 | columns[0].astype(np.uint32)
    )
    columns, shard_ids = [
        downcast_integers(column).take(sort_indices) for column in columns
    ], downcast_integers(shard_ids).take(sort_indices)
    starts = group_starts(shard_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    previous = np.roll(columns[0], 1)
    previous[starts] = 0
    columns[0] -= previous
    type_codes = "".join(column.dtype.char for column in columns).encode()
    # Split each column into byte planes: the first byte of every value, then the second byte, and so on.
    planes = np.array(
        [
            plane
            for column in columns
            for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
        ]
    )
    parcels = [
        type_codes
        + b" "
        + _compress_planes(np.ascontiguousarray(planes[:, start:end]), compressor)
        for start, end in pairwise([*starts, len(shard_ids)])
    ]
    return {"shard": shard_ids[starts].tolist(), "parcel": parcels}


def unpack(parcels: pa.ChunkedArray) -> list[np.ndarray]:
    """Decode parcels and concatenate their records into one array per column."""
    return [
        np.concatenate(parts)
        for parts in zip(*(_decode_columns(parcel.as_py()) for parcel in parcels))
    ]


def map_shards(
    df: DataFrame, num_shards: int, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``shard`` and apply ``func`` to each group. Callers must use enough shards for each to fit in memory."""
    configure_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.table(func(shard), output_schema)

    return (
        df.repartitionById(min(num_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _pack_by_shard_range(
    columns: Sequence[np.ndarray], shard_ids: np.ndarray, span: int
) -> Columns:
    """Pack one parcel per range, keyed by its first shard. If ``span > 1``, append each record's shard offset."""
    return (
        pack([*columns, shard_ids % span], shard_ids // span * span)
        if span > 1
        else pack(columns, shard_ids)
    )


def _repack_to_subranges(span: int, next_span: int, pool: pa.Table) -> Columns:
    *columns, shard_offsets = unpack(pool["parcel"])
    return _pack_by_shard_range(
        columns,
        pool["shard"][0].as_py() // span * span + shard_offsets.astype(np.int64),
        next_span,
    )


def _compress_planes(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    if planes.shape[1] < _MIN_RECORDS_FOR_SEPARATE_BLOCKS:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _decode_columns(parcel: bytes) -> list[np.ndarray]:
    type_codes, _, payload = parcel.partition(b" ")
    dtypes = [np.dtype(type_code) for type_code in type_codes.decode()]
    plane_offsets = lengths_to_offsets([dtype.itemsize for dtype in dtypes])
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        plane_offsets[-1], -1
    )
    deltas, *other_columns = (
        np.stack(planes[start:end], axis=1).view(dtype).ravel()
        for dtype, (start, end) in zip(dtypes, pairwise(plane_offsets))
    )
    return [np.cumsum(deltas, dtype=deltas.dtype), *other_columns]

"""Read-only hash tables mapping 64-bit hashes to counts, stored as sorted arrays in shared, memory-mapped files.

The leading bits of a hash select a shard (one file), and the next bits select a bucket of about sixteen entries. Only
the following 32 bits are stored, which gives a false positive rate below 1 in 10^8 lookups. Rows of counts often
repeat, so they are dictionary-encoded. Each entry takes about six bytes in total.
"""

import os
import uuid
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from hearsay.llm.arrays import group_starts, lengths_to_offsets, row_hashes

_BUCKET_ENTRIES = 16
_ALIGNMENT = 64

# Per-table limit that keeps a model's tables below the Linux limit on memory mappings per process.
_MAX_MAPPED_SHARDS = 4_096


@dataclass(frozen=True)
class HashTable:
    """A hash table with ``2 ** shard_bits`` shards, ``width`` counts per entry, and one file per non-empty shard."""

    shard_bits: int
    width: int
    files: dict[int, str]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each hash, or zeros if it is missing. ``hashes`` must be sorted in ascending order."""
        counts = np.zeros((len(hashes), self.width), np.int64)
        shard_ids = shard_of(hashes, self.shard_bits)
        for start, end in pairwise([*group_starts(shard_ids), len(hashes)]):
            if shard_uri := self.files.get(shard_ids[start]):
                counts[start:end] = _search_buckets(
                    *self._mapped(shard_uri), hashes[start:end] << self.shard_bits
                )
        return counts

    @cached_property
    def _mapped(self):
        return lru_cache(_MAX_MAPPED_SHARDS)(_mmap_shard)


def shard_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the shard ID of each hash, taken from its leading bits."""
    return (hashes >> 64 - bits).view(np.int64)


def write_shard(
    folder: str, shard_bits: int, hashes: np.ndarray, counts: list[np.ndarray]
) -> str:
    """Write one shard's sorted, distinct hashes and their count columns to a file, and return its URI.

    Each attempt uses a unique file name, so a failed or duplicate task leaves at most an orphaned file.
    """
    bucket_bits = (len(hashes) // _BUCKET_ENTRIES).bit_length()
    buckets, keys = _split_hashes(hashes << shard_bits, bucket_bits)
    bucket_offsets = lengths_to_offsets(
        np.bincount(buckets, minlength=1 << bucket_bits)
    ).astype(np.uint32)
    codes = pa.array(row_hashes(counts)).dictionary_encode().indices.to_numpy()
    unique_indices = np.zeros(codes.max() + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    unique_rows = np.column_stack([column[unique_indices] for column in counts]).astype(
        np.int64
    )

    shard_uri = f"{folder}/{uuid.uuid4()}.tensors"
    file_system, path = fs.FileSystem.from_uri(shard_uri)
    with file_system.open_output_stream(path) as file:
        for values in (
            bucket_offsets,
            keys,
            codes.astype(np.min_scalar_type(codes.max())),
            unique_rows,
        ):
            pa.ipc.write_tensor(pa.Tensor.from_numpy(values), file)
            file.write(bytes(-file.tell() % _ALIGNMENT))
    return shard_uri


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return shard_of(hashes, bucket_bits), (hashes << bucket_bits >> 32).astype(
        np.uint32
    )


def _search_buckets(
    bucket_offsets: np.ndarray,
    keys: np.ndarray,
    codes: np.ndarray,
    unique_rows: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Look up counts with a vectorized binary search for the last key <= the query key in each hash's bucket."""
    buckets, query_keys = _split_hashes(hashes, (len(bucket_offsets) - 2).bit_length())
    low = bucket_offsets.take(buckets).astype(np.int64)
    high = bucket_offsets.take(buckets + 1).astype(np.int64) - 1
    has_entries = low <= high
    for level in reversed(range(int((high - low).max()).bit_length())):
        probe = np.minimum(low + (1 << level), high)
        low += (probe - low) * (keys.take(probe) <= query_keys)
    counts = unique_rows.take(codes.take(low, mode="clip"), axis=0)
    counts[~has_entries | (keys.take(low, mode="clip") != query_keys)] = 0
    return counts


def _mmap_shard(address: str) -> list[np.ndarray]:
    """Memory-map a shard's four arrays. Pages are loaded on demand and shared by all workers on a machine."""
    arrays = []
    with pa.memory_map(mappable_path(*fs.FileSystem.from_uri(address))) as file:
        while file.tell() < file.size():
            arrays.append(pa.ipc.read_tensor(file).to_numpy())
            file.seek(-file.tell() % _ALIGNMENT, os.SEEK_CUR)
    return arrays


def mappable_path(file_system: fs.FileSystem, path: str) -> str:
    """Return a local path to a file. Remote files are downloaded to the executor's file directory on first use."""
    if isinstance(file_system, fs.LocalFileSystem):
        return path
    local_path = os.path.join(SparkFiles.getRootDirectory(), os.path.basename(path))
    if not os.path.exists(local_path):
        temp_path = os.path.abspath(f"{local_path}.{uuid.uuid4()}")
        fs.copy_files(path, temp_path, source_filesystem=file_system)
        os.replace(temp_path, local_path)
    return local_path

"""NumPy and Arrow helpers shared by the tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Number of values per block, small enough to stay in the CPU cache between operations.
_CACHED_VALUES = 16_384


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, order="C")
    for start in range(0, mixed.size, _CACHED_VALUES):
        block = mixed.reshape(-1)[start : start + _CACHED_VALUES]
        block += GOLDEN_RATIO_64
        block ^= block >> 30
        block *= _FIRST_MULTIPLIER
        block ^= block >> 27
        block *= _SECOND_MULTIPLIER
        block ^= block >> 31
    return mixed


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast int64 or narrower values to the smallest unsigned dtype if they fit in uint32, else use int64."""
    min_value = int(values.min(initial=0))
    max_value = int(values.max(initial=0))
    return values.astype(
        (
            np.min_scalar_type(max_value)
            if min_value == 0 and max_value < 1 << 32
            else np.int64
        ),
        copy=False,
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of uint64 keys. For speed, sorts keys with their index packed into the low bits."""
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> truncated_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    if (
        truncated_bits
        and ((nearly_sorted := keys.take(order))[1:] < nearly_sorted[:-1]).any()
    ):
        return order.take(np.argsort(nearly_sorted, kind="stable"))
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 keys and the inverse indices that map each input key to them."""
    order = stable_argsort(keys)
    sorted_keys = keys.take(order)
    starts = group_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
    )
    return sorted_keys.take(starts), inverse


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal rows."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_group_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap array segments as a zero-copy Arrow binary array. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

"""Vectorized tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
    mix64,
)

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


class Words:
    """Tokenized texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``.

    Text ``t`` occupies ``data[text_starts[t]:text_ends[t]]`` and is right-padded with spaces.
    """

    def __init__(self, texts: pa.Array):
        # The padding terminates each text's last word and keeps full-chunk reads from any word in bounds.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b" " * _CHUNK_BYTES, b""
        )
        self.data, byte_offsets = flatten_strings(padded)
        self.text_starts = byte_offsets[:-1]
        self.text_ends = byte_offsets[1:] - _CHUNK_BYTES
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self._chunks(self.starts, lengths))
        long_word_ids = np.flatnonzero(lengths > _CHUNK_BYTES)
        extra_chunks = (lengths[long_word_ids] - 1) // _CHUNK_BYTES
        word_ids = np.repeat(long_word_ids, extra_chunks)
        offsets = _CHUNK_BYTES * concat_ranges(1, extra_chunks)
        chunk_hashes = row_hashes(
            [
                self._chunks(
                    self.starts[word_ids] + offsets, lengths[word_ids] - offsets
                ),
                offsets,
            ]
        )
        hashes[long_word_ids] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return mix64(hashes ^ lengths.view(np.uint64))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word. Only positions returned by ``windows`` are valid."""
        hashes = self.hashes.copy()
        for offset in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word sliding window within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle. A text with 1 to ``width - 1`` words yields one shingle."""
        text_ids, starts = self.windows(width)
        short_ids = np.flatnonzero((self.counts > 0) & (self.counts < width))
        counts = self.counts[short_ids]
        word_hashes = row_hashes(
            [
                self.hashes[concat_ranges(self.offsets[short_ids], counts)],
                concat_ranges(0, counts),
            ]
        )
        short_hashes = np.add.reduceat(word_hashes, lengths_to_offsets(counts)[:-1])
        return np.concatenate([text_ids, short_ids]), np.concatenate(
            [self.window_hashes(width)[starts], short_hashes]
        )

    def _chunks(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte position, masking out bytes beyond the given length."""
        uint64_view = np.ndarray(
            max(len(self.data) - _CHUNK_BYTES + 1, 0), "<u8", self.data, strides=(1,)
        )
        return uint64_view[positions] & _PREFIX_MASKS[np.minimum(lengths, _CHUNK_BYTES)]

"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

The probability that two sets have the same minimum under a random permutation equals their Jaccard similarity, and
the same holds for the maximum. Using both halves the number of permutations needed. The minimum and maximum are
distinct in any set with more than one element, so the estimate has lower variance than a MinHash of the same length.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import (
    group_starts,
    lengths_to_offsets,
    row_hashes,
    mix64,
    segment_sums,
)
from hearsay.llm.words import Words

PERMUTATIONS_PER_BAND = 3
PARITY_WORDS = 16


def bands_for(similarity: float, false_negative_rate: float) -> int:
    """Estimate the number of LSH bands needed to stay within ``false_negative_rate`` at the given similarity."""
    band_match_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )


class ShingleSets:
    """Distinct shingle hashes of ASCII-lowercased texts. Set ``t`` is ``values[offsets[t]:offsets[t + 1]]``."""

    def __init__(self, texts: pa.Array, width: int):
        text_indices, hashes = Words(pc.ascii_lower(texts)).shingles(width)
        hash_order = np.argsort(hashes)
        order = hash_order[
            np.argsort(
                text_indices[hash_order].astype(np.min_scalar_type(len(texts))),
                kind="stable",
            )
        ]
        distinct = order[group_starts(text_indices[order], hashes[order])]
        self._owners = text_indices[distinct]
        self.values = hashes[distinct]
        self.sizes = np.bincount(self._owners, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of two integers per set. Identical sets have identical fingerprints."""
        return np.array(
            [
                segment_sums(values, self.offsets)
                for values in (self.values, mix64(self.values))
            ]
        )

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return each set's min and max hash per permutation, indexed by ``[permutation, 0 (min) or 1 (max), set]``."""
        min_max = np.zeros((n_permutations, 2, len(self.sizes)), np.uint32)
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        permuted = self.values.astype(np.uint32)
        for i, multiplier in enumerate(
            mix64(np.arange(n_permutations)).astype(np.uint32) | 1
        ):
            permuted ^= permuted >> 15
            permuted *= multiplier
            min_max[i, 0, non_empty] = np.minimum.reduceat(permuted, starts)
            min_max[i, 1, non_empty] = np.maximum.reduceat(permuted, starts)
        return min_max

    def buckets(self, n_bands: int) -> np.ndarray:
        """Hash each signature band into an LSH bucket key, indexed by ``[set, band]``."""
        by_band = self.signatures(n_bands * PERMUTATIONS_PER_BAND).reshape(
            n_bands, -1, len(self.sizes)
        )
        return row_hashes([np.arange(n_bands), *by_band.transpose(1, 2, 0)])

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per set, indexed by ``[set, word]``. Each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
        (Sandes, Teodoro and Melo, 2020).
        """
        bitmaps = np.zeros(len(self.sizes) * PARITY_WORDS, np.uint64)
        word_indices = self._owners * PARITY_WORDS + (
            (self.values >> 6) % PARITY_WORDS
        ).view(np.int64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (self.values & 63))
        return bitmaps.reshape(-1, PARITY_WORDS)

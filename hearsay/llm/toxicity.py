"""Toxicity classification based on compression distance.

Each text is split into windows of a few words, and each window is compressed with two zstandard dictionaries, one
built from toxic text and one from non-toxic text. A window's gain is the number of bytes the toxic dictionary saves.
Held-out labelled texts provide a log-likelihood ratio for each gain. A text is scored by its highest-scoring
contiguous span of windows, so an insult is not diluted by a long non-toxic text around it.

Toxic and non-toxic texts share most of their vocabulary, and zstandard's built-in trainer would fill both dictionaries
with those words. Instead, the toxic dictionary holds marker words that indicate toxicity, and the non-toxic dictionary
holds the substrings that non-toxic words share with them, which cancels out gains from accidental matches.
"""

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from hearsay.llm.arrays import (
    to_binary_array,
    flatten_strings,
    group_starts,
    lengths_to_offsets,
    concat_ranges,
)
from hearsay.llm.calibration import Logistic, Sample
from hearsay.llm.documents import sanitize_utf8
from hearsay.llm.tasks import MEGABYTE, map_text, runs

THRESHOLD = 0.5

# Windows this short are stored without entropy coding, so every matched byte affects the compressed size.
_WINDOW_WORDS = 6
_MIN_MATCH_LENGTH = 5
_MAX_GAIN = 6

# zstandard stores a block uncompressed if it shrinks too little. Zero-padding each window prevents that.
_PADDING = bytes(24)

# A marker word must start with a stem significantly overrepresented in toxic text, and be overrepresented itself.
_STEM_BYTES = range(3, 13)
_STEM_RATIO = 10
_STEM_LOG_LIKELIHOOD = 6
_WORD_RATIO = 3
_MOST_MARKERS, _LONGEST_MARKER = 8_000, 40

_FOLDS = 4

# Log-likelihood ratios are summed in fixed point (thousandths of a nat), so scores do not depend on batching.
_UNITS_PER_NAT = 1_000

_SPACE = ord(" ")
_PUNCTUATION_AS_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic (``ordinary``) compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the compression gain of each window and the number of windows per text."""
        windows, counts = _split_into_windows(texts, _WINDOW_WORDS)
        padded = pc.binary_join_element_wise(b" ", windows, _PADDING, b"").to_numpy(
            zero_copy_only=False
        )
        toxic_sizes, nontoxic_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(content).compress, padded)),
                np.int64,
                len(padded),
            )
            for content in (self.toxic, self.ordinary)
        )
        return np.clip(nontoxic_sizes - toxic_sizes, 0, _MAX_GAIN), counts


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable model holding the two dictionaries, the log-likelihood ratio of each gain, and the calibration."""

    dictionaries: Dictionaries | None = None
    evidence: np.ndarray | None = None
    calibration: Logistic | None = None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 4_000,
        bytes_per_label: int = 16 * MEGABYTE,
    ) -> "ToxicityModel":
        """Train on a sample of ``(doc_id, label)`` rows (1 means toxic), capped by rows and bytes per label.

        If either label has fewer than two texts, return an untrained model that scores every text as 0.
        """
        sample = Sample.draw(docs, labels, rows_per_label, bytes_per_label)
        if not sample.has_of_each(2):
            return cls()
        vocabulary = _Vocabulary(sample)
        folds = sample.folds(_FOLDS)
        held_out_results = []
        for fold in range(_FOLDS):
            held_out = pa.record_batch({"text": sample.texts.filter(folds == fold)})
            dictionaries = vocabulary.dictionaries(folds != fold)
            held_out_results += [
                dictionaries.gains(batch["text"])
                for batch in runs([held_out], MEGABYTE)
            ]
        gains, counts = map(np.concatenate, zip(*held_out_results))
        order = np.argsort(folds, kind="stable")
        log_ratios = _log_likelihood_ratios(
            gains, np.repeat(sample.labels[order], counts)
        )
        calibration = Logistic.fit(
            _extract_features(log_ratios[gains], counts),
            sample.labels[order],
            sample.weights[order],
        )
        return cls(
            vocabulary.dictionaries(np.ones(len(folds), bool)), log_ratios, calibration
        )

    def score(self, text: Column | str) -> Column:
        """Return each text's toxicity probability, independent of other rows. Null or wordless texts score 0."""
        return (
            map_text(sanitize_utf8(text), self._chances, "double")
            if self.dictionaries
            else lit(0.0)
        )

    def _chances(self, texts: pa.Array) -> pa.Array:
        gains, counts = self.dictionaries.gains(texts)
        return pa.array(
            self.calibration.chances(_extract_features(self.evidence[gains], counts))
            * (counts > 0)
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows whose toxicity score is strictly below ``threshold``.

    Duplicate rows are kept or dropped together. Other columns pass through unchanged, regardless of their names or
    null values, and empty input produces empty output.
    """
    return docs.filter(model.score("text") < threshold)


class _Vocabulary:
    """Sparse document-term index of a sample, used to build dictionaries from any subset of its texts."""

    def __init__(self, sample: Sample):
        tokenized = [
            _split_into_windows(batch["text"], 1)
            for batch in runs([pa.record_batch({"text": sample.texts})], MEGABYTE)
        ]
        words, counts = zip(*tokenized)
        encoded = pa.concat_arrays(words).dictionary_encode()
        self._words = encoded.dictionary
        self._labels = sample.labels
        pairs = (
            np.repeat(np.arange(len(self._labels)) << 32, np.concatenate(counts))
            | encoded.indices.to_numpy()
        )
        pairs.sort()
        pairs = pairs[group_starts(pairs)]
        self._text_of_use = (pairs >> 32).astype(np.int32)
        self._word_of_use = pairs.astype(np.int32)
        self._stems = [
            pc.binary_slice(self._words, 0, n).dictionary_encode().indices.to_numpy()
            for n in _STEM_BYTES
        ]

    def dictionaries(self, text_mask: np.ndarray) -> Dictionaries:
        """Build compression dictionaries from the texts selected by ``text_mask``."""
        nontoxic, toxic = (
            self._texts_per_word(text_mask & (self._labels == label))
            for label in (0, 1)
        )
        odds = toxic.sum() / max(nontoxic.sum(), 1)
        has_toxic_stem = np.zeros(len(self._words), bool)
        for stems in self._stems:
            has_toxic_stem |= _is_overrepresented(
                np.bincount(stems, toxic), np.bincount(stems, nontoxic), odds
            )[stems]
        is_short = pc.binary_length(self._words).to_numpy() <= _LONGEST_MARKER
        marker_ids = np.flatnonzero(
            has_toxic_stem & is_short & (toxic > _WORD_RATIO * odds * nontoxic)
        )
        top_marker_ids = marker_ids[np.argsort(toxic[marker_ids], kind="stable")][
            -_MOST_MARKERS:
        ]
        markers = [b" " + word for word in self._words.take(top_marker_ids).to_pylist()]
        nontoxic[marker_ids] = 0
        shared = _shared_substrings(
            markers,
            b" " + flatten_strings(self._words.filter(nontoxic > 0))[0].tobytes(),
        )
        return Dictionaries(b"\n".join(markers + shared), b"\n".join(shared))

    def _texts_per_word(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._word_of_use[text_mask[self._text_of_use]], minlength=len(self._words)
        )


def _is_overrepresented(
    toxic: np.ndarray, nontoxic: np.ndarray, odds: float
) -> np.ndarray:
    """Flag counts overrepresented in toxic text relative to ``odds``, using a ratio and a log-likelihood test."""
    mask = toxic > _STEM_RATIO * odds * nontoxic
    toxic, nontoxic = toxic[mask], nontoxic[mask]
    expected = (toxic + nontoxic) / (1 + odds)
    log_ratios = toxic * np.log(toxic / (odds * expected)) + nontoxic * np.log(
        np.maximum(nontoxic, 1) / expected
    )
    mask[mask] = log_ratios > _STEM_LOG_LIKELIHOOD
    return mask


def _shared_substrings(markers: list[bytes], nontoxic_words: bytes) -> list[bytes]:
    """Return the maximal substrings of markers that also occur in non-toxic words."""
    automaton = ahocorasick.Automaton()
    for marker in markers:
        for start in range(len(marker)):
            for end in range(start + _MIN_MATCH_LENGTH, len(marker) + 1):
                automaton.add_word(
                    marker[start:end].decode("latin-1"), marker[start:end]
                )
    if not len(automaton):
        return []
    automaton.make_automaton()
    matches = {match for _, match in automaton.iter(nontoxic_words.decode("latin-1"))}
    return sorted(
        matches - {match[1:] for match in matches} - {match[:-1] for match in matches}
    )


def _split_into_windows(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased windows of ``width`` space-terminated words, and the number of windows per text."""
    data, byte_offsets = flatten_strings(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.binary()), b" ", b"")
    )
    data = _PUNCTUATION_AS_SPACE[data]
    in_word = data != _SPACE
    is_boundary = np.diff(in_word, prepend=False)
    starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    word_offsets = np.searchsorted(starts, byte_offsets)
    counts = -(-np.diff(word_offsets) // width)
    window_offsets = np.append(
        np.repeat(word_offsets[:-1], counts) + width * concat_ranges(0, counts),
        len(starts),
    )
    return (
        to_binary_array(
            data[in_word | is_boundary],
            lengths_to_offsets(ends - starts + 1)[window_offsets],
        ),
        counts,
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH_LENGTH,
        window_log=20,
        hash_log=17,
        search_log=6,
    )
    # zstandard does not search for matches in the first and last few bytes of a dictionary.
    padding = b"\n" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _log_likelihood_ratios(gains: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the smoothed log-likelihood ratio (toxic vs. non-toxic) of each gain value, in fixed point."""
    nontoxic, toxic = (
        np.bincount(gains[labels == label], minlength=_MAX_GAIN + 1) for label in (0, 1)
    )
    smoothing = 1 / max(len(gains), 1)
    ratios = (toxic / max(toxic.sum(), 1) + smoothing) / (
        nontoxic / max(nontoxic.sum(), 1) + smoothing
    )
    return np.rint(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _extract_features(log_ratios: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's log-scaled maximum subarray sum and window count, as longer texts score higher by chance."""
    text_ids = np.repeat(np.arange(len(counts)), counts)
    prefix_sums = np.cumsum(log_ratios)
    # Shift each text below all previous ones so that the running minimum resets at text boundaries.
    shift = text_ids * (np.abs(log_ratios).sum() + 1)
    running_min = np.minimum.accumulate(prefix_sums - log_ratios - shift) + shift
    max_span_sums = np.zeros(len(counts), np.int64)
    np.maximum.at(max_span_sums, text_ids, prefix_sums - running_min)
    return np.log1p(np.column_stack([max_span_sums / _UNITS_PER_NAT, counts]))

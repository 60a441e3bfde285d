"""Compression-based quality classifier that compares zstandard dictionaries trained on good and bad texts.

Texts are compressed in chunks so that long texts keep matching against the dictionary rather than their own content.
Two views are used: the raw text, and its character shape (only case, digits, punctuation and spacing). Each view
yields two features: the normalised difference between the two compressed sizes, and the overall compression ratio,
which detects repetition that neither dictionary has seen. A logistic model fitted on held-out labelled texts
calibrates these features into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from hearsay.llm.calibration import Logistic, Sample
from hearsay.llm.documents import WORD_PATTERN, sanitize_utf8
from hearsay.llm.tasks import MEGABYTE, map_text

_DICTIONARY_BYTES = 110 * 1024
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3

# Minimum zstd frame overhead. Added to the uncompressed size so that short texts do not appear to expand.
_FRAME_BYTES = 9

# Non-ASCII characters get the lowercase shape: the leading byte maps to "a" and continuation bytes are dropped.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHAR_SHAPES = "".join(
    (
        "a"
        if not c.isascii() or c.islower()
        else "A" if c.isupper() else "0" if c.isdigit() else c
    )
    for c in map(chr, range(256))
).encode()


@dataclass(frozen=True)
class View:
    """A text representation (raw or character shape) with compression dictionaries for bad and good texts."""

    as_shape: bool
    bad: bytes
    good: bytes

    @classmethod
    def train(cls, texts: np.ndarray, labels: np.ndarray, as_shape: bool) -> "View":
        """Train one compression dictionary per label."""
        chunks = (
            [
                chunk
                for text in texts[labels == label]
                for chunk in _chunks(text, as_shape)
            ]
            for label in (0, 1)
        )
        return cls(as_shape, *map(_train_dictionary, chunks))

    def measures(self, texts: np.ndarray) -> np.ndarray:
        """Compute two features per text: the normalised difference in compressed size and the log compression ratio."""
        codecs = [
            _build_compressor(self.bad).compress,
            _build_compressor(self.good).compress,
            bytes,
        ]
        chunked = (_chunks(text, self.as_shape) for text in texts)
        bad_size, good_size, raw_size = np.array(
            [
                [sum(map(len, map(codec, chunks))) for codec in codecs]
                for chunks in chunked
            ]
        ).T
        return np.column_stack(
            [
                (bad_size - good_size) / (bad_size + good_size),
                np.log(good_size / (raw_size + _FRAME_BYTES)),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Picklable quality classifier holding the per-view dictionaries and the calibration model."""

    views: tuple[View, ...] = ()
    calibration: Logistic | None = None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 4_000,
        bytes_per_label: int = 16 * MEGABYTE,
    ) -> "QualityModel":
        """Train on a sample of ``(doc_id, label)`` (1 = good), capped by ``rows_per_label`` and ``bytes_per_label``.

        If either label has fewer than two texts, return an untrained model that scores every text with words as 1.
        """
        sample = Sample.draw(docs, labels, rows_per_label, bytes_per_label)
        if not sample.has_of_each(2):
            return cls()
        texts = _as_bytes(sample.texts)
        held_out = sample.folds(2) == 1
        views = tuple(
            View.train(texts[~held_out], sample.labels[~held_out], as_shape)
            for as_shape in (False, True)
        )
        features = np.hstack([view.measures(texts[held_out]) for view in views])
        return cls(
            views,
            Logistic.fit(features, sample.labels[held_out], sample.weights[held_out]),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, without truncating it. Null texts and texts with no words score 0.

        The score depends only on the text, so identical texts get identical scores and empty input yields no scores.
        """
        text = sanitize_utf8(text)
        probability = (
            map_text(text, self._chances, "double") if self.views else lit(1.0)
        )
        return when(text.rlike(WORD_PATTERN), probability).otherwise(0.0)

    def _chances(self, texts: pa.Array) -> pa.Array:
        text_bytes = _as_bytes(texts)
        return pa.array(
            self.calibration.chances(
                np.hstack([view.measures(text_bytes) for view in self.views])
            )
        )


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _chunks(text: bytes, as_shape: bool) -> list[bytes]:
    data = text.translate(_CHAR_SHAPES, _UTF8_CONTINUATION_BYTES) if as_shape else text
    return [
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data) or 1, _CHUNK_BYTES)
    ]


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a zstd dictionary, or return the concatenated chunks if they fit within the dictionary size."""
    if sum(map(len, chunks)) <= _DICTIONARY_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, chunks, k=64, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    )

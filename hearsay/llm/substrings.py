"""Substring deduplication using fixed-size anchor blocks.

A word is removed if it is in a window of ``width`` words that also occurs earlier, either in a document with a smaller
id or in the same document. Texts are split into half-window blocks (anchors), so every window contains a full anchor.

1. Probe. Look up the block at every word position among the anchors. Most positions have no hit and are skipped.
2. Extend. Expand each hit in both directions to the windows that contain it, then compare the start locations of
   windows with the same 128-bit fingerprint. This avoids pairwise comparisons for anchors with thousands of hits.
3. Remove. Merge overlapping or adjacent duplicate windows into maximal spans and delete them.

In both searches, each task first resolves duplicates within its own batch and shuffles one record per key, so even a
passage that appears in a third of all documents does not cause skew.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, size

from hearsay.llm.arrays import (
    to_binary_array,
    group_starts,
    lists,
    downcast_integers,
    lengths_to_offsets,
    row_hashes,
    segment_sums,
)
from hearsay.llm.documents import KEY, DocumentKey, text_or_empty
from hearsay.llm.parcels import PARCEL_SCHEMA, Route, unpack
from hearsay.llm.tasks import MEGABYTE, Columns, eager_shuffle_cleanup, map_runs
from hearsay.llm.words import Words
from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.scratch import materialize_with_metrics

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"

_MARKS_SCHEMA = "id long, variant long, firsts array<int>, lasts array<int>"
_FIELDS_PER_TEXT = 8


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 20, run_bytes: int = 3 * MEGABYTE
) -> DataFrame:
    """Remove duplicate passages and return one ``RESULT_SCHEMA`` row per input row.

    ``spans`` lists the removed ranges as zero-based word positions, with ``end`` exclusive. Each span is removed with
    its trailing whitespace and the rest of the text is unchanged; null texts become empty strings. Words are compared
    without normalisation, and windows are matched against the original input. Duplicate rows count as one document,
    so they are not deduplicated against each other. Null ids sort last, and different texts with the same id are
    ordered by hash. Other columns are ignored, and empty input returns no rows.

    ``run_bytes`` is the target text size per batch and per shard. It bounds task memory and does not affect the result.
    Texts larger than this are not split.
    """
    if width < 1:
        raise ValueError(f"a window needs at least one word, not {width}")
    doc_key = DocumentKey(docs)
    texts = docs.select(*doc_key.columns, "doc_id", text_or_empty())
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    search = _DuplicateWindowSearch(
        width, Route.to(docs.sparkSession, text_bytes // run_bytes + 1), run_bytes
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        distinct_texts = doc_key.each_once(texts.drop("doc_id"))
        with_hits = _join_marks(distinct_texts, search.hits(distinct_texts), "inner")
        with_duplicates = _join_marks(texts, search.repeated_windows(with_hits), "left")
    return map_runs(with_duplicates.drop(*KEY), search.cut, RESULT_SCHEMA)


class _DuplicateWindowSearch:
    """Deduplication stages for a given window width.

    Each record has a location ``(id, variant, position)`` (passed as ``place``), a match flag and key columns.
    """

    def __init__(self, width: int, route: Route, run_bytes: int):
        self._width = width
        self._block = (width + 1) // 2
        self._route = route
        self._run_bytes = run_bytes

    def hits(self, texts: DataFrame) -> DataFrame:
        """Find blocks that match an anchor elsewhere, along with those anchors. False positives are harmless."""
        return self._marks(texts, self._probes, _matches_anchor, self._block)

    def repeated_windows(self, with_hits: DataFrame) -> DataFrame:
        """Find windows that duplicate an earlier window."""
        return self._marks(
            with_hits, self._windows_around_hits, _has_earlier_duplicate, self._width
        )

    def cut(self, batch: pa.RecordBatch) -> Columns:
        """Remove the duplicate windows from each text in the batch."""
        words = Words(batch["text"])
        text_indices, starts, last_starts = _marked_words(batch, words)
        ends = last_starts + self._width
        span_offsets = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
        spans = pa.record_batch(
            {
                "start": starts - words.offsets[text_indices],
                "end": ends - words.offsets[text_indices],
            }
        )

        start_bytes = words.starts[starts]
        end_bytes = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_ends[text_indices],
        )
        in_text = _coverage_mask(len(words.data), words.text_starts, words.text_ends)
        remaining_bytes = words.data[
            in_text & ~_coverage_mask(len(words.data), start_bytes, end_bytes)
        ]
        lengths = (
            words.text_ends
            - words.text_starts
            - segment_sums(end_bytes - start_bytes, span_offsets)
        )
        return {
            "doc_id": batch["doc_id"],
            "text": to_binary_array(remaining_bytes, lengths_to_offsets(lengths)).view(
                pa.string()
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(ends - starts, span_offsets),
            "spans": lists(spans.to_struct_array(), span_offsets),
        }

    def _marks(
        self, df: DataFrame, emit_records: Callable, predicate: Callable, max_gap: int
    ) -> DataFrame:
        """Find matches and merge those at most ``max_gap`` words apart into per-text ``firsts``/``lasts`` ranges."""

        def filter_matches(shard: pa.Table) -> Columns:
            ids, variants, positions, is_match, *keys = unpack(shard["parcel"])
            locations, is_match = [ids, variants, positions], is_match.astype(bool)
            pending = np.flatnonzero(~is_match)
            is_match[pending] = predicate(
                [column[pending] for column in locations],
                *(key[pending] for key in keys),
            )
            matches = [column[is_match] for column in locations]
            return self._send(matches, row_hashes(matches[:2]))

        def merge_into_ranges(shard: pa.Table) -> Columns:
            locations = unpack(shard["parcel"])
            order = np.lexsort(locations[::-1])
            ids, variants, positions = (
                column[order].astype(np.int64) for column in locations
            )
            is_first = np.diff(positions, prepend=0) > max_gap
            is_first[group_starts(ids, variants)] = True
            text_offsets = group_starts(ids[is_first], variants[is_first])
            firsts, lasts = (
                lists(
                    positions[is_endpoint].astype(np.int32),
                    np.append(text_offsets, is_first.sum()),
                )
                for is_endpoint in (is_first, np.roll(is_first, -1))
            )
            return {
                "id": ids[is_first][text_offsets],
                "variant": variants[is_first][text_offsets],
                "firsts": firsts,
                "lasts": lasts,
            }

        # Record routing depends on the other texts in the batch, so batch boundaries must be stable across task retries.
        parcels = map_runs(
            df.sortWithinPartitions(KEY), emit_records, PARCEL_SCHEMA, self._run_bytes
        )
        return self._route.receive(
            self._route.receive(parcels, filter_matches, PARCEL_SCHEMA),
            merge_into_ranges,
            _MARKS_SCHEMA,
        )

    def _probes(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        text_indices, starts = words.windows(self._block)
        hashes = words.window_hashes(self._block)[starts]
        locations = _get_window_locations(batch, words, text_indices, starts)
        _, block_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_anchor = (
            np.bincount(
                block_ids[locations[2] % self._block == 0], minlength=len(counts)
            )
            > 0
        )
        representatives = np.empty(len(counts), np.int64)
        representatives[block_ids] = np.arange(len(block_ids))
        keys = [hashes.astype(np.uint32), is_anchor[block_ids]]
        return self._parcels(
            locations,
            np.flatnonzero(counts[block_ids] > 1),
            np.sort(representatives),
            hashes,
            keys,
        )

    def _windows_around_hits(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        text_indices, starts = words.windows(self._width)
        _, first_hits, last_hits = _marked_words(batch, words)
        # A window's first anchor starts within its first block, so windows further to the left can be skipped.
        is_candidate = _coverage_mask(
            len(words.starts),
            np.maximum(first_hits - self._block + 1, 0),
            last_hits + 1,
        )[starts]
        text_indices = text_indices[is_candidate]
        starts = starts[is_candidate]
        block_hashes = words.window_hashes(self._block).view(np.int64)
        half_hashes = [
            block_hashes[starts],
            block_hashes[starts + self._width - self._block],
        ]
        locations = _get_window_locations(batch, words, text_indices, starts)
        is_duplicate = _has_earlier_duplicate(locations, *half_hashes)
        return self._parcels(
            locations,
            np.flatnonzero(is_duplicate),
            np.flatnonzero(~is_duplicate),
            row_hashes(half_hashes),
            half_hashes,
        )

    def _parcels(
        self,
        place: list,
        matched: np.ndarray,
        pending: np.ndarray,
        hashes: np.ndarray,
        keys: list,
    ) -> Columns:
        """Partition ``pending`` records by key hash and already ``matched`` records by document key."""
        row_indices = np.concatenate([matched, pending])
        is_match = np.arange(len(row_indices)) < len(matched)
        partition_hashes = np.concatenate(
            [row_hashes([column[matched] for column in place[:2]]), hashes[pending]]
        )
        columns = [
            *(column[row_indices] for column in place),
            is_match,
            *(key[row_indices] * ~is_match for key in keys),
        ]
        return self._send(columns, partition_hashes)

    def _send(self, columns: list[np.ndarray], hashes: np.ndarray) -> Columns:
        return self._route.send(
            columns, ((hashes >> 32) * self._route.shards >> 32).view(np.int64)
        )


def _matches_anchor(
    place: list[np.ndarray], keys: np.ndarray, is_anchor: np.ndarray
) -> np.ndarray:
    _, block_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return ((counts > 1) & (np.bincount(block_ids, is_anchor, len(counts)) > 0))[
        block_ids
    ]


def _has_earlier_duplicate(
    place: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the windows whose ``left`` and ``right`` hashes both match an earlier window."""
    order = np.lexsort([*reversed(place), right, left])
    starts = group_starts(left[order], right[order])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(order[starts], np.diff(starts, append=len(order)))
    return np.any([column != column[earliest] for column in place], axis=0)


def _get_window_locations(
    batch: pa.RecordBatch, words: Words, text_indices: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    return [
        *(downcast_integers(batch[name].to_numpy())[text_indices] for name in KEY),
        (starts - words.offsets[text_indices]).astype(np.int32),
    ]


def _marked_words(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, ...]:
    """Return each match range's text index and the batch-level word indices of its first and last match."""
    text_indices = pc.list_parent_indices(batch["firsts"]).to_numpy()
    return text_indices, *(
        words.offsets[text_indices] + batch[name].flatten().to_numpy()
        for name in ("firsts", "lasts")
    )


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any ``[start, end)`` range."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _join_marks(texts: DataFrame, match_ranges: DataFrame, how: str) -> DataFrame:
    match_ranges, metrics = materialize_with_metrics(
        match_ranges, size=F.sum(size("firsts") + _FIELDS_PER_TEXT) * FIELD_BYTES
    )
    return LookupJoin(texts, KEY, metrics["size"] or 0).join(match_ranges, how)

"""Byte-level BPE using the ranks of a ``.tiktoken`` file. Produces the same ids as tiktoken, without special tokens.

Texts are split by ``pretokenizer``, each distinct piece in a batch is merged once, and each worker keeps an LRU cache
of pieces. No shuffle is needed. Null text produces no tokens; invalid UTF-8 bytes are replaced with U+FFFD.
"""

import base64
import heapq
import os
from array import array
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hearsay.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lists,
    lengths_to_offsets,
)
from hearsay.llm.documents import sanitize_utf8
from hearsay.llm.pretokenizer import split_pieces
from hearsay.llm.tasks import MEGABYTE, Columns, map_runs

_MAX_CACHED_PIECES = 250_000
_MAX_CACHED_PIECE_LENGTH = 64

# The ranks are broadcast to every executor. Public vocabularies are 1 to 4 MB.
_MAX_RANK_FILE_BYTES = 32 * MEGABYTE


class Vocabulary:
    """BPE vocabulary that encodes and decodes arrays. Token ids are flat arrays with per-text offsets."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        pieces, piece_offsets = split_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        merged = [
            (
                self._cached_merge(piece)
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._merge(piece)
            )
            for piece in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, offsets = flatten_strings(
            pa.array(merged, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.int32), offsets[piece_offsets] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode token ids into the bytes of each text. Unknown ids are skipped."""
        data, token_offsets = self._spelled_out(ids)
        return to_binary_array(data, token_offsets[offsets])

    def starts(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        _, token_offsets = self._spelled_out(ids)
        return (
            token_offsets[:-1]
            - np.repeat(token_offsets[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)

    def _spelled_out(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flatten_strings(
            self._tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
            )
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _cached_merge(self):
        return lru_cache(_MAX_CACHED_PIECES)(self._merge)

    def _merge(self, piece: bytes) -> bytes:
        """Apply BPE merges to a piece, lowest-ranked adjacent pair first, and return the packed token ids."""
        get_rank, size = self._ranks.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return array("i", [piece_rank]).tobytes()
        # Parts form a linked list indexed by start offset. An end of 0 marks a part merged into its predecessor.
        part_ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = part_ends[start]
            if not middle or part_ends[middle] != end:
                continue
            part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : part_ends[end]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, part_ends[end]))
        return array(
            "i",
            [get_rank(piece[start:end]) for start, end in enumerate(part_ends) if end],
        ).tobytes()


class Tokenizer:
    """Encodes and decodes DataFrames of documents without truncating their text.

    Every method returns one row per input row, including duplicate rows and null ids; empty input produces no rows.
    Other columns are ignored. Among pairs of equal rank, the leftmost is merged first.
    """

    def __init__(self, spark: SparkSession, rank_file: str, folder: str | None = None):
        """Load and broadcast ``rank_file``, a driver-local path relative to ``folder`` or else ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), rank_file)
        if path.stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a file of ranks")
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        vocabulary = Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )
        self._shared = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, token_ids, token_starts)``, where starts are byte offsets into the UTF-8 text."""
        broadcast_vocab = self._shared

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = broadcast_vocab.value.encode(batch["text"])
            starts = broadcast_vocab.value.starts(ids, offsets)
            return {
                "doc_id": batch["doc_id"],
                "token_ids": lists(ids, offsets),
                "token_starts": lists(starts, offsets),
            }

        return map_runs(
            _select_sanitized_texts(docs),
            encode_batch,
            "doc_id long, token_ids array<int>, token_starts array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``(doc_id, token_ids)`` to ``(doc_id, decoded)``. Output is binary, as ids may end mid-character."""
        broadcast_vocab = self._shared

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
            return {
                "doc_id": batch["doc_id"],
                "decoded": broadcast_vocab.value.decode(ids, offsets),
            }

        return map_runs(
            encoded_df.select("doc_id", "token_ids"),
            decode_batch,
            "doc_id long, decoded binary",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, packed_ids, decoded)``, with ids packed as little-endian 32-bit integers.

        Encoding and decoding run in the same task to avoid serializing each id individually through Spark.
        """
        broadcast_vocab = self._shared

        def round_trip_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = broadcast_vocab.value.encode(batch["text"])
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "packed_ids": to_binary_array(ids.astype("<u4"), offsets),
                "decoded": broadcast_vocab.value.decode(ids, offsets),
            }

        return map_runs(
            _select_sanitized_texts(docs),
            round_trip_batch,
            "doc_id long, n_tokens long, packed_ids binary, decoded binary",
        )


def _select_sanitized_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitize_utf8("text").alias("text"))

"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Each text is tokenized into ASCII-lowercased words plus an end token, and left-padded with start tokens for context.
Spark counts every n-gram without pruning. Tasks pre-aggregate their n-grams and hash-partition them, so frequent
words do not skew the shards. Each shard then contributes its part of the context totals and of the next lower order's
continuation counts. All counts are written to ``HashTable`` files, so scoring needs no shuffle or join.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, shiftrightunsigned

from hearsay.llm import arrays
from hearsay.llm.documents import text_or_empty
from hearsay.llm.hash_tables import HashTable, shard_of, write_shard
from hearsay.llm.parcels import PARCEL_SCHEMA, Route, map_shards, pack, unpack
from hearsay.llm.tasks import (
    MEGABYTE,
    Columns,
    eager_shuffle_cleanup,
    map_runs,
    map_text,
)
from hearsay.llm.words import Words
from hearsay.plans.groups import with_running_totals
from hearsay.plans.scratch import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
    staged,
)
from hearsay.sources.files import Folder

SCORES_SCHEMA = "struct<n_tokens: long, n_known: long, unigram_score: double, score: double, perplexity: double>"
SHARD_ENTRIES = 1_000_000

_RUN_BYTES = 4 * MEGABYTE
_MANIFEST_FILE = "model.json"

# ID 0 is the unknown token. Vocabulary IDs follow the start token in descending frequency, which compresses well.
_START_TOKEN_ID = 1
_END_HASH = 0

# Additive smoothing for the unigram baseline.
_SMOOTHING_PSEUDOCOUNT = 0.1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Values stored per context: the sum of its n-gram counts, and the number of n-grams with counts of 1, 2 and 3+.
_CONTEXT_COUNTS = 4


@dataclass(frozen=True)
class NgramOrder:
    """The n-gram counts, context totals and three discounts for one n-gram order."""

    grams: HashTable
    contexts: HashTable
    discounts: list[float]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's file locations, along with its total and distinct training token counts."""

    tokens: int
    distinct_tokens: int
    vocabulary: HashTable
    orders: list[NgramOrder]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_entries: int = SHARD_ENTRIES,
    ) -> "LanguageModel":
        """Train on all rows, including duplicates, and save to a shared folder that must not already hold a model.

        Without a folder, the model is kept until the application ends. ``shard_entries`` bounds task memory and
        does not affect the model. A null or empty text counts as one end token, and long texts are not truncated.
        Only the ``text`` column is read. Empty input produces a model with an empty vocabulary.
        """
        if order < 1:
            raise ValueError(f"the order must be at least 1, not {order}")
        spark = docs.sparkSession
        texts = docs.select(text_or_empty())
        model_folder = Folder(spark, folder or create_scratch_folder(spark, "model"))
        if model_folder.is_file(_MANIFEST_FILE):
            raise FileExistsError(f"{model_folder.path} already holds a model")
        tables_uri = f"{model_folder.uri}/{model_folder.new_subfolder('tables-')}"
        with eager_shuffle_cleanup(spark):
            vocabulary, num_tokens, vocab_size = _count_vocabulary(
                texts, tables_uri, shard_entries
            )
            shard_bits = [
                _shard_bits(
                    spark, min(num_tokens, (vocab_size + 1) ** n), shard_entries
                )
                for n in range(order + 1)
            ]
            counter = _NgramCounter(
                tables_uri,
                shard_bits,
                [Route.to(spark, 1 << bits) for bits in shard_bits],
            )
            model = cls(
                num_tokens,
                vocab_size,
                vocabulary,
                counter.orders(counter.longest_grams(texts, vocabulary), order),
            )
        model_folder.create_text(_MANIFEST_FILE, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a trained model from a folder."""

        def parse_table(fields: dict) -> HashTable:
            return HashTable(
                **fields
                | {"files": {int(shard): uri for shard, uri in fields["files"].items()}}
            )

        manifest = json.loads(Folder(spark, folder).read_text(_MANIFEST_FILE))
        orders = [
            NgramOrder(
                parse_table(entry["grams"]),
                parse_table(entry["contexts"]),
                entry["discounts"],
            )
            for entry in manifest["orders"]
        ]
        return cls(
            manifest["tokens"],
            manifest["distinct_tokens"],
            parse_table(manifest["vocabulary"]),
            orders,
        )

    def scores(self, text: Column | str) -> Column:
        """Return a ``SCORES_SCHEMA`` struct column, where ``score`` is the log10 probability of the whole text.

        Null text is treated as empty, and all out-of-vocabulary words map to one unknown token. ``unigram_score`` is
        the log10 probability under a unigram model with add-0.1 smoothing. A model trained on no rows has only the
        unknown token, so it scores every text as 0.
        """
        return map_text(
            coalesce(text, lit("")), self._score_run, SCORES_SCHEMA, _RUN_BYTES
        )

    def _score_run(self, texts: pa.Array) -> pa.StructArray:
        tokens = _Tokens(texts, self.vocabulary, len(self.orders))
        probs = np.full(len(tokens.at), 1 / (self.distinct_tokens + 1))
        contexts = np.zeros(1, np.uint64)
        context_indices = np.zeros(len(tokens.at), np.int64)
        for order, hashes in zip(self.orders, tokens.gram_hashes()):
            ngrams, ngram_indices = arrays.distinct(hashes)
            counts = order.grams.look_up(ngrams)[:, 0]
            totals = order.contexts.look_up(contexts)
            discounted = counts - np.array([0, *order.discounts])[np.minimum(counts, 3)]
            normalizer = 1 / np.maximum(totals[:, 0], 1)
            backoff_weights = np.where(
                totals[:, 0] > 0,
                normalizer * (totals[:, 1:] @ np.array(order.discounts)),
                1,
            )
            probs = (
                discounted[ngram_indices[tokens.at]] * normalizer[context_indices]
                + backoff_weights[context_indices] * probs
            )
            contexts = ngrams
            context_indices = ngram_indices[tokens.at - 1]

        unigram_probs = (tokens.counts + _SMOOTHING_PSEUDOCOUNT) / (
            self.tokens + _SMOOTHING_PSEUDOCOUNT * (self.distinct_tokens + 1)
        )
        lengths = np.diff(tokens.offsets)
        score = arrays.segment_sums(np.log10(probs), tokens.offsets)
        columns = {
            "n_tokens": lengths,
            "n_known": arrays.segment_sums(
                (tokens.counts > 0).astype(np.int64), tokens.offsets
            ),
            "unigram_score": arrays.segment_sums(
                np.log10(unigram_probs), tokens.offsets
            ),
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }
        return pa.record_batch(columns).to_struct_array()


class _Tokens:
    """A batch of tokenized texts, each left-padded with start tokens.

    ``numbers`` is the flat array of token IDs, and ``at`` holds the positions of the non-padding tokens.
    """

    def __init__(self, texts: pa.Array, vocabulary: HashTable, order: int):
        hashes, self.offsets = _token_hashes(texts)
        unique_hashes, inverse_indices = arrays.distinct(hashes)
        token_ids, self.counts = (
            vocabulary.look_up(unique_hashes).take(inverse_indices, axis=0).T
        )
        self.at = arrays.concat_ranges(
            self.offsets[:-1] + (order - 1) * np.arange(1, len(texts) + 1),
            np.diff(self.offsets),
        )
        padded = np.full(self.at[-1] + 1, _START_TOKEN_ID)
        padded[self.at] = token_ids
        self.numbers = arrays.downcast_integers(padded)

    def gram_hashes(self) -> Iterator[np.ndarray]:
        """Yield the ``row_hashes`` of the n-grams ending at each position, for n = 1, 2, and so on."""
        hashes = arrays.mix64(self.numbers)
        while True:
            yield hashes
            hashes = arrays.mix64(np.roll(hashes, 1) ^ self.numbers.astype(np.uint64))


@dataclass(frozen=True)
class _NgramCounter:
    """Builds a model's count tables in a folder. Tables keyed by n tokens have ``2 ** shard_bits[n]`` shards."""

    folder: str
    shard_bits: list[int]
    routes: list[Route]

    def longest_grams(self, texts: DataFrame, vocabulary: HashTable) -> DataFrame:
        """Count the highest-order n-grams and return the partial counts as parcels."""
        order = len(self.shard_bits) - 1

        def count_ngrams(batch: pa.RecordBatch) -> Columns:
            tokens = _Tokens(batch["text"], vocabulary, order)
            ngrams = [
                tokens.numbers.take(tokens.at - lag) for lag in reversed(range(order))
            ]
            return self._parcels(ngrams, [np.ones(len(tokens.at), np.uint8)])

        return map_runs(texts, count_ngrams, PARCEL_SCHEMA, _RUN_BYTES)

    def orders(self, parcels: DataFrame, n: int) -> list[NgramOrder]:
        """Recursively build orders 1 to ``n`` from parcels of order-``n`` counts."""
        if n == 0:
            return []

        def count_continuations(batch: pa.RecordBatch) -> Columns:
            *ngrams, counts = unpack(batch["parcel"])
            return self._parcels(ngrams[1:], [np.ones(len(counts), np.uint8)])

        def count_contexts(batch: pa.RecordBatch) -> Columns:
            *ngrams, counts = unpack(batch["parcel"])
            return self._parcels(
                ngrams[:-1], [counts, counts == 1, counts == 2, counts >= 3]
            )

        with staged(self._stored(parcels, n, with_content=True)) as shards:
            ngram_shards = shards.drop("parcel").collect()
            ngram_parcels = shards.select("parcel")
            lower_orders = self.orders(
                map_runs(ngram_parcels, count_continuations, PARCEL_SCHEMA), n - 1
            )
            context_shards = self._stored(
                map_runs(ngram_parcels, count_contexts, PARCEL_SCHEMA),
                n - 1,
                with_content=False,
            ).collect()
        current_order = NgramOrder(
            HashTable(
                self.shard_bits[n], 1, {row.shard: row.file for row in ngram_shards}
            ),
            HashTable(
                self.shard_bits[n - 1],
                _CONTEXT_COUNTS,
                {row.shard: row.file for row in context_shards},
            ),
            discounts(
                [sum(row.count_of_counts[k] for row in ngram_shards) for k in range(4)]
            ),
        )
        return [*lower_orders, current_order]

    def _parcels(self, keys: list[np.ndarray], counts: list[np.ndarray]) -> Columns:
        hashes, keys, sums = _sum_counts_by_key(keys, counts)
        return self.routes[len(keys)].send(
            keys + sums, shard_of(hashes, self.shard_bits[len(keys)])
        )

    def _stored(self, parcels: DataFrame, n: int, with_content: bool) -> DataFrame:
        """Sum each shard's counts by their ``n``-token key and write the shard file."""

        def aggregate_and_write(shard: pa.Table) -> Columns:
            columns = unpack(shard["parcel"])
            hashes, keys, sums = _sum_counts_by_key(columns[:n], columns[n:])
            content = (
                pack(keys + sums, np.zeros(len(hashes), int))["parcel"]
                if with_content
                else [None]
            )
            return {
                "shard": shard["shard"][:1],
                "parcel": content,
                "file": [write_shard(self.folder, self.shard_bits[n], hashes, sums)],
                "count_of_counts": [
                    [int((sums[0] == count).sum()) for count in range(1, 5)]
                ],
            }

        schema = f"{PARCEL_SCHEMA}, file string, count_of_counts array<long>"
        return self.routes[n].receive(parcels, aggregate_and_write, schema)


def discounts(count_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimated = [
        k - (k + 1) * base * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return estimated if min(estimated) > 0 else _FALLBACK_DISCOUNTS


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes, words.offsets[1:], _END_HASH
    ), arrays.lengths_to_offsets(words.counts + 1)


def _count_vocabulary(
    texts: DataFrame, folder: str, shard_entries: int
) -> tuple[HashTable, int, int]:
    """Return a table mapping token hashes to (ID, count), the total token count, and the vocabulary size."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(_token_hashes(batch["text"])[0], return_counts=True)
        return {"hash": hashes.view(np.int64), "count": counts}

    def write_vocabulary_shard(shard: pa.Table) -> Columns:
        hashes, counts, ranks = (
            shard[name].to_numpy() for name in ("hash", "count", "rank")
        )
        sort_indices = np.argsort(hashes.view(np.uint64))
        shard_uri = write_shard(
            folder,
            shard_bits,
            hashes.view(np.uint64)[sort_indices],
            [_START_TOKEN_ID + ranks[sort_indices], counts[sort_indices]],
        )
        return {"shard": shard["shard"][:1], "file": [shard_uri]}

    with scratch_scope():
        partial_counts = map_runs(
            texts, count_tokens, "hash long, count long", _RUN_BYTES
        )
        token_counts, metrics = materialize_with_metrics(
            partial_counts.groupBy("hash").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=F.count("*"),
        )
        shard_bits = _shard_bits(texts.sparkSession, metrics["distinct"], shard_entries)
        ranked = with_running_totals(
            token_counts, [], [desc("count"), "hash"], rank=lit(1)
        )
        shard_id = (
            shiftrightunsigned("hash", 64 - shard_bits).cast("int")
            if shard_bits
            else lit(0)
        )
        files = map_shards(
            ranked.withColumn("shard", shard_id),
            1 << shard_bits,
            write_vocabulary_shard,
            "shard int, file string",
        ).collect()
    return (
        HashTable(shard_bits, 2, dict(files)),
        metrics["tokens"] or 0,
        metrics["distinct"],
    )


def _shard_bits(spark: SparkSession, num_entries: int, shard_entries: int) -> int:
    """Return log2 of a shard count that respects ``shard_entries``, with a shard per core unless they would be tiny."""
    min_shards = min(
        spark.sparkContext.defaultParallelism, 16 * num_entries // shard_entries
    )
    return (max(-(-num_entries // shard_entries), min_shards, 1) - 1).bit_length()


def _sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Group by key and return the hashes, distinct keys and summed counts, in ascending hash order."""
    hashes = arrays.row_hashes(keys) if keys else np.zeros(len(counts[0]), np.uint64)
    sort_indices = arrays.stable_argsort(hashes)
    hashes = hashes.take(sort_indices)
    starts = arrays.group_starts(hashes)
    unique_indices = sort_indices.take(starts)
    last_indices = np.roll(starts, -1) - 1
    running_totals = (
        column.take(sort_indices).astype(np.int64).cumsum().take(last_indices)
        for column in counts
    )
    sums = [
        arrays.downcast_integers(np.diff(running_total, prepend=0))
        for running_total in running_totals
    ]
    return hashes.take(starts), [column.take(unique_indices) for column in keys], sums

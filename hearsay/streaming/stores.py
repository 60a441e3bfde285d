"""Streaming jobs that write scored posts to stores."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from hearsay.operators.campaigns import explode_campaigns
from hearsay.operators.history import to_store_writes
from hearsay.operators.scoring import distinct_posts
from hearsay.sources.stores import KeyedStore, ScoredStore
from hearsay.sources.table import Batch
from hearsay.streaming.job import ScoringJob, StreamJob


@dataclass
class ScoreStream(ScoringJob):
    """Score the posts that match each campaign's keywords and language, and store each score once.

    The store handles deduplication, so the job is stateless. Jobs with the same ``store_path`` share one store.
    """

    store_path: str | None = None
    _is_plain_feed: bool = field(default=False, init=False, repr=False)

    @cached_property
    def store(self) -> ScoredStore:
        """The sink for scored rows."""
        return ScoredStore(self.spark, self.store_path or f"{self.folder}/scores")

    def plan(self, source: DataFrame) -> DataFrame:
        self._is_plain_feed = {"post_id", "ts", "arrived_at"}.isdisjoint(source.columns)
        # Filters and projections inside foreachBatch are not pushed down to the scan, so apply them here.
        return (
            super()
            .plan(self.campaigns.in_own_languages(source))
            .select("post_id", "ts", "lang", "text")
        )

    def take(self, posts: DataFrame, batch: Batch) -> None:
        if self._is_plain_feed:
            # The batch has a single timestamp, so there is no need to rebalance by day. This one shuffle of the texts
            # also sizes the files: Spark coalesces small partitions, even if the batch was spread over all cores.
            posts = posts.repartition("post_id", "lang")
        self.store.append(self._scores(posts), batch, rebalance=not self._is_plain_feed)

    def read(self) -> DataFrame:
        return self.store.read()

    def _scores(self, posts: DataFrame) -> DataFrame:
        """Deduplicate before scoring, because a post's text is smaller than the word arrays stored for it."""
        return explode_campaigns(self.lexicon.score(distinct_posts(posts)))


@dataclass
class KeyedScoreStream(ScoringJob):
    """Score posts and upsert them as string cells, keyed by campaign and millisecond.

    On a key collision the post with the highest id is kept. A duplicate post overwrites its own row.
    """

    store_path: str | None = None

    @cached_property
    def store(self) -> KeyedStore:
        """The sink for the string cells."""
        return KeyedStore(self.spark, self.store_path or f"{self.folder}/cells")

    def take(self, posts: DataFrame, batch: Batch) -> None:
        self.store.upsert(
            to_store_writes(explode_campaigns(self.lexicon.score(posts))), batch
        )

    def read(self) -> DataFrame:
        return self.store.read().drop("write_id")


@dataclass
class UpsertStream(StreamJob):
    """Upsert a stream of keyed writes into a store, keeping only the latest write per key."""

    @cached_property
    def store(self) -> KeyedStore:
        """The sink for keyed writes."""
        return KeyedStore(self.spark, f"{self.folder}/cells")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.store.upsert(rows, batch)

    def read(self) -> DataFrame:
        return self.store.read()

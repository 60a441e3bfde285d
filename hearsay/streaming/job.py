"""Base classes for streaming jobs: startup, checkpoint recovery, table maintenance and deduplication.

Jobs keep no state in the executors. State is persisted in tables, and each batch reads only the part that
corresponds to its own timestamps.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import validate_word_lists, distinct_posts
from hearsay.plans.scratch import materialize, materialize_with_metrics, scratch_scope
from hearsay.plans.shaping import cached, repartition_small_scan
from hearsay.session import local_defaults, temporary_settings, filter_unset_settings
from hearsay.sources.periods import periods_to_days, read_periods, with_period
from hearsay.sources.readers import (
    with_missing_post_columns,
    fill_missing_ids,
    fill_missing_timestamps,
)
from hearsay.sources.table import (
    RETENTION,
    Batch,
    ConcurrentWriteError,
    Table,
    Transform,
)

BATCH_INTERVAL = "3 seconds"
MAINTENANCE_INTERVAL = timedelta(minutes=5)

# Text costs far more to process than to read, so even a small batch is worth splitting across tasks.
_STREAM_DEFAULTS = {"spark.sql.files.openCostInBytes": "1m"}


@dataclass
class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder`` and resumes from its checkpoint there on restart.

    After a failure, Spark retries the last micro-batch. Table writes are idempotent per batch, so no row is lost
    or counted twice.
    """

    spark: SparkSession
    folder: str

    @property
    def launch(self) -> str:
        """The checkpoint name. Jobs that share a folder have separate checkpoints and read the source independently."""
        return type(self).__name__

    @property
    def tables(self) -> list[Table]:
        """The tables the job has accessed so far, including those backing its stores."""
        candidates = (
            getattr(value, "table", value) for value in list(vars(self).values())
        )
        return [value for value in candidates if isinstance(value, Table)]

    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return source

    @abstractmethod
    def apply(self, rows: DataFrame, batch: Batch) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently published result."""

    def start(
        self, source: DataFrame, interval: str = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Process ``source`` until the returned query is stopped. The caller should run ``tidy`` periodically."""
        return self._start(source, processingTime=interval)

    def run(
        self,
        source: DataFrame,
        interval: str = BATCH_INTERVAL,
        upkeep: timedelta = MAINTENANCE_INTERVAL,
    ) -> None:
        """Start the query and block until it stops or fails, running ``tidy`` concurrently every ``upkeep``."""
        query = self.start(source, interval)
        while not query.awaitTermination(upkeep.total_seconds()):
            self.tidy()

    def drain(self, source: DataFrame) -> Self:
        """Process all data currently available in ``source``, then stop."""
        self._start(source, availableNow=True).awaitTermination()
        return self

    def tidy(self, retention: timedelta = RETENTION, fully: bool = False) -> None:
        """Compact recent batches (all if ``fully``) and delete files this job replaced over ``retention`` ago."""
        for table in self.tables:
            with suppress(ConcurrentWriteError):
                table.compact(only_added=not (fully or table.is_merged_whole))
            table.clean_up(retention)

    def _table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        merge: Transform | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by, merge)

    def _start(self, source: DataFrame, **trigger) -> StreamingQuery:
        writer = (
            self.plan(source)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with temporary_settings(
            self.spark,
            filter_unset_settings(
                self.spark, _STREAM_DEFAULTS | local_defaults(self.spark)
            ),
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{self.launch}"
            ).start()

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(
                rows,
                Batch(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )


@dataclass
class CampaignTrackingJob(StreamJob, ABC):
    """Base class for jobs that process posts matching campaigns. Late-arriving posts are never dropped.

    Only ``lang`` and ``text`` are required. A missing timestamp defaults to the batch timestamp, and a post
    without an id is never treated as a duplicate.
    """

    campaigns: Campaigns

    @property
    def launch(self) -> str:
        return f"{super().launch}-{self.campaigns.digest}"

    def plan(self, source: DataFrame) -> DataFrame:
        return fill_missing_timestamps(
            with_missing_post_columns(filter_scorable(source))
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.take(
            self._choose(
                repartition_small_scan(fill_missing_ids(rows, batch), "post_id")
            ).drop("matches"),
            batch,
        )

    @abstractmethod
    def take(self, posts: DataFrame, batch: Batch) -> None:
        """Update the tables with a batch of posts tagged with ``campaign_ids``. The batch may contain duplicates."""

    def _choose(self, posts: DataFrame) -> DataFrame:
        return self.campaigns.follow(posts)


@dataclass
class CompositeJob(CampaignTrackingJob):
    """Run several jobs on the same campaigns, reading and matching posts once. ``read`` delegates to the first job."""

    jobs: Sequence[CampaignTrackingJob]

    @property
    def launch(self) -> str:
        return "-".join(
            [*(type(job).__name__ for job in self.jobs), self.campaigns.digest]
        )

    @property
    def tables(self) -> list[Table]:
        return [table for job in self.jobs for table in job.tables]

    def take(self, posts: DataFrame, batch: Batch) -> None:
        with cached(posts):
            for job in self.jobs:
                job.take(posts, batch)

    def read(self) -> DataFrame:
        return self.jobs[0].read()


@dataclass
class ScoringJob(CampaignTrackingJob, ABC):
    """Base class for jobs that score matched posts. Construction fails if a campaign's language lacks a word list."""

    lexicon: Lexicon

    def __post_init__(self):
        validate_word_lists(self.campaigns, self.lexicon)

    def _scores(self, posts: DataFrame) -> DataFrame:
        """Return one scored row per campaign and post."""
        return explode_campaigns(distinct_posts(self.lexicon.score(posts)))


@dataclass
class CountingJob(CampaignTrackingJob, ABC):
    """Base class for jobs that aggregate incrementally and must therefore deduplicate across batches.

    Duplicates of a post share its timestamp, so only the ids seen in the batch's own periods are checked.
    """

    @cached_property
    def seen(self) -> Table:
        """Deduplication state: the post ids already processed for each campaign."""
        schema = "campaign_id string, post_id long, period long, day date"
        return self._table(f"seen/{type(self).__name__}", schema, ["day"])

    def take(self, posts: DataFrame, batch: Batch) -> None:
        candidates = with_period(self.rows_to_add(posts), "replay_ts")
        new_rows, metrics = materialize_with_metrics(
            candidates, periods=collect_set("period")
        )
        if not periods_to_days(metrics["periods"]).isdisjoint(self.seen.divisions()):
            # The semi join can broadcast a small batch, which filters the stored ids without shuffling them.
            seen = read_periods(self.seen, metrics["periods"]).join(
                new_rows.select("post_id"), "post_id", "left_semi"
            )
            is_duplicate = expr(
                "new.post_id = seen.post_id and new.campaign_id <=> seen.campaign_id"
            )
            new_rows = materialize(
                new_rows.alias("new").join(
                    seen.alias("seen"), is_duplicate, "left_anti"
                )
            )
        # Write the ids last: if the batch is retried, tables that have not committed it must get the same rows.
        self.add(new_rows, batch)
        self.seen.append(new_rows.filter(col("period").isNotNull()), batch)

    @abstractmethod
    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        """Select the required columns, including ``replay_ts``, with one row per ``campaign_id`` and ``post_id``."""

    @abstractmethod
    def add(self, rows: DataFrame, batch: Batch) -> None:
        """Update the tables with the ``rows_to_add`` not seen before. They are materialized, so reuse is cheap."""

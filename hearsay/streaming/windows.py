"""Windowed streaming jobs: latest previews, tumbling-window counts and sliding-window reputation."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    sort_array,
    struct,
    unix_micros,
    window,
)

from hearsay.functions import scores, times
from hearsay.operators.campaigns import explode_campaigns
from hearsay.operators.scoring import distinct_posts
from hearsay.operators.windows import (
    PREVIEW_SIZE,
    WINDOW_SECONDS,
    format_preview_line,
    with_window,
)
from hearsay.plans.groups import latest_by_key, top_n_per_group
from hearsay.plans.joins import LookupJoin
from hearsay.plans.scratch import materialize
from hearsay.plans.shaping import cached
from hearsay.sources.table import Batch, Table, merge_by_sum
from hearsay.streaming.job import CountingJob, CampaignTrackingJob, ScoringJob

_WINDOW_KEYS = ["campaign_id", "window_start", "window_end"]
_WINDOW_SCHEMA = "campaign_id string, window_start timestamp, window_end timestamp"


@dataclass
class LatestPreview(CampaignTrackingJob):
    """Maintain a preview of the first posts in each campaign's latest non-empty arrival-time window.

    Only the posts in that window are kept as state. Posts in older windows are filtered out without a shuffle.
    """

    window_seconds: int = WINDOW_SECONDS
    size: int = PREVIEW_SIZE

    @cached_property
    def newest(self) -> Table:
        """The posts in each campaign's latest window."""
        schema = f"{_WINDOW_SCHEMA}, arrived_at timestamp, post_id long, text string"
        return self._table(f"newest/{self.launch}", schema)

    @cached_property
    def previews(self) -> Table:
        """One preview per campaign for each ``launch`` that shares the folder."""
        return self._table(
            "previews",
            f"{_WINDOW_SCHEMA}, posts long, preview string, launch string",
            ["launch"],
        )

    def take(self, posts: DataFrame, batch: Batch) -> None:
        stored_posts = self.newest.read()
        new_posts = with_window(
            explode_campaigns(posts), "arrived_at", self.window_seconds
        ).select(*stored_posts.columns)
        with cached(new_posts.unionByName(stored_posts)) as candidates:
            # Materializing populates the cache. Otherwise both join sides would read and match the batch concurrently.
            latest_windows = materialize(
                candidates.groupBy("campaign_id").agg(
                    F.max("window_start").alias("window_start")
                )
            )
            lookup = LookupJoin(
                candidates, latest_windows.columns, self.campaigns.size_in_bytes
            )
            self.newest.replace(
                lookup.join(latest_windows, "left_semi").distinct(), batch=batch
            )
        latest_posts = self.newest.read()
        texts = sort_array(collect_list(struct("place", lower("text").alias("text"))))[
            "text"
        ]
        preview_posts = top_n_per_group(
            latest_posts, _WINDOW_KEYS, ["arrived_at", "post_id"], self.size
        )
        lines = preview_posts.groupBy(*_WINDOW_KEYS).agg(
            format_preview_line(texts, col("window_end")).alias("preview")
        )
        counts = latest_posts.groupBy(*_WINDOW_KEYS).agg(
            count("*").alias("posts"), lit(self.launch).alias("launch")
        )
        self.previews.replace(lines.join(counts, _WINDOW_KEYS), [self.launch], batch)

    def read(self) -> DataFrame:
        latest = latest_by_key(
            self.previews.read(),
            ["campaign_id"],
            struct("window_start", "posts", "launch"),
        )
        return latest.select("campaign_id", "window_start", "posts", "preview")


@dataclass
class WindowCounts(CountingJob, ScoringJob):
    """Compute post counts and reputation per campaign and event-time window, routing late posts to a side table.

    A post is late if it reached the collector more than ``grace_seconds`` after its window ended. Unlike a
    watermark, this depends only on the post itself, so a rerun marks the same posts as late.
    """

    window_seconds: int = WINDOW_SECONDS
    grace_seconds: int = 30

    @cached_property
    def windows(self) -> Table:
        """Totals per campaign and window, updated incrementally by each batch."""
        schema = f"{_WINDOW_SCHEMA}, posts long, late_posts long, cents long, day date"
        return self._table(
            "windows", schema, ["day"], merge_by_sum([*_WINDOW_KEYS, "day"])
        )

    @cached_property
    def late(self) -> Table:
        """Rows that arrived after the grace period."""
        return self._table(
            "late",
            f"{_WINDOW_SCHEMA}, post_id long, ts timestamp, arrived_at timestamp, score double",
        )

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        return self._scores(posts).select(
            "campaign_id", "post_id", "replay_ts", "ts", "arrived_at", "score"
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        is_late = (
            times.micros_between("window_end", "arrived_at")
            > self.grace_seconds * times.SECOND
        )
        late_flag = is_late.cast("long")
        increments = {
            "posts": 1 - late_flag,
            "late_posts": late_flag,
            "cents": (1 - late_flag) * scores.cents(),
        }
        windowed = with_window(rows, "ts", self.window_seconds).withColumn(
            "day", times.utc_day("window_start")
        )
        self.late.append(windowed.filter(is_late), batch)
        self.windows.upsert(windowed.withColumns(increments), batch)

    def read(self) -> DataFrame:
        reputation = scores.mean_from_cents(col("cents"), col("posts")).alias(
            "reputation"
        )
        return self.windows.read().select(
            *_WINDOW_KEYS, "posts", "late_posts", reputation
        )


@dataclass
class ClosedWindows(CountingJob):
    """Count posts per campaign and event-time window, for consumers that need finalized counts.

    A window is marked ``is_closed`` once the watermark (the maximum event time processed, minus ``delay``) reaches
    its end, and its ``posts`` count is then final. Later arrivals are counted in ``late_posts`` and written to a
    side table, so every post is in a closed window, in an open window, or late.
    """

    window_seconds: int = WINDOW_SECONDS
    delay: timedelta = timedelta(seconds=30)

    @cached_property
    def windows(self) -> Table:
        """Totals per campaign and window, updated incrementally by each batch."""
        schema = f"{_WINDOW_SCHEMA}, posts long, late_posts long, day date"
        return self._table(
            "windows", schema, ["day"], merge_by_sum([*_WINDOW_KEYS, "day"])
        )

    @cached_property
    def late(self) -> Table:
        """Posts that arrived after their window closed."""
        return self._table("late", f"{_WINDOW_SCHEMA}, post_id long, ts timestamp")

    @cached_property
    def clock(self) -> Table:
        """A single row holding the maximum event time seen so far."""
        return self._table("clock", "ts timestamp")

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        return explode_campaigns(distinct_posts(posts)).select(
            "campaign_id", "post_id", "replay_ts", "ts"
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        is_late = self._is_closed()
        increments = {
            "posts": (~is_late).cast("long"),
            "late_posts": is_late.cast("long"),
        }
        windowed = with_window(rows, "ts", self.window_seconds).withColumn(
            "day", times.utc_day("window_start")
        )
        self.late.append(windowed.filter(is_late), batch)
        self.windows.upsert(windowed.withColumns(increments), batch)
        self.clock.rewrite(
            lambda existing: existing.union(rows.select("ts")).agg(
                F.max("ts").alias("ts")
            ),
            batch=batch,
        )

    def read(self) -> DataFrame:
        is_closed = self._is_closed()
        return self.windows.read().select(
            *_WINDOW_KEYS, "posts", "late_posts", is_closed.alias("is_closed")
        )

    def _is_closed(self) -> Column:
        max_event_time = self.clock.read().select(F.max(unix_micros("ts"))).first()[0]
        closes_at = unix_micros("window_end") + self.delay // timedelta(microseconds=1)
        return coalesce(closes_at <= max_event_time, lit(False))


@dataclass
class SlidingReputation(CountingJob, ScoringJob):
    """Compute each campaign's reputation over sliding event-time windows.

    Windows never close, so late-arriving posts still update the windows they belong to.
    """

    length: str = "1 hour"
    slide: str = "15 minutes"

    @cached_property
    def windows(self) -> Table:
        """Totals per campaign and window, updated incrementally by each batch."""
        schema = (
            "campaign_id string, window_start timestamp, posts long, positive_posts long, negative_posts long, "
            "cents long, day date"
        )
        return self._table(
            "windows",
            schema,
            ["day"],
            merge_by_sum(["campaign_id", "window_start", "day"]),
        )

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        return self._scores(posts).select(
            "campaign_id", "post_id", "replay_ts", "ts", "score"
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        score = col("score")
        increments = {
            "posts": lit(1),
            "positive_posts": score > 0,
            "negative_posts": score < 0,
            "cents": scores.cents(),
        }
        windowed = rows.withColumn(
            "window_start", window("ts", self.length, self.slide)["start"]
        )
        self.windows.upsert(
            windowed.withColumns(increments).withColumn(
                "day", times.utc_day("window_start")
            ),
            batch,
        )

    def read(self) -> DataFrame:
        reputation = scores.mean_from_cents(col("cents"), col("posts"))
        return (
            self.windows.read()
            .withColumn("reputation", reputation)
            .drop("cents", "day")
        )

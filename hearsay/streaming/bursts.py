"""Detect bursts of negative posts per campaign using gap-based sessionization."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
)

from hearsay.functions import times
from hearsay.plans.joins import lookup_join
from hearsay.plans.scratch import materialize, materialize_with_metrics
from hearsay.sources.periods import (
    periods_to_days,
    period_of,
    read_periods,
    with_period,
)
from hearsay.sources.table import Batch, Table
from hearsay.streaming.job import CountingJob, ScoringJob

_METRIC_COLUMNS = ["first_ts", "last_ts", "posts", "worst_score"]


@dataclass
class NegativeBursts(CountingJob, ScoringJob):
    """Maintain a table of bursts: runs of at least ``min_posts`` negative posts, each within ``gap`` of the previous.

    Posts are bucketed into time slots of length ``gap``, so all posts in a slot belong to the same run (session). Each
    batch merges its slots with stored runs within ``gap`` of them, so a late post can extend a burst or merge two.
    Only changed runs are written and have their authors recounted.
    """

    gap: timedelta = timedelta(minutes=5)
    min_posts: int = 5

    @cached_property
    def runs(self) -> Table:
        """Runs of any length, partitioned by end date. When a run grows, its old version is marked ``is_replaced``."""
        schema = (
            "campaign_id string, first_ts timestamp, last_ts timestamp, posts long, worst_score double, "
            "authors long, is_replaced boolean, period long, day date"
        )
        return self._table("runs", schema, ["day"], _merge_run_versions)

    @cached_property
    def slot_authors(self) -> Table:
        """Author IDs per campaign and time slot."""
        schema = "campaign_id string, slot long, author_id long, period long, day date"
        return self._table("slot_authors", schema, ["day"])

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        negative_posts = self._scores(posts).filter(col("score") < 0)
        return negative_posts.select(
            "campaign_id", "post_id", "replay_ts", "ts", "author_id", "score"
        )

    def add(self, df: DataFrame, batch: Batch) -> None:
        time_bounds = times.add_micros(
            F.min("ts"), -self._gap_micros
        ), times.add_micros(F.max("ts"), self._gap_micros)
        first_period, last_period = df.agg(*map(period_of, time_bounds)).first()
        if first_period is None:
            return
        bucketed_posts = df.withColumn("slot", self._slot("ts"))
        authors = (
            bucketed_posts.select("campaign_id", "slot", "author_id")
            .dropna()
            .distinct()
        )
        self.slot_authors.append(self._with_slot_period(authors), batch)

        [first_day] = periods_to_days([first_period])
        overlaps_batch = (col("period") >= first_period) & (
            period_of("first_ts") <= last_period
        )
        stored_runs = self.runs.read(
            [day for day in self.runs.divisions() if day >= first_day], overlaps_batch
        )
        sessionized = materialize(
            self._chain(bucketed_posts, stored_runs.filter("not is_replaced"))
        )
        updated_runs = self._with_authors(
            _aggregate_metrics(sessionized, ["campaign_id", "run"])
        ).withColumn("is_replaced", lit(False))
        tombstones = sessionized.filter("is_stored").withColumn(
            "is_replaced", lit(True)
        )
        changes = with_period(
            updated_runs.unionByName(tombstones, allowMissingColumns=True), "last_ts"
        )
        self.runs.append(changes, batch, merged=True)

    def read(self) -> DataFrame:
        bursts = self.runs.read(where=col("posts") >= self.min_posts).filter(
            "not is_replaced"
        )
        return bursts.select(
            "campaign_id", "first_ts", "last_ts", "posts", "authors", "worst_score"
        )

    @property
    def _gap_micros(self) -> int:
        return self.gap // timedelta(microseconds=1)

    def _slot(self, ts: str) -> Column:
        return times.period_number(ts, self._gap_micros)

    def _with_slot_period(self, df: DataFrame) -> DataFrame:
        return with_period(df, timestamp_micros(col("slot") * self._gap_micros))

    def _chain(self, bucketed_posts: DataFrame, stored_runs: DataFrame) -> DataFrame:
        """Sessionize the batch's slots with the stored runs they connect to, assigning each a ``run`` number."""
        posts = bucketed_posts.select(
            "campaign_id", "slot", "ts", "ts", lit(1), "score"
        )
        slots = _aggregate_metrics(
            posts.toDF("campaign_id", "slot", *_METRIC_COLUMNS), ["campaign_id", "slot"]
        )
        interval_dfs = [
            df.select(
                "campaign_id",
                *_METRIC_COLUMNS,
                lit(df is stored_runs).alias("is_stored")
            )
            for df in (slots, stored_runs)
        ]
        campaign_window = Window.partitionBy("campaign_id").orderBy(
            "first_ts", "is_stored"
        )
        prev_max_ts = F.max("last_ts").over(
            campaign_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            DataFrame.union(*interval_dfs)
            .withColumn(
                "opens_run",
                times.micros_between(prev_max_ts, "first_ts") > self._gap_micros,
            )
            .withColumn("run", count_if("opens_run").over(campaign_window))
            .withColumn(
                "is_untouched",
                bool_and("is_stored").over(Window.partitionBy("campaign_id", "run")),
            )
            .filter("not is_untouched")
        )

    def _with_authors(self, runs: DataFrame) -> DataFrame:
        """Add ``authors``, the distinct author count. It is computed only for bursts and is 0 for shorter runs."""
        slot = explode(sequence(self._slot("first_ts"), self._slot("last_ts"))).alias(
            "slot"
        )
        burst_slots, metrics = materialize_with_metrics(
            self._with_slot_period(
                runs.filter(col("posts") >= self.min_posts).select(
                    "campaign_id", "run", slot
                )
            ),
            periods=collect_set("period"),
        )
        burst_authors = lookup_join(
            read_periods(self.slot_authors, metrics["periods"]),
            burst_slots,
            ["campaign_id", "slot"],
        )
        author_counts = burst_authors.groupBy("campaign_id", "run").agg(
            count_distinct("author_id").alias("authors")
        )
        return runs.join(author_counts, ["campaign_id", "run"], "left").fillna(
            {"authors": 0}
        )


def _aggregate_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("posts").alias("posts"),
        F.min("worst_score").alias("worst_score"),
    )


def _merge_run_versions(runs: DataFrame) -> DataFrame:
    """Merge each run version with its tombstone. Runs only gain posts, so a replaced version never reappears."""
    versions = runs.groupBy("campaign_id", *_METRIC_COLUMNS, "period", "day")
    return versions.agg(
        F.max("authors").alias("authors"), bool_or("is_replaced").alias("is_replaced")
    )

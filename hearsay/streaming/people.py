"""Streaming jobs that track replies to complaints and changes in author sentiment."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    lit,
    size,
    struct,
    when,
)

from hearsay.functions import times
from hearsay.operators.languages import is_scorable
from hearsay.operators.scoring import distinct_posts
from hearsay.plans.joins import lookup_join
from hearsay.plans.shaping import with_column_evaluated_once
from hearsay.sources.periods import read_periods, expand_periods, with_period
from hearsay.sources.readers import fill_missing_timestamps
from hearsay.sources.table import Batch, Table
from hearsay.streaming.job import CountingJob, ScoringJob

_COMPLAINT_COLUMNS = [
    "campaign_id",
    "post_id",
    "ts",
    "author_id",
    "score",
    "period",
    "day",
]


@dataclass
class ComplaintReplies(CountingJob, ScoringJob):
    """Join complaints (negative posts, excluding reposts) to replies written by other authors within ``patience``.

    Both sides are persisted in tables, so either may arrive first or late. A batch reads only the periods within
    ``patience`` of its own posts. A stream-stream join would instead keep all replies to a viral post in the
    state of a single task.
    """

    patience: timedelta = timedelta(hours=1)

    @cached_property
    def complaints(self) -> Table:
        """Complaints per campaign with their reply count and first reply, updated incrementally by each batch."""
        schema = (
            "campaign_id string, post_id long, ts timestamp, author_id long, score double, "
            "answers long, first_answer struct<reply_ts: timestamp, reply_id: long>, period long, day date"
        )
        return self._table("complaints", schema, ["day"], _aggregate_replies)

    @cached_property
    def replies(self) -> Table:
        """All replies, with ``post_id`` referring to the parent post."""
        schema = "post_id long, reply_id long, reply_ts timestamp, replier_id long, period long, day date"
        return self._table("replies", schema, ["day"])

    def plan(self, source: DataFrame) -> DataFrame:
        return fill_missing_timestamps(source)

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        """Return one row per campaign for each complaint, plus one row with a null campaign for each reply."""
        is_eligible = (
            is_scorable() & col("repost_of_id").isNull() & (size("campaign_ids") > 0)
        )
        is_reply = col("reply_to_id") != col("post_id")
        candidates = with_column_evaluated_once(
            posts, "may_complain", is_eligible
        ).filter(col("may_complain") | is_reply)
        scored = self.lexicon.score(
            candidates.withColumn("text", expr("if(may_complain, text, '')"))
        )
        complaint_tags = when(
            col("may_complain") & (col("score") < 0), col("campaign_ids")
        ).otherwise(array())
        reply_tags = when(is_reply, array(lit(None))).otherwise(array())
        tagged = distinct_posts(
            scored.withColumn("campaign_ids", concat(complaint_tags, reply_tags))
        )
        campaign_id = explode("campaign_ids").alias("campaign_id")
        return tagged.select(
            campaign_id,
            "post_id",
            "replay_ts",
            "ts",
            "author_id",
            "score",
            "reply_to_id",
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        rows = with_period(rows, "ts")
        is_reply = col("campaign_id").isNull()
        new_complaints = rows.filter(~is_reply).select(*_COMPLAINT_COLUMNS)
        new_replies = (
            rows.filter(is_reply)
            .select("reply_to_id", "post_id", "ts", "author_id", "period", "day")
            .toDF("post_id", "reply_id", "reply_ts", "replier_id", "period", "day")
        )
        period_aggs = (
            collect_set(when(condition, col("period")))
            for condition in (~is_reply, is_reply)
        )
        complaint_periods, reply_periods = rows.agg(*period_aggs).first()
        stored_replies = read_periods(
            self.replies, expand_periods(complaint_periods, after=self.patience)
        )
        stored_complaints = read_periods(
            self.complaints, expand_periods(reply_periods, before=self.patience)
        ).select(*_COMPLAINT_COLUMNS)
        matched_complaints = stored_complaints.join(
            new_replies.select("post_id").distinct(), "post_id", "left_semi"
        )
        deltas = (
            self._answers(new_complaints.unionByName(matched_complaints), new_replies)
            .unionByName(self._answers(new_complaints, stored_replies))
            .unionByName(
                new_complaints.withColumn("answers", lit(0)), allowMissingColumns=True
            )
        )
        # Write complaints first: they depend on the pre-batch state of the replies table, even on a retry.
        self.complaints.upsert(deltas, batch)
        self.replies.append(new_replies, batch)

    def read(self) -> DataFrame:
        wait_micros = times.micros_between("ts", "first_answer.reply_ts")
        return self.complaints.read().select(
            "campaign_id",
            "post_id",
            "score",
            "answers",
            col("first_answer.reply_id").alias("first_answer_id"),
            floor(wait_micros / times.MILLISECOND).alias("wait_ms"),
        )

    def _choose(self, posts: DataFrame) -> DataFrame:
        return self.campaigns.tag(posts)

    def _answers(self, complaints: DataFrame, replies: DataFrame) -> DataFrame:
        in_window = times.micros_between("ts", "reply_ts").between(
            0, self.patience // timedelta(microseconds=1)
        )
        is_other_author = coalesce(col("replier_id") != col("author_id"), lit(True))
        joined = lookup_join(
            replies.drop("period", "day"), complaints, ["post_id"]
        ).filter(in_window & is_other_author)
        reply = struct("reply_ts", "reply_id").alias("first_answer")
        return joined.select(*_COMPLAINT_COLUMNS, lit(1).alias("answers"), reply)


def _aggregate_replies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_COMPLAINT_COLUMNS).agg(
        F.sum("answers").alias("answers"), F.min("first_answer").alias("first_answer")
    )


@dataclass
class AuthorSentimentFlips(CountingJob, ScoringJob):
    """Find authors whose first and latest opinions (posts with a nonzero score) in a campaign have opposite signs.

    State is one small row per campaign and author, regardless of post volume or arrival order.
    """

    @cached_property
    def authors(self) -> Table:
        """The opinion count and the first and latest opinion per campaign and author."""
        opinion_type = "struct<ts: timestamp, post_id: long, score: double>"
        schema = f"campaign_id string, author_id long, opinions long, first {opinion_type}, latest {opinion_type}"
        return self._table("authors", schema, merge=_merge_author_opinions)

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        opinions = self._scores(posts.filter(col("author_id").isNotNull())).filter(
            col("score") != 0
        )
        return opinions.select(
            "campaign_id", "post_id", "replay_ts", "ts", "author_id", "score"
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        opinion = struct("ts", "post_id", "score")
        self.authors.upsert(
            rows.withColumns({"opinions": lit(1), "first": opinion, "latest": opinion}),
            batch,
        )

    def read(self) -> DataFrame:
        first_score = col("first.score")
        latest_score = col("latest.score")
        flipped_authors = self.authors.read().filter(first_score * latest_score < 0)
        return flipped_authors.select(
            "campaign_id",
            "author_id",
            when(latest_score > 0, "won").otherwise("lost").alias("turn"),
            "opinions",
            first_score.alias("first_score"),
            latest_score.alias("latest_score"),
            col("latest.ts").alias("latest_ts"),
        )


def _merge_author_opinions(rows: DataFrame) -> DataFrame:
    first_and_latest = F.min("first").alias("first"), F.max("latest").alias("latest")
    return rows.groupBy("campaign_id", "author_id").agg(
        F.sum("opinions").alias("opinions"), *first_and_latest
    )

"""Query wrappers that run each streaming job to completion on a data directory and return its published result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from hearsay.curation.edits import VersionedLexicon
from hearsay.dataset import Dataset
from hearsay.operators.lexicon import POLARITIES
from hearsay.operators.reports import build_campaign_reports
from hearsay.plans.scratch import create_scratch_folder
from hearsay.sources import schemas
from hearsay.sources.readers import read_stream
from hearsay.streaming.bursts import NegativeBursts
from hearsay.streaming.feed import FeedIngest, WithdrawableScores
from hearsay.streaming.job import StreamJob
from hearsay.streaming.people import AuthorSentimentFlips, ComplaintReplies
from hearsay.streaming.reports import IncrementalReport, RunningReport
from hearsay.streaming.stores import KeyedScoreStream, ScoreStream, UpsertStream
from hearsay.streaming.windows import (
    ClosedWindows,
    LatestPreview,
    SlidingReputation,
    WindowCounts,
)


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring job's output: one scored row per campaign and post."""
    return _run_job(ScoreStream, spark, data_dir)


def stream_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring job's output as string cells, one row per campaign and millisecond."""
    return _run_job(KeyedScoreStream, spark, data_dir)


def plain_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build campaign reports from a feed with only language and text. Identical rows are not deduplicated."""
    dataset = Dataset(spark, data_dir)
    job = ScoreStream(
        spark,
        create_scratch_folder(spark, "stream"),
        dataset.campaigns,
        dataset.lexicon,
    )
    scored = job.drain(
        read_stream(spark, dataset.path("posts"), schemas.PLAIN_POSTS)
    ).read()
    return build_campaign_reports(scored, dataset.campaigns.launches).drop(
        "start_date", "stop_date"
    )


def stream_lexicon_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign's posts with the lexicon version in effect at their event time."""
    dataset = Dataset(spark, data_dir)
    lexicon = VersionedLexicon(dataset.lexicon.entries, dataset.table("lexicon_edits"))
    job = ScoreStream(
        spark, create_scratch_folder(spark, "stream"), dataset.campaigns, lexicon
    )
    word_counts = (
        size(f"{polarity}_words").alias(f"{polarity}s") for polarity in POLARITIES
    )
    return (
        job.drain(dataset.stream("posts"))
        .read()
        .select("campaign_id", "post_id", *word_counts, "score")
    )


def latest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current preview for each campaign."""
    dataset = Dataset(spark, data_dir)
    return (
        LatestPreview(spark, create_scratch_folder(spark, "stream"), dataset.campaigns)
        .drain(dataset.stream("posts"))
        .read()
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, late post count and reputation per campaign and 30-second window."""
    return _run_job(WindowCounts, spark, data_dir)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts per campaign and 30-second window, flagging windows closed by a 30-second watermark."""
    dataset = Dataset(spark, data_dir)
    return (
        ClosedWindows(spark, create_scratch_folder(spark, "stream"), dataset.campaigns)
        .drain(dataset.stream("posts"))
        .read()
    )


def stream_sliding_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's reputation over one-hour windows that slide every 15 minutes."""
    return _run_job(SlidingReputation, spark, data_dir)


def stream_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running report for each campaign and language."""
    return _run_job(RunningReport, spark, data_dir)


def stream_negative_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's bursts of five or more negative posts with gaps of at most five minutes."""
    return _run_job(NegativeBursts, spark, data_dir)


def stream_complaint_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's complaints with a summary of the replies written within an hour."""
    return _run_job(ComplaintReplies, spark, data_dir)


def stream_author_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors in each campaign whose sentiment flipped between positive and negative."""
    return _run_job(AuthorSentimentFlips, spark, data_dir)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated posts from the raw feed."""
    lines = Dataset(spark, data_dir).stream("feed_lines")
    return FeedIngest(spark, create_scratch_folder(spark, "stream")).drain(lines).read()


def feed_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores for the posts in the raw feed, excluding deleted posts."""
    scores = _run_job(WithdrawableScores, spark, data_dir, source="feed_lines")
    return scores.select("campaign_id", "post_id", "ts", "score")


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of writes into a keyed store and return its contents."""
    writes = Dataset(spark, data_dir).stream("store_writes")
    return (
        UpsertStream(spark, create_scratch_folder(spark, "stream")).drain(writes).read()
    )


def report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's report, updated incrementally from the stream of writes."""
    writes = Dataset(spark, data_dir).stream("store_writes")
    return (
        IncrementalReport(spark, create_scratch_folder(spark, "stream"))
        .drain(writes)
        .read()
    )


def _run_job(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, source: str = "posts"
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    job = job_type(
        spark,
        create_scratch_folder(spark, "stream"),
        dataset.campaigns,
        dataset.lexicon,
    )
    return job.drain(dataset.stream(source)).read()

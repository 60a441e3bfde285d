"""Batch backfill of scores from archived posts."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from hearsay.functions import scores, times
from hearsay.jobs.retention import check_not_expired
from hearsay.operators.campaigns import Campaigns
from hearsay.operators.languages import is_scorable
from hearsay.operators.lexicon import POLARITIES, Lexicon
from hearsay.operators.scoring import campaign_scores, validate_word_lists
from hearsay.sources.readers import read_posts
from hearsay.sources.stores import ScoredStore


def backfill(
    spark: SparkSession,
    archive_path: str,
    store_path: str,
    campaigns: Campaigns,
    lexicon: Lexicon,
    first_day: date | None = None,
    last_day: date | None = None,
) -> ScoredStore:
    """Score archived posts in an inclusive UTC date range and overwrite the corresponding stored rows.

    Both bounds are optional. Rows for other days and campaigns are preserved, and the date filter is pushed
    down to the archive scan. Ranges containing expired days are rejected to avoid double-counting their posts.
    """
    if first_day and last_day and first_day > last_day:
        raise ValueError(
            f"the range of days ends on {last_day}, before it starts on {first_day}"
        )
    validate_word_lists(campaigns, lexicon)
    store = ScoredStore(spark, store_path)
    check_not_expired(store, first_day, last_day)
    predicate, days = is_scorable(), store.table.divisions()
    if first_day:
        predicate &= col("ts") >= datetime.combine(first_day, time.min, UTC)
        days = [day for day in days if day >= first_day.isoformat()]
    if last_day:
        predicate &= col("ts") <= datetime.combine(last_day, time.max, UTC)
        days = [day for day in days if day <= last_day.isoformat()]
    scored = campaign_scores(
        campaigns.in_own_languages(read_posts(spark, archive_path, predicate)),
        campaigns,
        lexicon,
    )
    store.replace_campaigns(scored, campaigns.launches, days)
    return store


def daily_totals(stored_scores: DataFrame) -> DataFrame:
    """Compute row counts, word counts and exact score sums per campaign and day for store reconciliation."""
    return stored_scores.groupBy("campaign_id", times.utc_day().alias("day")).agg(
        count("*").alias("posts"),
        *(
            F.sum(size(f"{polarity}_words")).alias(f"{polarity}s")
            for polarity in POLARITIES
        ),
        (F.sum(scores.cents()) / 100).alias("score_sum"),
    )

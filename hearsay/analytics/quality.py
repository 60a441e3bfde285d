"""Data quality metrics for ingestion: malformed feed lines and row key collisions in the keyed store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from hearsay.functions import cells, times
from hearsay.functions.scores import cents, mean_from_cents
from hearsay.operators.history import validate_writes
from hearsay.plans.groups import sum_by_key
from hearsay.plans.scratch import materialize
from hearsay.sources import feed
from hearsay.sources.schemas import WORD_COLUMNS

_LINE_COUNTS = {
    "blanks": feed.BLANK,
    "posts": feed.POST,
    "deletes": feed.DELETE,
    "limits": feed.LIMIT,
    "broken": feed.BROKEN,
}


def feed_health(lines: DataFrame) -> DataFrame:
    """Count feed lines by hour and kind, along with duplicate and withheld posts."""
    hour = times.period_start("received_at", times.HOUR).alias("hour_start")
    parsed = materialize(
        feed.parse_lines(lines).select(hour, "line_id", "kind", "post_id", "withheld")
    )
    kind = col("kind")
    hourly = parsed.groupBy("hour_start").agg(
        *(count_if(kind == value).alias(name) for name, value in _LINE_COUNTS.items()),
        F.sum(when(kind == feed.LIMIT, col("withheld")).otherwise(0)).alias("withheld"),
    )
    new_posts = (
        feed.first_lines(feed.filter_lines_by_kind(parsed, feed.POST))
        .groupBy("hour_start")
        .count()
    )
    duplicate_count = (col("posts") - coalesce("count", lit(0))).alias("repeats")
    return hourly.join(new_posts, "hour_start", "left").select(
        "hour_start", *_LINE_COUNTS, duplicate_count, "withheld"
    )


def key_collision_loss(writes: DataFrame) -> DataFrame:
    """Count posts lost to millisecond row key collisions per campaign, and compute reputation with and without them.

    Valid writes with identical keys and cell values are treated as duplicates of one post.
    """
    posts = (
        validate_writes(writes)
        .filter(col("reason").isNull())
        .groupBy("campaign_id", "row_key", *WORD_COLUMNS, "score")
        .agg(count("*").alias("writes"), F.max("write_id").alias("write_id"))
        .withColumn("score", cells.parse_score(col("score")))
    )
    key_stats = posts.groupBy("campaign_id", "row_key").agg(
        F.sum("writes").alias("writes"),
        count("*").alias("posts"),
        lit(1).alias("row_keys"),
        F.sum(cents()).alias("all_cents"),
        max_by(cents(), "write_id").alias("kept_cents"),
    )
    return sum_by_key(key_stats.drop("row_key"), ["campaign_id"]).select(
        "campaign_id",
        "writes",
        "posts",
        "row_keys",
        (col("posts") - col("row_keys")).alias("lost"),
        mean_from_cents(col("all_cents"), col("posts")).alias("reputation_all"),
        mean_from_cents(col("kept_cents"), col("row_keys")).alias("reputation_kept"),
    )

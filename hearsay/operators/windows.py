"""Tumbling windows over each campaign's posts: counts, previews and inactivity gaps.

Windows are aligned to the epoch, with an inclusive start and an exclusive end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lag,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from hearsay.functions import times
from hearsay.plans.groups import with_running_totals, top_n_per_group
from hearsay.plans.scratch import materialize

WINDOW_SECONDS = 30
PREVIEW_SIZE = 5
PREVIEW_SEPARATOR = "/////"


def with_window(
    df: DataFrame, time_col: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for the window containing the timestamp in ``time_col``."""
    if seconds < 1:
        raise ValueError(f"a window must last at least a second, not {seconds}")
    start = times.period_start(time_col, seconds * times.SECOND)
    return df.withColumns(
        {
            "window_start": start,
            "window_end": times.add_micros(start, seconds * times.SECOND),
        }
    )


def count_arrivals(posts_df: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count all posts and late posts (written before the window) per campaign and arrival window, with max delay."""
    return (
        with_window(posts_df, "arrived_at", seconds)
        .groupBy("campaign_id", "window_start", "window_end")
        .agg(
            count("*").alias("posts"),
            count_if(col("ts") < col("window_start")).alias("carried_over"),
            F.max(times.micros_between("ts", "arrived_at")).alias("max_delay_us"),
        )
    )


def previews(
    posts_df: DataFrame, seconds: int = WINDOW_SECONDS, size: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first posts per campaign and event-time window, with text lowercased but otherwise unchanged."""
    earliest_df = top_n_per_group(
        with_window(posts_df, "ts", seconds),
        ["campaign_id", "window_start"],
        ["ts", "post_id"],
        size,
    )
    rank = col("place").alias("rank")
    text = lower("text").alias("text")
    return earliest_df.select(
        "campaign_id", "window_start", "window_end", rank, "post_id", text
    )


def format_preview_line(texts: Column, window_end: Column) -> Column:
    """Concatenate preview texts into one line, each followed by the window end and a separator."""
    suffix = concat(lit("-"), times.second_stamp(window_end), lit(PREVIEW_SEPARATOR))
    return array_join(transform(texts, lambda text: concat(text, suffix)), "")


def build_preview_lines(previews_df: DataFrame) -> DataFrame:
    """Build one ``preview`` line per campaign and window from the output of ``previews``."""
    texts = sort_array(collect_list(struct("rank", "text")))["text"]
    grouped = previews_df.groupBy("campaign_id", "window_start", "window_end")
    return grouped.agg(format_preview_line(texts, col("window_end")).alias("preview"))


def find_inactivity_gaps(
    tagged_posts_df: DataFrame, seconds: int = WINDOW_SECONDS, min_windows: int = 10
) -> DataFrame:
    """Find runs of empty arrival windows per campaign, with the feed's total post count during each gap.

    ``tagged_posts_df`` must contain every post in the feed once, with its ``campaign_ids``. Posts are aggregated
    to window counts first, so the remaining work scales with the time range and not with the number of posts.
    """
    campaign_or_null = explode(array_append("campaign_ids", lit(None).cast("string")))
    arrivals_df = with_window(tagged_posts_df, "arrived_at", seconds).withColumn(
        "campaign_id", campaign_or_null
    )
    counts_df = materialize(
        arrivals_df.groupBy("campaign_id", "window_start", "window_end").count()
    )

    feed_df = counts_df.filter(col("campaign_id").isNull()).select(
        "window_start", "count"
    )
    feed_df = with_running_totals(
        feed_df, [], ["window_start"], feed_so_far=col("count")
    )
    window_spec = Window.partitionBy("campaign_id").orderBy("window_start")
    gap_start = lag("window_end").over(window_spec)
    empty_windows = times.micros_between(gap_start, "window_start") / (
        seconds * times.SECOND
    )
    return (
        counts_df.filter(col("campaign_id").isNotNull())
        .drop("count")
        .join(feed_df, "window_start")
        .select(
            "campaign_id",
            gap_start.alias("quiet_from"),
            col("window_start").alias("quiet_until"),
            empty_windows.cast("long").alias("empty_windows"),
            (
                col("feed_so_far") - col("count") - lag("feed_so_far").over(window_spec)
            ).alias("feed_posts"),
        )
        .filter(col("empty_windows") >= min_windows)
    )

"""Approximate aggregations with documented error bounds, for when exact results are too expensive."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from hearsay.functions import times
from hearsay.functions.scores import cents
from hearsay.operators.campaigns import Campaigns
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import campaign_posts, score_selected_posts
from hearsay.plans.groups import top_n_per_group
from hearsay.plans.scratch import materialize
from hearsay.sources.table import Table

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SAMPLE_SCHEMA = "campaign_id string, post_id long, score double"

_Z_95 = 1.96
_SAMPLE_SALT_BUCKETS = 256


class AudienceSketches:
    """A table with one HyperLogLog sketch of authors per campaign and day.

    A sketch takes 16 KB at most, and its standard error is about 0.6 percent. Sketches are mergeable, so any
    date range can be queried from the table without rescanning posts.
    """

    _LOG_REGISTERS = 15

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "campaign_id string, posts long, sketch binary, day date",
            ["day"],
        )

    def write(self, posts: DataFrame, days: Collection[str] | None = None) -> None:
        """Build sketches from one row per campaign and post, overwriting the table or only the ``days`` partitions."""
        sketch = hll_sketch_agg("author_id", self._LOG_REGISTERS).alias("sketch")
        daily = posts.groupBy("campaign_id", times.utc_day().alias("day"))
        self.table.replace(daily.agg(count("*").alias("posts"), sketch), days)

    def daily(self) -> DataFrame:
        """Return post counts and estimated daily and cumulative distinct authors per campaign and day."""
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("campaign_id").orderBy("day")
        )
        return self.table.read().select(
            "campaign_id",
            "day",
            "posts",
            hll_sketch_estimate("sketch").alias("authors"),
            hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return post counts and estimated distinct authors per campaign for an inclusive date range."""
        sketches = self.table.read().filter(col("day").between(start_date, end_date))
        authors = hll_sketch_estimate(hll_union_agg("sketch")).alias("authors")
        return sketches.groupBy("campaign_id").agg(
            F.sum("posts").alias("posts"), authors
        )


def find_frequent_words(scores: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find words that make up at least ``1 / inverse_support`` of a campaign's neutral words with a fixed-size sketch.

    Words below half that threshold are never returned, and the count error is at most a fifth of the threshold.
    """
    words = scores.select(
        "campaign_id", explode_outer("neutral_words").alias("word")
    ).filter(col("word") != "")
    top_k = call_function(
        "approx_top_k", col("word"), lit(2 * inverse_support), lit(25 * inverse_support)
    )
    return (
        words.groupBy("campaign_id")
        .agg(count("*").alias("total"), top_k.alias("frequent"))
        .select("campaign_id", inline("frequent").alias("word", "n"), "total")
        .filter(col("n") >= 0.75 * col("total") / inverse_support)
    )


def score_quantiles(scored_posts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate quantiles of non-zero scores per language and day, with a rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("score", list(QUANTILES.values()), accuracy)
    daily = scored_posts.filter(col("score") != 0).groupBy(
        "lang", times.utc_day().alias("day")
    )
    return daily.agg(
        count("*").alias("posts"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def sampled_reputation(
    posts: DataFrame,
    campaigns: Campaigns,
    lexicon: Lexicon,
    sample_path: str,
    sample_size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each campaign's reputation, with a 95 percent margin of error, by scoring up to ``sample_size`` posts.

    The posts with the lowest hashes are sampled, so the result is independent of row order. Top-N selection
    runs per salt bucket and then per campaign, to avoid skew from large campaigns. The scored sample is
    written to ``sample_path``.
    """
    pairs = materialize(
        campaign_posts(posts, campaigns).select("campaign_id", "post_id")
    )
    sample_hash = xxhash64("campaign_id", "post_id", lit(seed))
    salted = pairs.withColumns(
        {"lot": sample_hash, "heat": pmod(sample_hash, lit(_SAMPLE_SALT_BUCKETS))}
    )
    candidates = top_n_per_group(
        salted, ["campaign_id", "heat"], ["lot", "post_id"], sample_size
    )
    sampled = materialize(
        top_n_per_group(
            candidates, ["campaign_id"], ["lot", "post_id"], sample_size
        ).select(*pairs.columns)
    )

    sample_table = Table(posts.sparkSession, sample_path, SAMPLE_SCHEMA)
    scored = score_selected_posts(posts, sampled.select("post_id").distinct(), lexicon)
    sample_table.replace(sampled.join(scored.select("post_id", "score"), "post_id"))

    sample_stats = (
        sample_table.read()
        .groupBy("campaign_id")
        .agg(
            count("*").alias("sampled"),
            (F.sum(cents()) / (count("*") * 100)).alias("estimate"),
            (_Z_95 * stddev_samp("score") / sqrt(count("*"))).alias("margin"),
        )
    )
    post_counts = pairs.groupBy("campaign_id").agg(count("*").alias("posts"))
    margin = when(col("sampled") < col("posts"), col("margin")).otherwise(0.0)
    return post_counts.join(sample_stats, "campaign_id").withColumn("margin", margin)

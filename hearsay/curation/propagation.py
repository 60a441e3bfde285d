"""Polarity propagation from lexicon words to unlisted words that co-occur in the same posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    size,
)

from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import (
    BOTH,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    Lexicon,
    tokens_of,
)
from hearsay.plans.joins import FIELD_BYTES, LookupJoin, lookup_join
from hearsay.plans.scratch import materialize, materialize_with_count

_ITERATIONS_PER_WRITE = 5
_NEUTRAL_POLARITY = 0.5
_SEED_POLARITIES = {POSITIVE: 1.0, NEGATIVE: 0.0, BOTH: _NEUTRAL_POLARITY}


def propagate_polarity(
    posts: DataFrame, lexicon: Lexicon, iterations: int = 10, min_posts: int = 3
) -> DataFrame:
    """Estimate each unlisted word's polarity (``leaning``) from 0 (negative) to 1 (positive), excluding reposts.

    Lexicon words are fixed seeds. Each iteration assigns every post the mean polarity of its distinct words, then
    every unlisted word the mean of its posts. ``min_posts`` only filters the output; rare words still propagate.
    """
    occurrences = materialize(_get_unlisted_occurrences(posts, lexicon))
    post_counts = occurrences.groupBy("lang", "word").agg(F.count("*").alias("posts"))
    vocabulary, vocab_size = materialize_with_count(
        post_counts.withColumn("word_id", monotonically_increasing_id())
    )
    edges = lookup_join(occurrences, vocabulary.drop("posts"), ["lang", "word"]).drop(
        "lang", "word"
    )

    polarities = vocabulary.select("word_id", lit(_NEUTRAL_POLARITY).alias("leaning"))
    post_polarity = (
        col("listed_total") + F.sum("leaning").over(Window.partitionBy("post_id"))
    ) / col("size")
    # If the polarities are small enough to broadcast, only per-word sums are shuffled, not the edges.
    with LookupJoin(edges, ["word_id"], vocab_size * 2 * FIELD_BYTES).repeatedly(
        "post_id"
    ) as word_join:
        for remaining in reversed(range(iterations)):
            scored_edges = word_join.join(polarities).withColumn(
                "post_value", post_polarity
            )
            polarities = scored_edges.groupBy("word_id").agg(
                avg("post_value").alias("leaning")
            )
            if remaining % _ITERATIONS_PER_WRITE == 0:
                polarities = materialize(polarities)
    frequent_words = vocabulary.filter(col("posts") >= min_posts)
    return frequent_words.join(polarities, "word_id").select(
        "lang", "word", "posts", "leaning"
    )


def _get_unlisted_occurrences(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per post and unlisted word, with the post's word count (``size``) and seed polarity sum."""

    def distinct_words(word_class: int) -> Column:
        return array_remove(array_distinct(tokens_of(word_class)), "")

    original_posts = lexicon.classify(
        filter_scorable(posts).filter(col("repost_of_id").isNull())
    )
    seed_counts = {
        polarity: size(distinct_words(word_class))
        for word_class, polarity in _SEED_POLARITIES.items()
    }
    post_words = original_posts.select(
        "post_id",
        "lang",
        distinct_words(NEUTRAL).alias("words"),
        sum(seed_counts.values()).alias("listed"),
        sum(polarity * count for polarity, count in seed_counts.items()).alias(
            "listed_total"
        ),
    ).dropDuplicates(["post_id"])
    word_count = (col("listed") + size("words")).alias("size")
    return post_words.select(
        "post_id", "lang", "listed_total", word_count, explode("words").alias("word")
    )

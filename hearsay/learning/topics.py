"""Cluster each campaign's complaints into themes, running spherical k-means for all campaigns at once.

During training, a theme is identified by its ``seed``, the word it was initialized from, and a word by its ``term``,
its index in the sorted vocabulary of the campaign and language.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearsay.analytics.keywords import compute_word_lift
from hearsay.functions.scores import mean_score
from hearsay.learning import kmeans
from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import distinct_posts
from hearsay.plans.groups import top_n_per_group
from hearsay.plans.joins import long_tail_join, lookup_join
from hearsay.plans.limits import BLOCK_WORDS
from hearsay.plans.scratch import materialize
from hearsay.plans.shaping import cached

# Fallback theme for complaints with no distinctive words.
MISCELLANEOUS = 0

_GROUP_KEY = kmeans.GROUP_KEY
_COMPLAINT_KEY = [*_GROUP_KEY, "post_id"]
_THEME_KEY = [*_GROUP_KEY, "seed"]


def complaint_topics(
    posts: DataFrame,
    campaigns: Campaigns,
    lexicon: Lexicon,
    max_themes: int = 6,
    top_n_words: int = 5,
) -> DataFrame:
    """Cluster the negative posts of each campaign and language into up to ``max_themes`` themes, largest first.

    Neutral words are weighted by their log lift in the campaign's complaints relative to the language as a whole,
    so common words and the campaign's own keywords do not form themes. Training runs until assignments converge
    and uses only original posts, since each viral post would otherwise become a theme. Every complaint, including
    reposts, is then assigned to exactly one theme; only those with no weighted words are ``MISCELLANEOUS``.
    """
    scored = lexicon.score(campaigns.tag(filter_scorable(posts))).select(
        "post_id",
        "lang",
        "score",
        col("repost_of_id").isNull().alias("is_original"),
        when(col("score") < 0, col("campaign_ids"))
        .otherwise(array())
        .alias("campaign_ids"),
        array_distinct("neutral_words").alias("neutral_words"),
    )
    scored = materialize(distinct_posts(scored))
    complaints = explode_campaigns(scored)
    word_lift = compute_word_lift(scored.filter("is_original"), campaigns, min_inside=2)
    term_index = (
        row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy("word")) - 1
    ).alias("term")
    weights = materialize(
        word_lift.select(
            *_GROUP_KEY, "word", term_index, "inside", log("lift").alias("weight")
        )
    )
    words = complaints.select(
        *_COMPLAINT_KEY, "is_original", explode("neutral_words").alias("word")
    )
    vectors = materialize(
        _build_term_vectors(
            long_tail_join(words, weights, [*_GROUP_KEY, "word"], "inside")
        )
    )

    with cached(kmeans.pack_blocks(_initialize_themes(vectors, max_themes))) as blocks:
        fitted = kmeans.fit(blocks)
        top_terms = materialize(
            top_n_per_group(
                kmeans.compute_weighted_term_counts(fitted),
                _THEME_KEY,
                [desc("mass"), "term"],
                top_n_words,
            )
        )
        top_terms = lookup_join(weights, top_terms, [*_GROUP_KEY, "term"])
        return materialize(
            _summarize_themes(complaints, kmeans.members(fitted), top_terms)
        )


def _build_term_vectors(occurrences: DataFrame) -> DataFrame:
    """Build a sparse vector of ``terms`` and ``weights`` per complaint, with its most salient term as ``seed``."""
    salience = struct(col("weight") * col("inside"), "term")
    vectors = occurrences.groupBy(*_COMPLAINT_KEY, "is_original").agg(
        collect_list(struct("term", "weight")).alias("words"),
        max_by("term", salience).alias("seed"),
    )
    return vectors.withColumns(
        {"terms": col("words.term"), "weights": col("words.weight")}
    ).drop("words")


def _initialize_themes(vectors: DataFrame, max_themes: int) -> DataFrame:
    """Assign each complaint a block and an initial theme, using the most frequent seeds among original posts."""
    seed_counts = vectors.filter("is_original").groupBy(*_THEME_KEY).count()
    seeds = top_n_per_group(
        seed_counts, _GROUP_KEY, [desc("count"), "seed"], max_themes
    )
    seeds = seeds.groupBy(*_GROUP_KEY).agg(
        sort_array(collect_list("seed")).alias("seeds")
    )
    group_sizes = vectors.groupBy(*_GROUP_KEY).agg(
        ceil(F.sum(size("terms")) / BLOCK_WORDS.of(vectors.sparkSession)).alias(
            "blocks"
        ),
        (F.max(array_max("terms")) + 1).alias("vocabulary"),
    )
    block_id = pmod(xxhash64("post_id"), col("blocks"))
    initial_theme = (array_position("seeds", col("seed")) - 1).cast("int")
    seeded_vectors = lookup_join(
        vectors, materialize(seeds.join(group_sizes, _GROUP_KEY)), _GROUP_KEY
    )
    return seeded_vectors.withColumns({"block": block_id, "start": initial_theme}).drop(
        "blocks", "seed"
    )


def _summarize_themes(
    complaints: DataFrame, assignments: DataFrame, top_terms: DataFrame
) -> DataFrame:
    most_negative_post_id = min_by("post_id", struct("score", "post_id")).alias(
        "harshest_post_id"
    )
    members = complaints.join(assignments, _COMPLAINT_KEY, "left")
    theme_stats = members.groupBy(*_THEME_KEY).agg(
        count("*").alias("posts"),
        mean_score().alias("reputation"),
        most_negative_post_id,
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    theme_words = top_terms.groupBy(*_THEME_KEY).agg(
        ranked_words.alias("leading_words")
    )
    campaign_window = Window.partitionBy(*_GROUP_KEY)
    is_miscellaneous = col("seed").isNull()
    theme_rank = row_number().over(
        campaign_window.orderBy(is_miscellaneous, desc("posts"), "seed")
    )
    return theme_stats.join(theme_words, _THEME_KEY, "left").select(
        *_GROUP_KEY,
        when(is_miscellaneous, MISCELLANEOUS).otherwise(theme_rank).alias("theme"),
        "posts",
        (col("posts") / F.sum("posts").over(campaign_window)).alias("share"),
        "reputation",
        coalesce("leading_words", array()).alias("leading_words"),
        "harshest_post_id",
    )

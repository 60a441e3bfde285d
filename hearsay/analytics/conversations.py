"""Reply and repost analytics: repost spread, conversation threads and author interaction graphs.

Unless noted, functions expect one row per post, with a null ``score`` for unscored posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from hearsay.functions.scores import cents, mean_from_cents, mean_score
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import score_selected_posts
from hearsay.plans import graphs
from hearsay.plans.groups import with_running_totals
from hearsay.plans.joins import lookup_join
from hearsay.plans.scratch import materialize


def repost_spread(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute repost reach and timing for each post with a non-zero score. Expects raw posts.

    ``half_at`` is the exact time by which half the reposts were made, computed without shuffling all reposts of
    a viral post to one task. Only reposted posts are scored.
    """
    reposts = posts.filter(col("repost_of_id") != col("post_id")).dropDuplicates(
        ["post_id"]
    )
    reposts = materialize(
        reposts.select(
            col("repost_of_id").alias("post_id"), "author_id", "followers", "ts"
        )
    )
    per_author = reposts.groupBy("post_id", "author_id").agg(
        count("*").alias("n"),
        F.max(coalesce("followers", lit(0))).alias("followers"),
        F.max("ts").alias("ts"),
    )
    totals = materialize(
        per_author.groupBy("post_id").agg(
            F.sum("n").alias("reposts"),
            count("author_id").alias("reposters"),
            F.sum(
                when(col("author_id").isNotNull(), col("followers")).otherwise(0)
            ).alias("audience"),
            F.max("ts").alias("last_at"),
        )
    )
    timeline = with_running_totals(
        reposts.groupBy("post_id", "ts").count(),
        ["post_id"],
        ["ts"],
        so_far=col("count"),
    )
    cumulative = col("so_far")
    half = col("reposts") / 2
    medians = lookup_join(timeline, totals, ["post_id"]).filter(
        (cumulative >= half) & (cumulative - col("count") < half)
    )
    nonzero_scores = score_selected_posts(
        posts, totals.select("post_id"), lexicon
    ).filter(col("score") != 0)
    return medians.join(nonzero_scores.select("post_id", "score"), "post_id").select(
        "post_id",
        "score",
        "reposts",
        "reposters",
        "audience",
        col("ts").alias("half_at"),
        "last_at",
    )


def thread_reputation(posts: DataFrame) -> DataFrame:
    """Return one row per thread, of any depth, with the root post's score and the mean reply score.

    A reply is linked only if its parent is present and older (has a smaller id), which prevents cycles.
    """
    posts = materialize(
        posts.selectExpr(
            "post_id as node", "reply_to_id as parent", "author_id", "score"
        )
    )
    replies = posts.filter(col("parent") < col("node"))
    edges = lookup_join(
        replies, posts.select(col("node").alias("parent")), ["parent"], "left_semi"
    )
    descendants = graphs.find_tree_roots(edges)
    roots = (
        descendants.select("root")
        .distinct()
        .withColumns({"node": col("root"), "depth": lit(0)})
    )
    is_root = col("depth") == 0
    return (
        descendants.unionByName(roots)
        .join(posts, "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            count("*").alias("posts"),
            count_distinct("author_id").alias("authors"),
            F.max("depth").alias("depth"),
            F.max(when(is_root, col("score"))).alias("root_score"),
            mean_score(where=~is_root).alias("reply_reputation"),
        )
    )


def author_influence(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each author's weighted PageRank in the reply and repost graph, and the mean score of their posts."""
    posts = _select_authored_posts(posts)
    weights = materialize(
        _build_interaction_edges(posts, ["reply_to_id", "repost_of_id"])
        .groupBy("source", "target")
        .count()
    )
    out_weights = weights.groupBy("source").agg(F.sum("count").alias("given"))
    edges = lookup_join(weights, out_weights, ["source"]).select(
        "source", "target", expr("count / given as share")
    )
    authors = posts.groupBy(col("author_id").alias("node")).agg(
        mean_score().alias("reputation")
    )
    ranked = graphs.page_rank(authors, edges, iterations, damping)
    return ranked.select(
        col("node").alias("author_id"), col("rank").alias("influence"), "reputation"
    )


def author_circles(posts: DataFrame) -> DataFrame:
    """Assign authors to circles (connected components of mutual replies), with each circle's size and mean score."""
    posts = _select_authored_posts(posts)
    is_forward = col("source") < col("target")
    pairs = _build_interaction_edges(posts, ["reply_to_id"]).groupBy(
        least("source", "target").alias("a"), greatest("source", "target").alias("b")
    )
    mutual_edges = pairs.agg(
        (bool_or(is_forward) & bool_or(~is_forward)).alias("mutual")
    ).filter("mutual")
    author_stats = posts.groupBy("author_id").agg(
        count("score").alias("n"), F.sum(cents()).alias("cents")
    )
    members = graphs.connected_components(mutual_edges).withColumnRenamed(
        "node", "author_id"
    )
    circles = (
        members.join(author_stats, "author_id")
        .groupBy("component")
        .agg(
            F.min("author_id").alias("circle_id"),
            count("*").alias("members"),
            F.sum("n").alias("circle_posts"),
            mean_from_cents(F.sum("cents"), F.sum("n")).alias("circle_reputation"),
        )
    )
    return lookup_join(members, materialize(circles), ["component"]).drop("component")


def _select_authored_posts(posts: DataFrame) -> DataFrame:
    authored = posts.filter(col("author_id").isNotNull())
    return materialize(
        authored.select("post_id", "author_id", "reply_to_id", "repost_of_id", "score")
    )


def _build_interaction_edges(posts: DataFrame, reference_cols: list[str]) -> DataFrame:
    """Return a ``(source, target)`` author edge for each reference to another author's post in ``reference_cols``."""
    references = posts.select(
        col("author_id").alias("source"),
        explode(array(*reference_cols)).alias("post_id"),
    ).dropna()
    post_authors = posts.select("post_id", col("author_id").alias("target"))
    return lookup_join(references, post_authors, ["post_id"]).filter(
        col("source") != col("target")
    )

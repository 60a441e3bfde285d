"""Derive sentiment labels from human ratings and use them to evaluate and learn word lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    when,
)

from hearsay.functions.scores import tone
from hearsay.operators.lexicon import (
    BOTH,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    Lexicon,
    tokens_of,
)
from hearsay.operators.reports import ROW_TOTALS, SIDES, entries
from hearsay.operators.scoring import score_selected_posts
from hearsay.plans.groups import latest_by_key
from hearsay.plans.scratch import materialize
from hearsay.sources.word_lists import write_word_lists

SENTIMENT_LABELS = ("neutral", "positive", "negative")

_POLARITY_BY_LISTING = {
    "positive": POSITIVE,
    "negative": NEGATIVE,
    "both": BOTH,
    "none": NEUTRAL,
}


def labels(ratings: DataFrame) -> DataFrame:
    """Return ``(post_id, label)`` by plurality vote over each rater's latest valid verdict. Ties are dropped."""
    latest_ratings = latest_by_key(
        ratings.filter(col("verdict").isin(*SENTIMENT_LABELS)),
        ["post_id", "rater_id"],
        "rating_id",
    )
    vote_counts = latest_ratings.groupBy("post_id").agg(
        *(count_if(col("verdict") == v).alias(v) for v in SENTIMENT_LABELS)
    )
    label_exprs = (
        when(col(v) > greatest(*(other for other in SENTIMENT_LABELS if other != v)), v)
        for v in SENTIMENT_LABELS
    )
    return vote_counts.select("post_id", coalesce(*label_exprs).alias("label")).filter(
        col("label").isNotNull()
    )


def labelled_posts(posts: DataFrame, ratings: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score only the posts that have a ``label``, returning one row per post."""
    return score_selected_posts(posts, materialize(labels(ratings)), lexicon)


def agreement(labelled_df: DataFrame) -> DataFrame:
    """Compute the per-language confusion matrix of human labels against the sign of the lexicon score."""
    confusion_counts = labelled_df.groupBy(
        "lang", "label", tone(col("score")).alias("predicted")
    ).agg(count("*").alias("posts"))
    return confusion_counts.withColumn(
        "share", col("posts") / F.sum("posts").over(Window.partitionBy("lang", "label"))
    )


def word_polarity(
    labelled_df: DataFrame, min_posts: int = 3, min_ratio: int = 3
) -> DataFrame:
    """Infer each word's polarity from the smoothed ``ratio`` of its frequency in positive versus negative posts."""
    word_set_cols = {
        f"{name}_words": array_distinct(tokens_of(word_class))
        for name, word_class in _POLARITY_BY_LISTING.items()
    }
    occurrences = entries(
        labelled_df.filter(col("label").isin(*SIDES)).withColumns(word_set_cols),
        ["lang", "label"],
        list(_POLARITY_BY_LISTING),
    )
    count_exprs = (
        count_if(col("label") == label).alias(f"{label}_posts") for label in SIDES
    )
    counts = materialize(
        occurrences.groupBy("lang", col("polarity").alias("listed_as"), "word").agg(
            *count_exprs
        )
    )

    is_total = col("listed_as") == ROW_TOTALS
    totals = counts.filter(is_total).select(
        "lang", *(col(f"{label}_posts").alias(f"all_{label}") for label in SIDES)
    )
    word_counts = counts.filter(
        ~is_total & (col("positive_posts") + col("negative_posts") >= min_posts)
    )
    positive_term = _smoothed_ratio_term("positive_posts", "all_negative")
    negative_term = _smoothed_ratio_term("negative_posts", "all_positive")
    learned_polarity = when(
        positive_term >= negative_term * min_ratio, "positive"
    ).when(positive_term * min_ratio <= negative_term, "negative")
    # Safe to broadcast: totals has one row per supported language.
    return word_counts.join(broadcast(totals), "lang").select(
        "lang",
        "word",
        "positive_posts",
        "negative_posts",
        (positive_term.cast("double") / negative_term.cast("double")).alias("ratio"),
        learned_polarity.otherwise("neutral").alias("learned"),
        "listed_as",
    )


def write_learned_lists(polarity_df: DataFrame, output_dir: str) -> None:
    """Write the words that ``word_polarity`` classified as positive or negative to word-list files."""
    polar_words = polarity_df.filter(col("learned").isin(*SIDES))
    write_word_lists(polar_words.withColumnRenamed("learned", "kind"), output_dir)


def _smoothed_ratio_term(count_col: str, other_total_col: str) -> Column:
    """Return one term of the cross-multiplied smoothed ratio, as a decimal so that comparisons are exact."""
    return (col(count_col) + 1).cast("decimal(16,0)") * (col(other_total_col) + 2).cast(
        "decimal(16,0)"
    )

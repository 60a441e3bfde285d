"""Lexicon quality checks: entry validity, token coverage and impact on scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from hearsay.functions import scores, text, times
from hearsay.operators.campaigns import explode_campaigns
from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import (
    BOTH,
    OPINION_CLASSES,
    STOP,
    Lexicon,
    count_of,
    tokens_of,
)
from hearsay.operators.reports import (
    ROW_TOTALS,
    SIDES,
    count_words,
    entries,
    row_totals_value,
)
from hearsay.operators.scoring import distinct_posts
from hearsay.plans.groups import sum_by_key
from hearsay.plans.lookup import WordIndex


def audit(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each lexicon entry with its usage counts and a ``status`` indicating whether it can affect scoring.

    'delimiter' and 'altered' entries can never match a token, 'stopped' entries are overridden by the stop-word
    list, and 'both' entries count as both positive and negative.
    """
    # Treat every entry as a stop word so that the token class acts as a lexicon membership test.
    membership_lexicon = Lexicon(lexicon.entries.withColumn("kind", lit("stop")))
    classified = membership_lexicon.classify(posts.filter(col("text").isNotNull()))
    matched_words = classified.select(
        "post_id", "lang", sort_array(tokens_of(STOP)).alias("words")
    ).distinct()
    word_counts = count_words(matched_words, ["lang"])
    word = col("word")
    is_opinion = col("kind").isin(*SIDES)
    status = (
        when(text.has_delimiter(word), "delimiter")
        .when(text.clean(word) != word, "altered")
        .when(is_opinion & (col("word_class") == STOP), "stopped")
        .when(is_opinion & (col("word_class") == BOTH), "both")
        .otherwise("ok")
    )
    return (
        lexicon.entries.distinct()
        .join(lexicon.word_classes, ["lang", "word"], "left")
        .join(word_counts, ["lang", "word"], "left")
        .select("lang", "kind", "word", status.alias("status"), "n", "posts")
        .fillna(0, ["n", "posts"])
    )


def coverage(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute token coverage per language and day, with zero-score posts counted by cause."""
    positives = col("positives")
    negatives = col("negatives")
    counts = {
        "posts": lit(1),
        "silent_posts": (positives + negatives == 0).cast("int"),
        "tied_posts": ((positives == negatives) & (positives > 0)).cast("int"),
        "tokens": size("tokens"),
        "stop_tokens": count_of(STOP),
        "opinion_tokens": count_of(*OPINION_CLASSES),
    }
    per_post = distinct_posts(
        lexicon.classify(filter_scorable(posts)).withColumns(
            counts | {"day": times.utc_day()}
        )
    )
    per_word = sum_by_key(
        entries(per_post, ["lang", "day", *counts], ["neutral"]),
        ["lang", "day", "polarity", "word"],
    )
    unknown_words = count_if(col("polarity") != ROW_TOTALS).alias("unknown_words")
    return (
        per_word.groupBy("lang", "day")
        .agg(*(row_totals_value(name).alias(name) for name in counts), unknown_words)
        .withColumn(
            "coverage", try_divide("opinion_tokens", col("tokens") - col("stop_tokens"))
        )
    )


def phrase_matches(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count occurrences of each multi-word opinion entry per post. Single-token scoring never matches these.

    Phrases are indexed by their first word, so each token is compared only with phrases that start with it.
    """
    phrases = (
        lexicon.entries.filter(col("kind").isin(*SIDES))
        .select("lang", "kind", text.words(col("word")).alias("words"))
        .filter(size("words") > 1)
        .groupBy(col("lang").alias("scope"), get("words", 0).alias("word"))
        .agg(collect_set(struct("kind", "words")).alias("value"))
    )
    tokenized = posts.filter(col("text").isNotNull()).withColumn(
        "tokens", text.tokens(text.clean(col("text")))
    )
    with_candidates = WordIndex(phrases, array()).look_up(
        tokenized, "post_id", col("lang"), "tokens", "starts"
    )

    def match_at(candidates: Column, position: Column) -> Column:
        return F.filter(
            candidates,
            lambda entry: F.slice("tokens", position + 1, size(entry.words))
            == entry.words,
        )

    matches = with_candidates.select(
        "post_id",
        posexplode(flatten(transform("starts", match_at))).alias("number", "found"),
    )
    phrase = array_join("found.words", " ").alias("phrase")
    occurrences = matches.select("post_id", "number", "found.kind", phrase).distinct()
    return occurrences.groupBy("post_id", "kind", "phrase").agg(
        count("*").cast("int").alias("n")
    )


def word_influence(tracked_scores: DataFrame) -> DataFrame:
    """Compute the leave-one-out impact of removing each opinion word from the lexicon, per campaign and language.

    New scores are derived from each post's positive, negative and neutral counts, so no text is reprocessed.
    ``shift`` is the change in the campaign's overall mean score.
    """
    post_columns = [
        "post_id",
        "lang",
        "campaign_ids",
        "positives",
        "negatives",
        "neutrals",
        "score",
    ]
    # Append a null sentinel per post so that campaign post counts are computed in the same pass.
    words = concat("positive_words", "negative_words", array(lit(None)))
    is_positive = col("position") < col("positives")
    word_counts = (
        tracked_scores.select(
            *post_columns, posexplode(words).alias("position", "word")
        )
        .groupBy(*post_columns, "word")
        .agg(
            count_if(is_positive).alias("as_positive"),
            count_if(~is_positive).alias("as_negative"),
        )
    )
    new_score = scores.score(
        col("positives") - col("as_positive"),
        col("negatives") - col("as_negative"),
        col("neutrals") + greatest("as_positive", "as_negative"),
    )
    # The window runs after aggregation, when each campaign has at most one row per lexicon word.
    total_posts = F.sum(when(col("word").isNull(), col("posts"))).over(
        Window.partitionBy("campaign_id")
    )
    return (
        explode_campaigns(word_counts.withColumn("new_score", new_score))
        .groupBy("campaign_id", "lang", "word")
        .agg(
            count("*").alias("posts"),
            count_if(signum("new_score") != signum("score")).alias("sign_changes"),
            F.sum(scores.cents("new_score") - scores.cents()).alias("cents"),
        )
        .withColumn("shift", col("cents") / (total_posts * 100))
        .filter(col("word").isNotNull())
        .drop("cents")
    )

"""Suggest new lexicon entries based on context and spelling similarity to existing entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log,
    lower,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    stack,
    struct,
    translate,
    try_divide,
    when,
)

from hearsay.functions.scores import tone
from hearsay.functions.text import has_delimiter
from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import KINDS, NEUTRAL, POLARITIES, Lexicon
from hearsay.operators.reports import SIDES
from hearsay.plans.groups import latest_by_key, sum_by_key
from hearsay.plans.joins import long_tail_join, lookup_join
from hearsay.plans.scratch import materialize, materialize_with_metrics
from hearsay.plans.shaping import with_column_evaluated_once

# Pseudo-count added to each context, distributed across word kinds according to their priors.
_SMOOTHING = 50

# Stops a frequent word, such as a brand name, from reaching the evidence threshold on a weak association.
_MIN_EVIDENCE_PER_USE = 0.15

# Minimum length and relative frequency of a lexicon word for a word one edit away to count as its typo.
_MIN_TYPO_LENGTH = 5
_TYPO_FREQUENCY_RATIO = 20

# Accented letters of the supported languages and their unaccented equivalents.
_ACCENTED = "àáâãäçèéêëìíîïñòóôõöùúûüÿ"
_UNACCENTED = "aaaaaceeeeiiiinooooouuuuy"


def similar_words(
    posts: DataFrame, lexicon: Lexicon, min_uses: int = 5, min_evidence: float = 4.0
) -> DataFrame:
    """Suggest words missing from the lexicon, with their likely list (``kind``) and the reason (``grounds``).

    Each word occurrence has three contexts: the previous token, the next token and the tone of the rest of the
    post. Lexicon words determine which contexts are associated with each list. ``evidence`` is the log-likelihood
    ratio of a word's contexts under that list versus any other or none. Reposts are excluded. ``grounds`` is one of:

    - 'variant': it matches ``listed_word`` apart from accents, repeated letters or attached punctuation;
    - 'slip': it is a likely typo, one edit from a much more frequent ``listed_word``, with non-negative evidence;
    - 'usage': its context evidence alone reaches ``min_evidence``.
    """
    original_posts = (
        filter_scorable(posts)
        .filter(col("repost_of_id").isNull())
        .select("post_id", "lang", "text")
    )
    # Deduplicate before classifying, since a text is much smaller than its tokens and their classes.
    pair_counts = materialize(
        _count_context_pairs(
            lexicon.classify(original_posts.dropDuplicates(["post_id"]))
        )
    )
    evidence_df = materialize(_compute_list_evidence(_count_word_contexts(pair_counts)))
    unlisted_words = evidence_df.filter(col("word_class") == NEUTRAL)
    candidates = unlisted_words.unpivot(
        ["lang", "word", "uses"], list(KINDS), "kind", "evidence"
    )
    candidates = candidates.join(
        _find_spelling_variants(unlisted_words, lexicon, evidence_df),
        ["lang", "word", "kind"],
        "left",
    )

    evidence = col("evidence")
    frequency = col("uses")
    reason = (
        when(col("is_variant"), "variant")
        .when(
            (col("listed_uses") >= _TYPO_FREQUENCY_RATIO * frequency) & (evidence >= 0),
            "slip",
        )
        .when(
            (evidence >= min_evidence)
            & (evidence >= _MIN_EVIDENCE_PER_USE * frequency)
            & (frequency >= min_uses),
            "usage",
        )
    )
    suggestions = candidates.withColumn("grounds", reason).filter(
        col("grounds").isNotNull()
    )
    best_suggestions = latest_by_key(
        suggestions,
        ["lang", "word"],
        struct(col("grounds") == "variant", "evidence", "kind"),
    )
    listed_word = when(col("grounds") != "usage", col("listed_word")).alias(
        "listed_word"
    )
    return best_suggestions.select(
        "lang", "word", "kind", "grounds", listed_word, "uses", "evidence"
    )


def _count_context_pairs(classified_df: DataFrame) -> DataFrame:
    """Count token-context pairs as ``n``. A ``context`` is the next token with its class, or a tone (null class)."""
    net_sentiment = col("positives") - col("negatives")
    posts = with_column_evaluated_once(classified_df, "balance", net_sentiment).select(
        "lang", "tokens", "classes", "balance"
    )
    position = col("position")
    word_class = col("classes")[position]
    is_positive, is_negative = (
        word_class.isin(*POLARITIES[polarity]).cast("int") for polarity in SIDES
    )
    next_token_context = get("tokens", position + 1), get("classes", position + 1)
    tone_context = tone(col("balance") - is_positive + is_negative), lit(None).cast(
        "int"
    )
    occurrences = posts.select("*", posexplode("tokens").alias("position", "word"))
    contexts = stack(lit(2), *next_token_context, *tone_context).alias(
        "context", "context_class"
    )
    pairs = occurrences.select("lang", "word", word_class.alias("word_class"), contexts)
    return (
        pairs.dropna(subset="context")
        .groupBy(*pairs.columns)
        .agg(count("*").alias("n"))
    )


def _count_word_contexts(pair_counts: DataFrame) -> DataFrame:
    """Return the count ``n`` per word, class and context, emitting adjacent token pairs in both directions."""
    is_bigram = col("context_class").isNotNull()
    forward_cols = (
        "word",
        "word_class",
        when(is_bigram, "next").otherwise("tone"),
        "context",
    )
    backward_cols = "context", "context_class", when(is_bigram, "previous"), "word"
    stacked_cols = stack(lit(2), *forward_cols, *backward_cols).alias(
        "word", "word_class", "slot", "context"
    )
    return pair_counts.select("lang", stacked_cols, "n").filter(
        col("slot").isNotNull() & (col("word") != "")
    )


def _compute_list_evidence(contexts: DataFrame) -> DataFrame:
    """Return each word's frequency (``uses``) and one evidence column per kind of word list."""
    count_cols_by_kind = {
        kind: when(col("word_class") == value, col("n")).otherwise(0)
        for kind, value in KINDS.items()
    }
    context_keys = ["lang", "slot", "context"]
    kind_counts = contexts.withColumns(count_cols_by_kind).select(
        *context_keys, col("n").alias("total"), *KINDS
    )
    context_totals = materialize(
        sum_by_key(kind_counts.withColumn("words", lit(1)), context_keys)
    )
    priors = context_totals.groupBy("lang", "slot").agg(
        F.sum("total").alias("slot_total"),
        *((F.sum(kind) / F.sum("total")).alias(f"usual_{kind}") for kind in KINDS),
    )

    def log_likelihood_ratio(kind: str) -> Column:
        """Compute leave-one-out evidence, excluding the word's own occurrences from both contexts and priors."""
        prior = col(f"usual_{kind}")
        other_word_count = col("total") - col("n")
        ratio = try_divide(
            col(kind) + _SMOOTHING * prior, (other_word_count + _SMOOTHING) * prior
        )
        prior_correction = 1 - F.sum(
            when(col("slot") == "tone", col("n") / col("slot_total"))
        )
        return coalesce(
            F.sum(col("n") * log(ratio)) + F.sum("n") * log(prior_correction), lit(0.0)
        ).alias(kind)

    # Safe to broadcast: priors has three rows per supported language.
    joined = long_tail_join(contexts, context_totals, context_keys, "words").join(
        broadcast(priors), ["lang", "slot"]
    )
    frequency = F.sum(when(col("slot") == "tone", col("n"))).alias("uses")
    word_scores = joined.groupBy("lang", "word", "word_class").agg(
        frequency, *map(log_likelihood_ratio, KINDS)
    )
    best_alternative = {
        kind: greatest(lit(0.0), *(other for other in KINDS if other != kind))
        for kind in KINDS
    }
    return word_scores.withColumns(
        {kind: F.round(col(kind) - best_alternative[kind], 2) for kind in KINDS}
    )


def _find_spelling_variants(
    words: DataFrame, lexicon: Lexicon, evidence_df: DataFrame
) -> DataFrame:
    """Find the best ``listed_word`` within one edit or transposition, for each word and polarity.

    Such words become equal after deleting at most one letter from each, so joining on their deletion variants
    (symmetric delete) avoids comparing every word with every lexicon entry.
    """
    entries = lexicon.entries.filter(
        col("kind").isin(*SIDES) & ~has_delimiter(col("word"))
    ).distinct()
    targets = entries.join(evidence_df, ["lang", "word"], "left").select(
        "lang", "kind", "word", "uses", _normalize_word("word")
    )
    targets = targets.toDF(
        "lang", "kind", "listed_word", "listed_uses", "target"
    ).filter(col("target") != "")
    targets, metrics = materialize_with_metrics(
        targets, longest=F.max(length("target"))
    )

    collapsed_forms = array(
        *(
            regexp_replace(_normalize_word("word"), r"(.)\1{2,}+", replacement)
            for replacement in ("$1", "$1$1")
        )
    )
    normalized_words = words.select(
        "lang", "word", explode(array_distinct(collapsed_forms)).alias("reading")
    )
    normalized_words = normalized_words.filter(
        length("reading") <= (metrics["longest"] or 0) + 1
    )
    candidate_pairs = lookup_join(
        _explode_deletion_variants(normalized_words, "reading"),
        _explode_deletion_variants(targets, "target"),
        ["lang", "form"],
    )

    is_variant = (col("reading") == col("target")).alias("is_variant")
    is_transposition = sort_array(split("reading", "")) == sort_array(
        split("target", "")
    )
    is_typo = (length("target") >= _MIN_TYPO_LENGTH) & (
        (levenshtein("reading", "target") == 1) | is_transposition
    )
    best_match = F.max(struct(is_variant, "listed_uses", "listed_word")).alias("best")
    matches = (
        candidate_pairs.filter(is_variant | is_typo)
        .groupBy("lang", "word", "kind")
        .agg(best_match)
    )
    return matches.select("lang", "word", "kind", "best.*")


def _normalize_word(column: str) -> Column:
    """Lowercase a word and strip its accents and non-alphanumeric characters."""
    return translate(
        regexp_replace(lower(column), r"\P{javaLetterOrDigit}", ""),
        _ACCENTED,
        _UNACCENTED,
    )


def _explode_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Emit one row per ``form``: the word itself and, if long enough for typo matching, each one-letter deletion."""
    past_end_position = length(column) + 1
    exploded = df.withColumn(
        "cut",
        explode(
            sequence(
                when(past_end_position > _MIN_TYPO_LENGTH, 1).otherwise(
                    past_end_position
                ),
                past_end_position,
            )
        ),
    )
    return exploded.withColumn("form", overlay(column, lit(""), "cut", 1)).drop("cut")

"""Tests for the ML components, evaluated on held-out data or synthetic posts with a known structure."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, expr

from hearsay import Dataset, Lexicon
from hearsay.learning import queries
from hearsay.learning.classifier import HOLDOUT_MODULUS, classify_posts, train
from hearsay.learning.ratings import (
    labelled_posts,
    labels,
    word_polarity,
    write_learned_lists,
)
from hearsay.learning.similarity import similar_words
from hearsay.learning.topics import MISCELLANEOUS, complaint_topics
from hearsay.sources import schemas
from hearsay.sources.word_lists import read_word_lists
from tests import awkward
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.rows import create_df, post, create_posts_df


def create_ratings_df(spark, verdicts: dict[int, str]):
    return create_df(
        spark,
        schemas.POST_RATINGS,
        [(post_id, post_id, 1, verdict) for post_id, verdict in verdicts.items()],
    )


def test_learned_word_lists_round_trip(spark, tmp_path, lexicon):
    posts_df = create_posts_df(
        spark,
        [post(n, "the lovely phone" if n < 3 else "the dire phone") for n in range(6)],
    )
    ratings_df = create_ratings_df(
        spark, {n: "positive" if n < 3 else "negative" for n in range(6)}
    )
    write_learned_lists(
        word_polarity(labelled_posts(posts_df, ratings_df, lexicon)),
        f"{tmp_path}/lists",
    )
    loaded_df = read_word_lists(spark, f"{tmp_path}/lists")
    assert collect_sorted_rows(loaded_df) == [
        ("en", "negative", "dire"),
        ("en", "positive", "lovely"),
    ]


@pytest.mark.parametrize(
    "swap",
    [{}, {"positive": "negative", "negative": "positive"}],
    ids=["as rated", "swapped"],
)
def test_classifier_beats_majority_class_baseline_on_holdout(
    spark, sample_dir, tmp_path, swap
):
    dataset = Dataset(spark, sample_dir)
    ratings_df = dataset.table("post_ratings").replace(swap, subset="verdict")
    result = classify_posts(
        dataset.posts, ratings_df, dataset.lexicon, str(tmp_path / "model")
    )

    labelled_rows = result.predictions.join(labels(ratings_df), "post_id").collect()
    [(majority_label, _)] = Counter(
        row.label for row in labelled_rows if row.role == "train"
    ).most_common(1)
    test_rows = [row for row in labelled_rows if row.role == "test"]
    assert result.accuracy == pytest.approx(
        sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    )
    assert (
        result.accuracy
        >= sum(row.label == majority_label for row in test_rows) / len(test_rows) + 0.2
    )
    assert result.predictions.count() == dataset.scored_posts.count()
    assert json.loads((tmp_path / "model" / "accuracy.json").read_text())[
        "test_posts"
    ] == len(test_rows)


def test_classifier_learns_negation_and_ignores_test_labels(spark, tmp_path, lexicon):
    examples = [
        ("good phone", "positive"),
        ("not good phone", "negative"),
        ("bad phone", "negative"),
        ("a", "neutral"),
    ]
    posts_df = create_posts_df(spark, [post(n, examples[n % 4][0]) for n in range(200)])
    verdicts = {n: examples[n % 4][1] for n in range(200)}
    result = classify_posts(
        posts_df, create_ratings_df(spark, verdicts), lexicon, str(tmp_path / "first")
    )
    assert (result.accuracy, result.word_list_accuracy) == (1.0, 0.75)

    verdicts |= dict.fromkeys(range(0, 200, HOLDOUT_MODULUS), "neutral")
    relabelled_result = classify_posts(
        posts_df, create_ratings_df(spark, verdicts), lexicon, str(tmp_path / "second")
    )
    assert_results_equal(relabelled_result.predictions, result.predictions)


@pytest.mark.parametrize(
    ("rated", "verdict"),
    [
        ({5: "negative"}, "neutral"),
        ({1: "neutral"}, "neutral"),
        ({1: "negative"}, "negative"),
    ],
)
def test_classifier_handles_empty_or_single_class_training_set(
    spark, tmp_path, lexicon, rated, verdict
):
    posts_df = create_posts_df(
        spark, [post(1, "good"), post(2, ""), post(3, "?!"), post(5, "unseen")]
    )
    result = classify_posts(
        posts_df, create_ratings_df(spark, rated), lexicon, str(tmp_path / "model")
    )
    assert (
        collect_sorted_rows(result.predictions.select("predicted")) == [(verdict,)] * 4
    )


def test_classifier_vocabulary_keeps_all_shared_terms_in_capped_sample(spark, lexicon):
    posts_df = create_posts_df(spark, [post(n, f"w{n // 2}") for n in range(2_000)])
    labelled_df = lexicon.score(posts_df).withColumn(
        "label", expr("if(post_id < 500, 'positive', 'negative')")
    )
    full_vocab, sampled_vocab = (
        train(labelled_df, limit).stages[0].vocabulary for limit in (2_000, 100)
    )
    assert {f"en w{n}" for n in range(1_000)} <= set(full_vocab) and len(
        sampled_vocab
    ) < 50


def test_complaint_topics_recovers_synthetic_themes(spark, phone_campaign, lexicon):
    rng = random.Random(1)
    themes = {
        90: ["battery", "charge", "drain"],
        60: ["screen", "glass", "crack"],
        30: ["parcel", "late", "courier"],
    }
    filler_words = ["today", "really", "people", "thing"]
    texts = [
        f"bad phone {' '.join(rng.sample(words, 2))}"
        for size, words in themes.items()
        for _ in range(size)
    ]
    texts += ["bad phone"] * 3 + ["good phone"] * 100 + ["weather"] * 700
    posts = [
        post(post_id, f"{text} {filler_words[post_id % 4]}")
        for post_id, text in enumerate(texts)
    ]
    posts += [post(-1, "awful phone")]
    topics = (
        complaint_topics(create_posts_df(spark, posts * 2), phone_campaign, lexicon)
        .orderBy("theme")
        .collect()
    )

    assert sum(row.posts for row in topics) == 184
    assert topics[0].theme == MISCELLANEOUS and topics[0].posts <= 4
    assert [(row.posts, sorted(row.leading_words[:3])) for row in topics[1:]] == [
        (pytest.approx(size, abs=3), sorted(words)) for size, words in themes.items()
    ]


def test_most_sample_complaints_are_assigned_a_theme(spark, sample_dir):
    themes = queries.complaint_topics(spark, sample_dir).collect()
    complaint_count = (
        Dataset(spark, sample_dir).campaign_scores.filter("score < 0").count()
    )
    assert sum(row.posts for row in themes) == complaint_count
    assert (
        sum(row.posts for row in themes if row.theme == MISCELLANEOUS)
        < 0.15 * complaint_count
    )
    assert all(row.leading_words for row in themes if row.theme != MISCELLANEOUS)


def test_calibrated_reputation_weights_scores_by_human_ratings(spark, tmp_path):
    texts = ["good phone"] * 6 + ["bad phone"] * 2
    verdicts = {
        0: "positive",
        1: "positive",
        2: "positive",
        3: "neutral",
        6: "negative",
        7: "neutral",
    }
    tables = {
        "posts": [post(post_id, text) for post_id, text in enumerate(texts)],
        "post_ratings": [
            (post_id, post_id, 1, verdict) for post_id, verdict in verdicts.items()
        ],
        "campaigns": [("c1", "en", "phone")],
        "lexicon": awkward.LEXICON,
    }
    [shares] = collect_sorted_rows(
        queries.calibrated_reputation(spark, awkward.write_tables(tmp_path, tables))
    )
    assert shares == (
        "c1",
        8,
        pytest.approx(6 / 8 * 3 / 4),
        pytest.approx(2 / 8 * 1 / 2),
    )


def test_similar_words_finds_variants_and_typos(spark, lexicon):
    # "awfol" is also one edit from a lexicon word, but that word never appears in the posts, so a typo is unlikely.
    texts = ["great"] * 20 + [
        "graet",
        "grat",
        "greeeeat",
        "gooooood",
        "¡áwful…",
        "awfol",
        "phone",
        "x" * 5000,
    ]
    posts = [post(n, text) for n, text in enumerate(texts)] + [
        post(-n, "a b c d") for n in range(1, 20)
    ]
    similar_df = similar_words(create_posts_df(spark, posts), lexicon)
    assert set(
        collect_sorted_rows(similar_df.select("word", "kind", "listed_word", "grounds"))
    ) == {
        ("graet", "positive", "great", "slip"),
        ("grat", "positive", "great", "slip"),
        ("greeeeat", "positive", "great", "variant"),
        ("gooooood", "positive", "good", "variant"),
        ("¡áwful…", "negative", "awful", "variant"),
    }


def test_similar_words_recovers_polarity_of_held_out_entries(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    is_held_out = (col("kind") != "stop") & (crc32("word") % 5 == 0)
    similar_df = similar_words(
        dataset.posts, Lexicon(dataset.table("lexicon").filter(~is_held_out))
    )
    held_out = {
        (row.lang, row.word): row.kind
        for row in dataset.table("lexicon").filter(is_held_out).collect()
    }
    usage_matches = similar_df.filter(col("grounds").contains("usage")).collect()
    is_correct = [
        row.kind == held_out[row.lang, row.word]
        for row in usage_matches
        if (row.lang, row.word) in held_out
    ]
    assert len(is_correct) >= 10
    assert sum(is_correct) >= 0.9 * len(is_correct)

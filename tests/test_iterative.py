"""Tests for queries with no SQL equivalent, using Python reference implementations on edge-case and sample data."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from hearsay import catalog
from hearsay.analytics.queries import author_influence
from hearsay.curation.queries import polarity_propagation
from hearsay.learning.calibration import (
    CALIBRATION_SCHEMA,
    apply_calibration,
    expected_ratings,
)
from hearsay.learning.queries import score_calibration
from tests.compare import collect_sorted_rows, run_sql
from tests.rows import create_df


def get_sql_records(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, catalog.sql_for(name)).to_pylist()


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_author_influence_matches_pagerank(spark, data_dir):
    posts = [
        row
        for row in get_sql_records(data_dir, "distinct_posts")
        if row["author_id"] is not None
    ]
    author_by_post = {row["post_id"]: row["author_id"] for row in posts}
    edges = {author: Counter() for author in author_by_post.values()}
    for row in posts:
        targets = (
            author_by_post.get(row[column])
            for column in ("reply_to_id", "repost_of_id")
        )
        edges[row["author_id"]].update(
            target for target in targets if target not in (None, row["author_id"])
        )
    ranks = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(20):
        contributions = dict.fromkeys(
            edges,
            sum(ranks[author] for author in edges if not edges[author]) / len(edges),
        )
        for author, targets in edges.items():
            for target, weight in targets.items():
                contributions[target] += ranks[author] * weight / targets.total()
        ranks = {
            author: 0.15 / len(edges) + 0.85 * value
            for author, value in contributions.items()
        }
    reputation_sql = "-- uses: scored_posts\nSELECT author_id, round(avg(cents)) / 100 FROM scored_posts GROUP BY ALL\n"
    reputations = dict(
        collect_sorted_rows(
            run_sql(data_dir, catalog.resolve_sql_dependencies(reputation_sql))
        )
    )

    result = author_influence(spark, data_dir).collect()
    assert {row.author_id: row.influence for row in result} == pytest.approx(
        ranks, rel=1e-10
    )
    assert all(row.reputation == reputations.get(row.author_id) for row in result)


def test_polarity_propagation(spark, data_dir):
    original_post_ids = {
        row["post_id"]
        for row in get_sql_records(data_dir, "distinct_posts")
        if row["repost_of_id"] is None
    }
    words_by_post, posts_by_word, word_polarity = defaultdict(set), defaultdict(set), {}
    for token in get_sql_records(data_dir, "kept_tokens"):
        if token["word"] and token["post_id"] in original_post_ids:
            word = token["lang"], token["word"]
            words_by_post[token["post_id"]].add(word)
            word_polarity[word] = (
                0.5 + (token["is_positive"] - token["is_negative"]) / 2
            )
            if token["is_neutral"]:
                posts_by_word[word].add(token["post_id"])
    for _ in range(10):
        post_polarity = {
            post_id: fmean(word_polarity[word] for word in words)
            for post_id, words in words_by_post.items()
        }
        word_polarity |= {
            word: fmean(post_polarity[post_id] for post_id in posts)
            for word, posts in posts_by_word.items()
        }
    expected = {
        (*word, len(posts)): word_polarity[word]
        for word, posts in posts_by_word.items()
        if len(posts) >= 3
    }

    result = {
        (row.lang, row.word, row.posts): row.leaning
        for row in polarity_propagation(spark, data_dir).collect()
    }
    assert result == pytest.approx(expected, rel=1e-10)


def test_score_calibration(spark, data_dir):
    def fit_isotonic(groups: list[list[str]], label: str) -> list[float]:
        """Fit an isotonic regression to each group's rate of ``label``, using the max-min formula over intervals."""
        label_counts = [group.count(label) for group in groups]
        sizes = [len(group) for group in groups]
        indices = range(len(groups))
        rates = {
            (a, b): sum(label_counts[a : b + 1]) / sum(sizes[a : b + 1])
            for a in indices
            for b in indices[a:]
        }
        return [
            max(min(rates[a, b] for b in indices[i:]) for a in indices[: i + 1])
            for i in indices
        ]

    labels = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        get_sql_records(data_dir, "labelled_posts"), key=lambda row: row["score"]
    ):
        labels[row["lang"]][row["score"]].append(row["label"])
    expected = {}
    for lang, by_score in labels.items():
        groups = list(by_score.values())
        fits = zip(
            fit_isotonic(groups, "positive"),
            reversed(fit_isotonic(groups[::-1], "negative")),
        )
        expected |= {
            (lang, score, len(by_score[score])): pytest.approx(fit)
            for score, fit in zip(by_score, fits)
        }

    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(score_calibration(spark, data_dir))
    } == expected


def test_calibration_applies_to_unseen_scores(spark):
    calibration_df = create_df(
        spark, CALIBRATION_SCHEMA, [("en", 0.0, 1, 0.2, 0.7), ("en", 50.0, 1, 0.9, 0.1)]
    )
    scored_df = create_df(
        spark,
        "lang string, score double",
        [("en", -9.0), ("en", 49.0), ("en", 300.0), ("fr", 1.0)],
    )
    probabilities_df = apply_calibration(scored_df, calibration_df).select(
        "score", "p_positive"
    )
    assert dict(collect_sorted_rows(probabilities_df)) == {
        -9.0: 0.2,
        49.0: 0.2,
        300.0: 0.9,
        1.0: None,
    }
    ratings_df = expected_ratings(
        scored_df.withColumn("campaign_id", lit("c")), calibration_df
    )
    assert collect_sorted_rows(ratings_df) == [
        ("c", 4, pytest.approx(1.3 / 3), pytest.approx(1.5 / 3))
    ]

"""Tests for post filtering, scoring and reporting against hand-computed results."""

import pytest
from pyspark.sql.functions import col

from hearsay import Campaigns, Dataset, Lexicon, MissingWordList, report, score_posts
from hearsay.operators.reports import report_json
from hearsay.operators.scoring import campaign_posts
from hearsay.sources import schemas
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.rows import at, create_df, post, create_posts_df

# Synthetic test cases: (text, positive word count, negative word count, neutral word count, score).
CASES = [
    ("Good phone", 1, 0, 1, 50.0),
    ("love love", 2, 0, 0, 100.0),
    ("the phone is good today really", 1, 0, 3, 33.33),
    ("good great love phone", 3, 0, 1, 300.0),
    ("bad phone", 0, 1, 1, -50.0),
    ("awful!", 0, 1, 0, -100.0),
    ("bad awful phone screen battery", 0, 2, 3, -66.67),
    ("good bad phone", 1, 1, 1, 0.0),
    ("good good bad phone", 2, 1, 1, 200.0),
    ("@bob good", 1, 0, 2, 50.0),
    ("#good", 1, 0, 1, 50.0),
    ("good\nphone", 0, 0, 1, 0.0),
    ("good http://x.test/a\nbad", 1, 0, 0, 100.0),
    ("good\U0001f600phone", 0, 0, 1, 0.0),
    ("good❤️phone", 1, 0, 1, 50.0),
    ("“good”", 0, 0, 2, 0.0),
    ("", 0, 0, 1, 0.0),
    ("?!", 0, 0, 0, 0.0),
    ("not good", 1, 0, 0, 100.0),
    ("sick good", 2, 1, 0, 100.0),
    ("well done", 0, 0, 2, 0.0),
    ("up", 0, 0, 0, 0.0),
    ("https://x.test/a", 0, 0, 1, 0.0),
    ("good " * 23 + "x " * 160, 23, 0, 160, 14.37),
]


@pytest.fixture(scope="module")
def scored_cases(spark, lexicon):
    posts = [
        post(post_id, case[0], 5 * post_id)
        for post_id, case in enumerate(CASES, start=1)
    ]
    return score_posts(create_posts_df(spark, posts * 2), lexicon)


def tracked_post_ids(spark, campaigns: Campaigns, posts: list[dict]) -> list[int]:
    return sorted(
        row.post_id
        for row in campaign_posts(create_posts_df(spark, posts), campaigns).collect()
    )


def test_word_counts_and_scores_match_expected(scored_cases):
    scores_df = scored_cases.orderBy("post_id").select(
        "text", "positives", "negatives", "neutrals", "score"
    )
    assert [tuple(row) for row in scores_df.collect()] == CASES


def test_report_serializes_to_json(scored_cases):
    assert report(scored_cases).select(report_json()).first()[0] == (
        '{"top5Pos":[{"good":35},{"love":3},{"great":1},{"sick":1}],"top5Neg":[{"bad":4},{"awful":2},{"sick":1}],'
        '"evaluation":38.79,"startDate":"2024-01-01-00-00","stopDate":"2024-01-01-00-02"}'
    )


def test_report_handles_empty_input(scored_cases):
    json_text = report(scored_cases.limit(0)).select(report_json()).first()[0]
    assert (
        json_text
        == '{"top5Pos":[],"top5Neg":[],"evaluation":null,"startDate":null,"stopDate":null}'
    )


def test_report_breaks_ties_by_code_point(spark):
    words = ["\U0001f600", "￮", "é", "z", "a", "Z"]
    scored_df = create_df(
        spark,
        schemas.SCORED_POSTS,
        [{"ts": at(0), "positive_words": words, "score": 1.0}],
    )
    assert [item.word for item in report(scored_df).first().top_positive] == [
        "Z",
        "a",
        "z",
        "é",
        "￮",
    ]
    assert len(report(scored_df, top=2).first().top_positive) == 2
    with pytest.raises(ValueError, match="at least 1"):
        report(scored_df, top=0)


def test_scoring_uses_language_specific_word_lists(spark, lexicon):
    posts = [
        post(1, "good"),
        post(2, "good", lang="fr"),
        post(3, "O serviço é ÓTIMO", lang="pt"),
    ]
    posts += [post(4, "good", lang="EN"), post(5, "good", lang=None), post(6, None)]
    scored_df = score_posts(create_posts_df(spark, posts), lexicon)
    assert collect_sorted_rows(scored_df.select("post_id", "score")) == [
        (1, 100.0),
        (2, -100.0),
        (3, 50.0),
    ]


def test_swapping_lexicon_polarity_negates_scores(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    swapped = Lexicon(
        dataset.table("lexicon").replace(
            {"positive": "negative", "negative": "positive"}, subset="kind"
        )
    )
    negated_df = dataset.scored_posts.select(
        "post_id", (0 - col("score")).alias("score")
    )
    assert_results_equal(
        score_posts(dataset.posts, swapped).select("post_id", "score"), negated_df
    )


@pytest.mark.parametrize(
    ("keywords", "expected"),
    [
        ("phone", [1, 2, 3]),
        (" #PHONE ,,", [1, 2, 3]),
        ("screen phone", [2]),
        ("écran,phones", [4]),
        (" , ?!", [1, 2, 3, 4, 5]),
    ],
)
def test_campaign_filters_posts_by_keywords(spark, keywords, expected):
    texts = [
        "My Phone!",
        "phone\nscreen",
        "http://x.test/phone",
        "phones ecran",
        "",
        None,
    ]
    posts = [post(post_id, text) for post_id, text in enumerate(texts, start=1)]
    assert (
        tracked_post_ids(spark, Campaigns.single(spark, "c", "en", keywords), posts)
        == expected
    )


@pytest.mark.parametrize(
    ("requested", "expected"),
    [("fr", [2]), ("en", [1]), ("FR", [1]), ("de", [1]), ("", [1])],
)
def test_unsupported_language_falls_back_to_english(spark, requested, expected):
    posts = [
        post(post_id, "phone", lang=lang)
        for post_id, lang in enumerate(["en", "fr", "FR", "de", None], start=1)
    ]
    assert (
        tracked_post_ids(spark, Campaigns.single(spark, "c", requested, "phone"), posts)
        == expected
    )


def test_keywords_and_language_must_match_same_campaign_row(spark):
    campaigns = Campaigns(
        create_df(
            spark, schemas.CAMPAIGNS, [("c", "en", "phone"), ("c", "fr", "écran")]
        )
    )
    assert tracked_post_ids(
        spark, campaigns, [post(1, "écran"), post(2, "écran", lang="fr")]
    ) == [2]


def test_handles_empty_campaigns_and_empty_lexicon(spark):
    assert (
        tracked_post_ids(
            spark,
            Campaigns(create_df(spark, schemas.CAMPAIGNS, [])),
            [post(1, "phone")],
        )
        == []
    )
    scored_df = score_posts(
        create_posts_df(spark, [post(1, "good phone")]),
        Lexicon(create_df(spark, schemas.LEXICON, [])),
    )
    assert collect_sorted_rows(scored_df.select("neutrals", "score")) == [(2, 0.0)]


def test_missing_word_list_or_argument_raises(spark, lexicon):
    with pytest.raises(MissingWordList, match="en/negative, fr/negative"):
        Lexicon(lexicon.entries.filter("kind != 'negative'")).require(["en", "fr"])
    with pytest.raises(ValueError, match="needs an id"):
        Campaigns.single(spark, "c", "en", None)

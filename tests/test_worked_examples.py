"""Test analytics queries on seven posts against hand-calculated expected results."""

from datetime import date

import pytest

from hearsay import catalog
from hearsay.analytics.reputation import document_reports
from hearsay.sources import schemas
from tests import awkward
from tests.compare import collect_sorted_rows
from tests.rows import at, create_df, post, write

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
TWO_DAYS = 2 * 86_400
COMPLAINT = "bad bad phone shop #sale"

# Campaign a matches posts 1, 2, 3, 4 and 7, which score 50, -66.67, 0, 50 and 0. Campaign b matches 2 and 5 (300).
TABLES = {
    "campaigns": [("a", "en", "phone,tablet"), ("b", "en", "shop")],
    "lexicon": [
        ("en", "stop", "the"),
        ("en", "positive", "good"),
        ("en", "positive", "well done"),
        ("en", "negative", "bad"),
    ],
    "lexicon_edits": [(1, at(0), "en", "negative", "phone", True)],
    "posts": [
        post(1, "good phone", 0, author_id=1, followers=10),
        post(2, COMPLAINT, 10, author_id=2, followers=30),
        post(2, COMPLAINT, 10, author_id=2, followers=30),
        post(3, "the tablet phone", 20, author_id=1, followers=20),
        post(4, "good phone", 30, repost_of_id=1),
        post(5, "good good good shop", TWO_DAYS, author_id=1, followers=40),
        post(6, "phone", 40, lang="de", author_id=3, followers=7, repost_of_id=1),
        post(7, "good bad tablet well-done", TWO_DAYS + 5, author_id=2),
    ],
    "store_writes": [
        write(n, "a2024010200000007", score=score)
        for n, score in enumerate(["30.0", "10.0", "10.0"])
    ],
}

EXPECTED = {
    "daily_reputation": [
        ("a", MONDAY, 4, 8.33, 4, 8.33, None),
        ("a", TUESDAY, 1, 10, 5, 8.67, 1.67),
        ("a", WEDNESDAY, 1, 0, 6, 7.22, -10),
        ("b", MONDAY, 1, -66.67, 1, -66.67, None),
        ("b", TUESDAY, 0, None, 1, -66.67, None),
        ("b", WEDNESDAY, 1, 300, 2, 116.67, None),
    ],
    "reputation_rollup": [
        ("campaign_lang_day", "a", "en", MONDAY, 4, 4, 2, 1, 1, 8.33),
        ("campaign_lang_day", "a", "en", WEDNESDAY, 1, 1, 0, 0, 1, 0),
        ("campaign_lang_day", "b", "en", MONDAY, 1, 1, 0, 1, 0, -66.67),
        ("campaign_lang_day", "b", "en", WEDNESDAY, 1, 1, 1, 0, 0, 300),
        ("campaign_lang", "a", "en", None, 5, 5, 2, 1, 2, 6.67),
        ("campaign_lang", "b", "en", None, 2, 2, 1, 1, 0, 116.67),
        ("campaign", "a", None, None, 5, 5, 2, 1, 2, 6.67),
        ("campaign", "b", None, None, 2, 2, 1, 1, 0, 116.67),
        ("lang", None, "en", None, 7, 6, 3, 2, 2, 38.09),
        ("all", None, None, None, 7, 6, 3, 2, 2, 38.09),
    ],
    "share_of_voice": [
        ("en", MONDAY, "a", 4, 1, 0.25, 1),
        ("en", MONDAY, "b", 1, 0.25, -1, 2),
        ("en", WEDNESDAY, "a", 1, 0.5, 0, 1),
        ("en", WEDNESDAY, "b", 1, 0.5, 1, 1),
    ],
    "score_distribution": [
        ("a", 5, -66.67, -66.67, 0, 50, 50, 0, 6.67, 6.67),
        ("b", 2, -66.67, -66.67, -66.67, 300, 300, 1, 116.67, 16.67),
    ],
    "extreme_posts": [
        ("a", MONDAY, "positive", 1, 1, 1, 50, "good phone"),
        ("a", MONDAY, "negative", 1, 2, 2, -66.67, COMPLAINT),
        ("b", MONDAY, "negative", 1, 2, 2, -66.67, COMPLAINT),
        ("b", WEDNESDAY, "positive", 1, 5, 1, 300, "good good good shop"),
    ],
    "language_mix": [
        ("a", "en", 5, 5, 5 / 6),
        ("a", "de", 1, 0, 1 / 6),
        ("b", "en", 2, 2, 1),
    ],
    "keyword_reputation": [
        ("a", "phone", 4, 3, 8.33),
        ("a", "tablet", 2, 1, 0),
        ("b", "shop", 2, 2, 116.67),
    ],
    "weighted_reputation": [
        ("a", 5, 2, 6.67, -4.17, -4.17, -25, 0.4),
        ("b", 2, 2, 116.67, 116.67, 116.67, 142.86, 0.5),
    ],
    "critics_and_advocates": [
        ("a", "advocate", 1, 1, 2, 1, 25, 20),
        ("a", "critic", 1, 2, 2, -1, -33.34, 30),
        ("b", "advocate", 1, 1, 1, 1, 300, 40),
        ("b", "critic", 1, 2, 1, -1, -66.67, 30),
    ],
    "campaign_overlap": [("a", "b", 1, 2, 1)],
    "hashtag_reputation": [
        ("a", "sale", 1, 1, at(10), -66.67),
        ("b", "sale", 1, 1, at(10), -66.67),
    ],
    "opinion_pairs": [("a", "positive", "good", "phone", 2, 2)],
    "repost_spread": [(1, 50, 2, 1, 7, at(30), at(40))],
    "key_collision_loss": [("a", 3, 2, 1, 1, 20, 10)],
    "lexicon_coverage": [
        ("en", MONDAY, 4, 1, 0, 12, 1, 4, 4, 4 / 11),
        ("en", WEDNESDAY, 2, 0, 1, 9, 0, 5, 4, 5 / 9),
    ],
    "phrase_matches": [(7, "positive", "well done", 1)],
    "word_influence": [
        ("a", "en", "good", 3, 3, -25),
        ("a", "en", "bad", 2, 2, 18.334),
        ("b", "en", "good", 1, 1, -150),
        ("b", "en", "bad", 1, 1, 33.335),
    ],
    "lexicon_edit_impact": [
        ("a", "en", 5, 0, 4, 0, 6.67, -40),
        ("b", "en", 2, 0, 1, 0, 116.67, 75),
    ],
}


def round_floats(rows: list[tuple]) -> set[tuple]:
    return {
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    actual = collect_sorted_rows(
        catalog.queries()[name](spark, awkward.write_tables(tmp_path, TABLES))
    )
    assert round_floats(actual) == round_floats(EXPECTED[name]) and len(actual) == len(
        EXPECTED[name]
    )


def test_document_reports(spark, lexicon):
    long_review = "the phone " * 2_000 + "good " * 500
    documents = [
        (1, long_review, "en"),
        (2, "Bad, bad good shop", "en"),
        (3, None, "en"),
        (4, "nul", "fr"),
    ]
    reports_df = document_reports(
        create_df(spark, schemas.DOCUMENTS, [*documents, (5, "bad", "es")]),
        lexicon,
        ["en", "fr"],
    )
    assert collect_sorted_rows(reports_df) == [
        ("en", 2, [{"word": "good", "n": 501}], [{"word": "bad", "n": 2}], -87.5),
        ("fr", 1, [], [{"word": "nul", "n": 1}], -100.0),
    ]

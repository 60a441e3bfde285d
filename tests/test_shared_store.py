"""Tests for streaming jobs that share a store, and for plain feeds with only language and text columns."""

import json
import re
from datetime import date
from functools import partial

import pytest

from hearsay import Campaigns, Dataset, MissingWordList, catalog
from hearsay.jobs.retention import expire
from hearsay.jobs.shared_store import SharedStore
from hearsay.plans.shaping import run_concurrently
from hearsay.sources import schemas
from hearsay.sources.table import Table
from tests import awkward
from tests.compare import collect_sorted_rows
from tests.rows import FileStreamSource, at, create_df, post

DAY = 86_400
POST_BURST = [("en", "bad phone")] * 9 + [
    ("en", "good phone"),
    ("en", None),
    (None, "bad phone"),
]


def test_jobs_can_run_concurrently_and_restart(spark, tmp_path, lexicon):
    source = FileStreamSource(spark, tmp_path)
    shared = SharedStore(spark, f"{tmp_path}/shared", lexicon)
    posts = source.add(
        [
            post(1, "good phone"),
            post(2, "bad phone shop"),
            post(2, "bad phone shop"),
            post(3, "shop"),
        ]
    )
    campaign_configs = [("a", "en", "phone"), ("a", "de", "shop"), ("b", "en", "shop")]
    jobs = [
        shared.launch(Campaigns.single(spark, *config)) for config in campaign_configs
    ]
    run_concurrently(spark, *(partial(job.drain, posts) for job in jobs))
    expected = [("a", 1), ("a", 2), ("a", 3), ("b", 2), ("b", 3)]
    assert (
        collect_sorted_rows(shared.store.read().select("campaign_id", "post_id"))
        == expected
    )
    first_report_df = shared.report()

    jobs[2].drain(source.add([post(3, "shop"), post(4, "phone shop")]))
    assert collect_sorted_rows(
        shared.store.read().select("campaign_id", "post_id")
    ) == [*expected, ("b", 4)]
    shared.backfill(str(source.folder), Campaigns.single(spark, "a", "en", "good"))
    assert collect_sorted_rows(
        shared.store.read().select("campaign_id", "post_id")
    ) == [("a", 1), ("b", 2), ("b", 3), ("b", 4)]

    [(row_count, campaign_count, json_text)] = shared.report().collect()
    assert (row_count, campaign_count, json_text) == (
        4,
        2,
        (tmp_path / "shared" / "report.json").read_text(),
    )
    assert collect_sorted_rows(first_report_df.drop("report")) == [(5, 2)]


def test_report_and_counts_scan_store_once(
    spark, tmp_path, phone_campaign, lexicon, monkeypatch
):
    shared = SharedStore(spark, f"{tmp_path}/shared", lexicon)
    shared.launch(phone_campaign).drain(
        FileStreamSource(spark, tmp_path).add([post(1, "good phone")])
    )
    scanned_parts, original_scan = [], Table._scan

    def record_scan(table, parts, *args, **kwargs):
        scanned_parts.extend(parts)
        return original_scan(table, parts, *args, **kwargs)

    monkeypatch.setattr(Table, "_scan", record_scan)
    assert collect_sorted_rows(shared.report().drop("report")) == [(1, 1)]
    assert len(scanned_parts) == 1


def test_distinct_campaign_count_handles_duplicate_blank_and_expired_rows(
    spark, tmp_path, lexicon
):
    shared = SharedStore(spark, str(tmp_path), lexicon)
    assert collect_sorted_rows(shared.report().drop("report")) == [(0, 0)]

    campaign_days = [
        ("old", 0),
        ("both", 0),
        ("both", 1),
        ("", 1),
        (None, 0),
        (None, 1),
    ]
    rows = [
        {"campaign_id": campaign_id, "post_id": day, "ts": at(day * DAY)}
        for campaign_id, day in campaign_days
    ]
    rows.append(
        {
            "campaign_id": "both",
            "post_id": 2,
            "ts": at(0),
            "positive_words": ["good"],
            "score": 100.0,
        }
    )
    for _ in range(2):
        shared.store.append(create_df(spark, schemas.CAMPAIGN_SCORES, rows))
    [report_before] = collect_sorted_rows(shared.report())
    assert report_before[:2] == (7, 3)
    for cutoff in (date(2024, 1, 2), date(2024, 1, 3)):
        expire(shared.store, cutoff)
        assert collect_sorted_rows(shared.report()) == [report_before]


def test_subsequent_launches_validate_word_lists_without_rereading(spark, tmp_path):
    entries = [entry for entry in awkward.LEXICON if entry[:2] != ("pt", "stop")]
    lexicon = Dataset(
        spark, awkward.write_tables(tmp_path, {"lexicon": entries})
    ).lexicon
    shared = SharedStore(spark, f"{tmp_path}/shared", lexicon)
    shared.launch(Campaigns.single(spark, "a", "en", "phone"))
    (tmp_path / "lexicon.parquet").write_bytes(
        b"unreadable"
    )  # Corrupt the file so that any reread fails.
    shared.launch(Campaigns.single(spark, "a", "fr", "phone"))
    with pytest.raises(MissingWordList, match="lists: pt/stop$"):
        shared.launch(Campaigns.single(spark, "a", "pt", "phone"))


def test_launch_and_backfill_filter_posts_by_campaign_language(
    spark, tmp_path, lexicon, written_plans
):
    source = FileStreamSource(spark, tmp_path)
    shared = SharedStore(spark, f"{tmp_path}/shared", lexicon)
    posts = [
        post(post_id, "phone", lang=lang)
        for post_id, lang in enumerate(["en", "fr", "es", "de", "EN", "", None])
    ]
    campaigns = Campaigns(
        create_df(spark, schemas.CAMPAIGNS, [("a", "de", "phone"), ("b", "fr", "")])
    )
    job = shared.launch(campaigns)
    filtered_df = job.plan(create_df(spark, schemas.POSTS, posts))
    assert collect_sorted_rows(filtered_df) == [
        (0, at(0), "en", "phone"),
        (1, at(0), "fr", "phone"),
    ]

    expected = [("a", 0), ("b", 1)]
    assert (
        collect_sorted_rows(
            job.drain(source.add(posts * 2)).read().select("campaign_id", "post_id")
        )
        == expected
    )
    shared.backfill(str(source.folder), campaigns)
    assert (
        collect_sorted_rows(shared.store.read().select("campaign_id", "post_id"))
        == expected
    )
    assert "IN (en,fr)" in written_plans[-1]


def test_launch_and_backfill_write_no_rows_without_campaigns(spark, tmp_path, lexicon):
    source = FileStreamSource(spark, tmp_path)
    shared = SharedStore(spark, f"{tmp_path}/shared", lexicon)
    campaigns = Dataset(
        spark, awkward.write_tables(tmp_path, {"campaigns": []})
    ).campaigns
    shared.launch(campaigns).drain(source.add([post(1, "phone")]))
    shared.backfill(str(source.folder), campaigns)
    assert collect_sorted_rows(shared.report().drop("report")) == [(0, 0)]


def test_plain_feed_counts_all_identical_rows_across_restarts(
    spark, tmp_path, phone_campaign, lexicon
):
    source = FileStreamSource(spark, tmp_path, schemas.PLAIN_POSTS)
    shared = SharedStore(spark, f"{tmp_path}/shared", lexicon)
    for rows, burst_count in ((POST_BURST, 1), ([], 1), (POST_BURST, 2)):
        shared.launch(phone_campaign).drain(source.add(rows))
        [(row_count, _, json_text)] = shared.report().collect()
        report = json.loads(json_text)
        assert (row_count, report["evaluation"], report["top5Neg"]) == (
            10 * burst_count,
            -40.0,
            [{"bad": 9 * burst_count}],
        )


def test_plain_feed_shuffles_only_before_scoring(
    spark, tmp_path, phone_campaign, lexicon, written_plans
):
    posts = FileStreamSource(spark, tmp_path, schemas.PLAIN_POSTS).add(POST_BURST * 10)
    stored_df = (
        SharedStore(spark, f"{tmp_path}/shared", lexicon)
        .launch(phone_campaign)
        .drain(posts)
        .read()
    )
    [plan] = written_plans
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and all(
        "text#" in columns and "_words#" not in columns for columns in shuffle_inputs
    )
    assert (stored_df.count(), len(stored_df.inputFiles())) == (100, 1)


@pytest.mark.parametrize(
    ("schema", "praised"),
    [
        (schemas.PLAIN_POSTS, 3),
        (f"post_id long, {schemas.PLAIN_POSTS}", 1),
        (schemas.POSTS, 1),
    ],
)
def test_deduplicates_only_rows_with_same_post_id(
    spark, tmp_path, lexicon, schema, praised
):
    edge_cases = [post(2, ""), post(3, "?!"), post(4, None), post(5, "good", lang=None)]
    posts = FileStreamSource(spark, tmp_path, schema).add(
        [post(1, "good phone")] * 3 + [post(None, "bad phone")] * 2 + edge_cases
    )
    job = SharedStore(spark, f"{tmp_path}/shared", lexicon).launch(
        Campaigns.single(spark, "all", "en", "")
    )
    stored_rows = collect_sorted_rows(
        job.drain(posts).read().select("score", "neutral_words")
    )
    assert (
        sorted(stored_rows)
        == [(-50.0, ["phone"])] * 2
        + [(0.0, []), (0.0, [""])]
        + [(50.0, ["phone"])] * praised
    )


def test_plain_feed_report_ignores_ids_and_lists_campaigns_without_posts(
    spark, tmp_path
):
    tables = {
        "posts": [post(1, text, lang=lang) for lang, text in POST_BURST],
        "campaigns": [
            ("a", "en", "phone"),
            ("a", "de", "phone"),
            ("b", "en", "tablet"),
        ],
        "lexicon": awkward.LEXICON,
    }
    assert collect_sorted_rows(
        catalog.queries()["plain_feed_report"](
            spark, awkward.write_tables(tmp_path, tables)
        )
    ) == [
        ("a", 10, [{"word": "good", "n": 1}], [{"word": "bad", "n": 9}], -40.0),
        ("b", 0, [], [], None),
    ]

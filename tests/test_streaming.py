"""Streaming results are independent of input order, micro-batch boundaries and failure timing."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hearsay import Campaigns, Dataset, Lexicon, MissingWordList, catalog
from hearsay.dataset import TABLES
from hearsay.plans.limits import INLINE_WORDS
from hearsay.session import temporary_settings
from hearsay.sources import schemas
from hearsay.sources.table import Table
from hearsay.streaming.bursts import NegativeBursts
from hearsay.streaming.feed import FeedIngest, WithdrawableScores
from hearsay.streaming.people import AuthorSentimentFlips, ComplaintReplies
from hearsay.streaming.reports import IncrementalReport, RunningReport
from hearsay.streaming.stores import KeyedScoreStream, ScoreStream, UpsertStream
from hearsay.streaming.windows import (
    ClosedWindows,
    LatestPreview,
    SlidingReputation,
    WindowCounts,
)
from tests import awkward
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.rows import FileStreamSource, at, create_df, post, write

# Maps each reference SQL query name to (job class, source table, additional inputs).
CAMPAIGNS_AND_LEXICON = ("campaigns", "lexicon")
JOBS = {
    "stream_scores": (ScoreStream, "posts", CAMPAIGNS_AND_LEXICON),
    "stream_keyed_store": (KeyedScoreStream, "posts", CAMPAIGNS_AND_LEXICON),
    "latest_preview": (LatestPreview, "posts", ("campaigns",)),
    "stream_window_counts": (WindowCounts, "posts", CAMPAIGNS_AND_LEXICON),
    "stream_sliding_reputation": (SlidingReputation, "posts", CAMPAIGNS_AND_LEXICON),
    "stream_running_report": (RunningReport, "posts", CAMPAIGNS_AND_LEXICON),
    "stream_negative_bursts": (NegativeBursts, "posts", CAMPAIGNS_AND_LEXICON),
    "stream_complaint_replies": (ComplaintReplies, "posts", CAMPAIGNS_AND_LEXICON),
    "stream_author_turns": (AuthorSentimentFlips, "posts", CAMPAIGNS_AND_LEXICON),
    "feed_ingest": (FeedIngest, "feed_lines", ()),
    "feed_deletions": (WithdrawableScores, "feed_lines", CAMPAIGNS_AND_LEXICON),
    "store_upsert": (UpsertStream, "store_writes", ()),
    "report_incremental": (IncrementalReport, "store_writes", ()),
}

# These jobs also run with a low inline limit, to cover word and keyword lists too large to inline.
LONG_LISTS = [
    "stream_sliding_reputation",
    "stream_running_report",
    "stream_author_turns",
]
DAY = 86_400


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def job(spark, tmp_path, phone_campaign, lexicon):
    return lambda job_type, **options: job_type(
        spark, str(tmp_path / "job"), phone_campaign, lexicon, **options
    )


@pytest.fixture(scope="class")
def troubled_runs(request, spark, awkward_dir, tmp_path_factory):
    """Run each job on shuffled rows in three batches, injecting a failure after every commit in the second batch."""
    original_publish = Table._publish

    def publish_and_fail(table, added, removed, batch):
        original_publish(table, added, removed, batch)
        if batch and batch.number == 1:
            raise ConnectionError("simulated failure")

    def run_with_restarts(name: str, inline_words: int, work_dir: Path):
        job_type, source_table, input_names = JOBS[name]
        dataset = Dataset(spark.newSession(), awkward_dir)
        dataset.spark.conf.set(INLINE_WORDS.key, inline_words)
        source = FileStreamSource(dataset.spark, work_dir, TABLES[source_table])
        rows = awkward.tables()[source_table]
        failure_count = 0
        for batch_index in range(3):
            source.add(rows[batch_index::3])
            while True:
                stream_job = job_type(
                    dataset.spark,
                    str(work_dir / "job"),
                    *(getattr(dataset, name) for name in input_names),
                )
                try:
                    stream_job.drain(source.stream)
                    break
                except StreamingQueryException as error:
                    assert "simulated failure" in str(error)
                    failure_count += 1
            if batch_index == 1:
                stream_job.tidy()
        return stream_job.read().toArrow(), failure_count

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    cases = [(case["name"], case["inline_words"]) for case in selected_params]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        os.cpu_count()
    ) as pool:
        patch.setattr(Table, "_publish", publish_and_fail)
        yield {
            case: pool.submit(
                run_with_restarts, *case, tmp_path_factory.mktemp(case[0])
            )
            for case in cases
        }


class TestRecovery:
    @pytest.mark.parametrize(
        ("name", "inline_words"),
        [(name, INLINE_WORDS.default) for name in JOBS]
        + [(name, 3) for name in LONG_LISTS],
    )
    def test_no_rows_are_lost_or_duplicated(
        self, troubled_runs, awkward_dir, name, inline_words
    ):
        result, failure_count = troubled_runs[name, inline_words].result()
        expected = run_sql(awkward_dir, catalog.sql_for(name))
        assert failure_count > 0
        assert_results_equal(result.select(expected.column_names), expected)


def test_score_stream_stays_active_during_table_maintenance(job, inbox, tmp_path):
    scoring_job = job(ScoreStream)
    query = scoring_job.start(inbox.stream, "100 milliseconds")
    try:
        for post_id in (1, 2):
            inbox.add([post(post_id, "good phone"), post(1, "good phone")])
            query.processAllAvailable()
            scoring_job.tidy(retention=timedelta())
            assert query.isActive and scoring_job.read().count() == post_id
        assert len(list(tmp_path.glob("job/scores/**/*.parquet"))) == 1
    finally:
        query.stop()


def test_run_performs_maintenance_until_stream_stops(spark, job, inbox, monkeypatch):
    scoring_job = job(ScoreStream)

    def stop_after_first_write():
        if scoring_job.read().count():
            spark.streams.active[0].stop()

    monkeypatch.setattr(scoring_job, "tidy", stop_after_first_write)
    scoring_job.run(
        inbox.add([post(1, "good phone")]),
        "100 milliseconds",
        upkeep=timedelta(seconds=1),
    )
    assert not spark.streams.active and collect_sorted_rows(
        scoring_job.read().select("score")
    ) == [(50.0,)]


def test_batches_run_with_adaptive_execution(job, inbox, monkeypatch):
    scoring_job, batch_configs = job(ScoreStream), []
    monkeypatch.setattr(
        scoring_job,
        "take",
        lambda batch_df, _: batch_configs.append(batch_df.sparkSession.conf.getAll),
    )
    scoring_job.drain(inbox.add([post(1, "phone")]))
    assert batch_configs[0].get("spark.sql.adaptive.enabled", "true") == "true"


def test_score_stream_fails_to_start_when_word_list_is_missing(
    spark, tmp_path, inbox, phone_campaign, lexicon
):
    incomplete_lexicon = Lexicon(lexicon.entries.filter("kind != 'negative'"))
    with pytest.raises(MissingWordList, match="en/negative$"):
        ScoreStream(spark, str(tmp_path), phone_campaign, incomplete_lexicon).start(
            inbox.stream
        )


def test_score_stream_deduplicates_without_state_store(job, inbox, tmp_path):
    scoring_job = job(ScoreStream).drain(inbox.add([post(1, "phone", 10**6)] * 5_000))
    scoring_job.drain(inbox.add([post(1, "phone", 10**6), post(2, "phone", 0)]))
    assert collect_sorted_rows(scoring_job.read().select("post_id")) == [(1,), (2,)]
    assert scoring_job.store.table.read_unmerged().count() == 3 and not list(
        tmp_path.rglob("state")
    )


def test_deduplicates_posts_without_timestamps_but_not_posts_without_ids(job, inbox):
    posts = [{"lang": "en", "text": "bad phone"}] * 3 + [
        {"post_id": 1, "lang": "en", "text": "good phone"}
    ] * 2
    for expected in ((4, -25.0), (7, -35.71)):
        assert collect_sorted_rows(
            job(RunningReport)
            .drain(inbox.add(posts))
            .read()
            .select("posts", "evaluation")
        ) == [expected]


def test_new_campaign_backfills_without_double_counting_existing_campaign(
    spark, tmp_path, inbox, job, lexicon
):
    job(SlidingReputation).drain(inbox.add([post(1, "good phone shop")]))
    campaigns = Campaigns(
        create_df(
            spark, schemas.CAMPAIGNS, [("c1", "en", "phone"), ("c2", "en", "shop")]
        )
    )
    reputation_df = (
        SlidingReputation(spark, str(tmp_path / "job"), campaigns, lexicon)
        .drain(inbox.stream)
        .read()
    )
    assert (
        collect_sorted_rows(reputation_df.select("campaign_id", "posts"))
        == [("c1", 1)] * 4 + [("c2", 1)] * 4
    )


@pytest.mark.parametrize(
    "job_type",
    [NegativeBursts, ComplaintReplies, WindowCounts, ScoreStream, IncrementalReport],
)
def test_small_batch_does_not_read_or_rewrite_other_day_partitions(
    spark, tmp_path, job, job_type
):
    def make_rows(day: int, seconds: range) -> list[dict]:
        if job_type is IncrementalReport:
            return [
                write(
                    s,
                    f"c12024010{day + 1}1200{s:02}07",
                    negative_words="bad",
                    score="-50.0",
                )
                for s in seconds
            ]
        time_offsets = [day * DAY + DAY // 2 + second for second in seconds]
        return [
            post(n, "bad phone", n, author_id=n, reply_to_id=n - 1)
            for n in time_offsets
        ]

    source = FileStreamSource(
        spark,
        tmp_path,
        schemas.STORE_WRITES if job_type is IncrementalReport else schemas.POSTS,
    )
    stream_job = (
        job_type(spark, str(tmp_path / "job"))
        if job_type is IncrementalReport
        else job(job_type)
    )
    initial_rows = collect_sorted_rows(
        stream_job.drain(
            source.add([row for day in range(9) for row in make_rows(day, range(6))])
        ).read()
    )
    other_partition_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("job/**/day=2024-01-0[1-8]/**/*.parquet")
    }
    for file in other_partition_files:
        file.write_bytes(b"made unreadable for the test")
    stream_job.drain(source.add(make_rows(8, range(5, 7))))
    assert (
        set(tmp_path.glob("job/**/day=2024-01-0[1-8]/**/*.parquet"))
        == other_partition_files.keys()
        != set()
    )
    for file, content in other_partition_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(stream_job.read()) != initial_rows


def test_repost_is_not_a_complaint_even_if_empty_token_is_negative(
    spark, tmp_path, inbox, phone_campaign, lexicon
):
    extended_lexicon = Lexicon(
        lexicon.entries.union(
            create_df(spark, schemas.LEXICON, [("en", "negative", "")])
        )
    )
    posts = [
        post(1, "bad phone"),
        post(2, "good phone", 5, repost_of_id=9, reply_to_id=1),
    ]
    complaints_job = ComplaintReplies(
        spark, str(tmp_path / "job"), phone_campaign, extended_lexicon
    ).drain(inbox.add(posts))
    assert collect_sorted_rows(complaints_job.read()) == [("c1", 1, -50.0, 1, 2, 5_000)]


def test_preview_keeps_current_window_until_newer_window_has_posts(
    spark, tmp_path, inbox, phone_campaign
):
    def run_batch(*posts):
        preview_job = LatestPreview(
            spark, str(tmp_path / "job"), phone_campaign, size=2
        )
        return collect_sorted_rows(
            preview_job.drain(inbox.add(list(posts))).read().select("posts", "preview")
        )

    suffix = "-2024-01-01-00:01:00/////"
    assert run_batch(post(2, "Phone B", 31), post(3, "Phone C", 32)) == [
        (2, f"phone b{suffix}phone c{suffix}")
    ]
    assert run_batch(
        post(1, "Phone A", 30), post(4, "phone", 29), post(5, "x", 99)
    ) == [(3, f"phone a{suffix}phone b{suffix}")]
    assert run_batch(post(6, "phone\n!", 60)) == [
        (1, "phone\n!-2024-01-01-00:01:30/////")
    ]


def test_preview_scans_cached_batch_at_most_once_per_plan(
    spark, tmp_path, inbox, phone_campaign, written_plans
):
    LatestPreview(spark, str(tmp_path / "job"), phone_campaign).drain(
        inbox.add([post(1, "phone")])
    )
    assert max(plan.count(") InMemoryTableScan") for plan in written_plans) == 1


def test_preview_deduplicates_replays_and_is_unchanged_by_empty_batches(
    spark, tmp_path, inbox
):
    campaigns = Campaigns(
        create_df(spark, schemas.CAMPAIGNS, [("", "en", ""), (None, "en", "")])
    )

    def run_batch(*posts):
        return collect_sorted_rows(
            LatestPreview(spark, str(tmp_path / "job"), campaigns)
            .drain(inbox.add(list(posts)))
            .read()
        )

    suffix = "-2024-01-01-00:00:30/////"
    expected = [("", at(0), 4, f"a{suffix}{suffix}b{suffix}b{suffix}")]
    assert run_batch() == []
    assert (
        run_batch(
            post(1, "A"),
            post(1, "A"),
            post(2, "", 1),
            post(None, "B", 2),
            post(None, "B", 2),
        )
        == expected
    )
    assert (
        run_batch(post(1, "A"), post(3, None, 40), post(4, "C", 40, lang=None))
        == expected
    )
    assert run_batch() == expected


def test_late_rows_go_to_a_side_table(job, inbox):
    posts = [
        post(1, "good phone", 29, arrived_at=at(60)),
        post(2, "bad phone", 0, arrived_at=at(60.000001)),
    ]
    counts_job = job(WindowCounts).drain(inbox.add(posts))
    assert collect_sorted_rows(counts_job.read()) == [("c1", at(0), at(30), 1, 1, 50.0)]
    assert collect_sorted_rows(counts_job.late.read().select("post_id", "score")) == [
        (2, -50.0)
    ]


def test_late_post_merges_two_bursts(job, inbox):
    def run_batch(*seconds):
        posts = [
            post(second, "bad phone", second, author_id=second % 2)
            for second in seconds
        ]
        bursts_df = job(NegativeBursts, min_posts=2).drain(inbox.add(posts)).read()
        return collect_sorted_rows(bursts_df.select("first_ts", "posts", "authors"))

    assert set(run_batch(0, 2, 600, 602)) == {(at(0), 2, 1), (at(600), 2, 1)}
    assert run_batch(301) == [(at(0), 5, 2)]


def test_author_is_removed_from_flips_when_sentiment_reverts(job, inbox):
    def run_batch(*opinions):
        posts = [
            post(second, f"{word} phone", second, author_id=9)
            for second, word in opinions
        ]
        return collect_sorted_rows(
            job(AuthorSentimentFlips)
            .drain(inbox.add(posts))
            .read()
            .select("turn", "opinions")
        )

    assert run_batch((1, "bad"), (2, "good")) == [("won", 2)]
    assert run_batch((3, "bad")) == []
    assert run_batch((0, "good")) == [("lost", 4)]


def test_deleted_posts_stay_excluded_and_are_purged_by_compaction(spark, tmp_path, job):
    # Synthetic feed lines.
    post_template = (
        '{"id": %d, "text": "good phone", "lang": "en", "timestamp_ms": "5"}'
    )
    delete_template = '{"delete": {"status": {"id": %d}}}'
    source = FileStreamSource(spark, tmp_path, schemas.FEED_LINES)
    scoring_job = job(WithdrawableScores)
    scoring_job.drain(
        source.add(
            [
                (5, at(0), post_template % 1),
                (6, at(0), delete_template % 2),
                (7, at(0), post_template % 3),
            ]
        )
    )
    scoring_job.drain(
        source.add(
            [
                (8, at(0), delete_template % 1),
                (1, at(0), post_template % 1),
                (2, at(0), post_template % 2),
            ]
        )
    )
    assert collect_sorted_rows(scoring_job.read().select("post_id")) == [(3,)]
    assert collect_sorted_rows(scoring_job.withdrawn.read().select("post_id")) == [
        (1,),
        (2,),
    ]
    scoring_job.scores.compact()
    assert collect_sorted_rows(
        scoring_job.scores.read_unmerged()
        .filter("positive_words is not null")
        .select("post_id")
    ) == [(3,)]


def test_malformed_lines_are_quarantined_with_a_reason(spark, tmp_path):
    # Synthetic feed lines, deliberately malformed.
    expected_reasons = {
        '{"id": 1, "text": "cut': "not one complete JSON object",
        '{"limit": {"track": 1}} {}': "not one complete JSON object",
        '{"warning": {}}': "unknown message",
        '{"id": "1", "text": "a", "timestamp_ms": "5"}': "id is not a 64-bit integer",
        '{"id": 1, "text": 2, "timestamp_ms": "5"}': "text is not a string",
        '{"id": 1, "text": "a", "timestamp_ms": 5}': "timestamp_ms is not a string of 1 to 13 digits",
    }
    lines = [
        (line_number, at(0), payload)
        for line_number, payload in enumerate(
            [*expected_reasons, " ", '{"limit": {"track": 1}}']
        )
    ]
    ingest_job = FeedIngest(spark, str(tmp_path / "job")).drain(
        FileStreamSource(spark, tmp_path, schemas.FEED_LINES).add(lines)
    )
    assert (
        dict(
            collect_sorted_rows(
                ingest_job.quarantine.read().select("payload", "reason")
            )
        )
        == expected_reasons
    )


def test_deletion_aware_scores_rejects_directory_used_by_other_campaigns(
    spark, tmp_path, job, lexicon
):
    job(WithdrawableScores).drain(
        FileStreamSource(spark, tmp_path, schemas.FEED_LINES).add([])
    )
    with pytest.raises(FileExistsError):
        WithdrawableScores(
            spark,
            str(tmp_path / "job"),
            Campaigns.single(spark, "c2", "en", "shop"),
            lexicon,
        )


@pytest.mark.parametrize("inline_words", [INLINE_WORDS.default, 0])
def test_every_post_is_counted_in_an_open_or_closed_window_or_as_late(
    spark, tmp_path, inbox, inline_words
):
    windows_job = ClosedWindows(
        spark, str(tmp_path / "job"), Campaigns.single(spark, "c1", "en", "phone")
    )

    def run_batch(*seconds):
        windows_df = windows_job.drain(
            inbox.add([post(int(second), "phone", second) for second in seconds])
        ).read()
        return {
            start: tuple(metrics)
            for _, start, _, *metrics in collect_sorted_rows(windows_df)
        }

    with temporary_settings(spark, {INLINE_WORDS.key: str(inline_words)}):
        assert run_batch(0, 29.999, 30) == {at(0): (2, 0, False), at(30): (1, 0, False)}
        assert run_batch(10, 30, 90) == {
            at(0): (3, 0, True),
            at(30): (1, 0, True),
            at(90): (1, 0, False),
        }
        assert run_batch(5, 10, 91) == {
            at(0): (3, 1, True),
            at(30): (1, 0, True),
            at(90): (2, 0, False),
        }
    assert collect_sorted_rows(windows_job.late.read().select("post_id")) == [(5,)]

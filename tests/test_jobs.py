"""Tests for batch job outputs and rerun behavior."""

import json
from datetime import date, timedelta

import pytest

from hearsay import Campaigns, Dataset, Lexicon, MissingWordList, catalog
from hearsay.jobs.backfill import backfill
from hearsay.jobs.feed_report import feed_to_reports
from hearsay.jobs.report import report_store
from hearsay.jobs.upkeep import compact_keyed_store, import_keyed_store, rescore_history
from hearsay.jobs.word_lists import load_word_lists, publish_edited_lists
from hearsay.sources import schemas
from hearsay.sources.files import Folder
from hearsay.sources.stores import KeyedStore, ScoredStore
from hearsay.sources.table import leftovers
from hearsay.sources.word_lists import write_word_lists
from tests import awkward
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.rows import FileStreamSource, at, create_df, post, write

DAY = 86_400


def stop(*_arguments, **_options):
    raise InterruptedError


def test_report_counts_skipped_cells_and_overwrites_output(spark, tmp_path):
    writes = [
        write(1, "a", positive_words="overwritten", score="bad"),
        write(
            2,
            "a",
            positive_words=",été,été",
            score="50.0",
            date_stamp="2024-02-30-10-00",
        ),
        write(3, "b", negative_words=None, score="12,5"),
    ]
    awkward.write_tables(tmp_path, {"store_writes": writes})
    store_path = f"{tmp_path}/store_writes.parquet"
    output_path = tmp_path / "report.json"
    output_path.write_text("an older and much longer report " * 20)
    result = report_store(spark, store_path, str(output_path))
    assert result.skipped == {
        "date_stamp": 1,
        "positive_words": 0,
        "negative_words": 1,
        "score": 1,
    }
    assert output_path.read_text(encoding="utf-8") == result.text
    assert result.text.startswith(
        '{"top5Pos":[{"été":2}],"top5Neg":[],"evaluation":50.0,'
    )
    for arguments in (("", str(output_path)), (store_path, "")):
        with pytest.raises(ValueError, match="the report needs"):
            report_store(spark, *arguments)


def test_backfill_overwrites_only_selected_campaigns_and_days(
    spark, tmp_path, phone_campaign, lexicon
):
    posts = [
        post(1, "phone", DAY - 0.000001),
        post(2, "phone shop", DAY),
        post(3, "phone", 2 * DAY),
    ]
    paths = f"{awkward.write_tables(tmp_path, {'posts': posts})}/posts.parquet", str(
        tmp_path / "store"
    )
    store = backfill(spark, *paths, phone_campaign, lexicon)
    first_day_files = store.read(["2024-01-01"]).inputFiles()

    backfill(
        spark,
        *paths,
        Campaigns.single(spark, "c2", "en", "shop"),
        lexicon,
        date(2024, 1, 2),
        date(2024, 1, 2),
    )
    assert collect_sorted_rows(store.read().select("campaign_id", "post_id")) == [
        ("c1", 1),
        ("c1", 2),
        ("c1", 3),
        ("c2", 2),
    ]
    backfill(
        spark,
        *paths,
        Campaigns.single(spark, "c1", "en", "tablet"),
        lexicon,
        first_day=date(2024, 1, 2),
    )
    assert collect_sorted_rows(store.read().select("campaign_id", "post_id")) == [
        ("c1", 1),
        ("c2", 2),
    ]
    assert store.read(["2024-01-01"]).inputFiles() == first_day_files


def test_feed_to_reports_scores_only_changed_days(
    spark, tmp_path, phone_campaign, lexicon
):
    # Synthetic feed lines.
    template = '{"id": %d, "text": "good phone", "lang": "en", "timestamp_ms": "%d"}'
    source = FileStreamSource(spark, tmp_path, schemas.FEED_LINES)
    store = ScoredStore(spark, f"{tmp_path}/job/scores")

    def run_batch(*lines, batch_lexicon=lexicon):
        stream = source.add(
            [
                (line_id, at(0), template % (post_id, day * DAY * 1000))
                for line_id, post_id, day in lines
            ]
        )
        [(_, post_count, report_json)] = feed_to_reports(
            stream, f"{tmp_path}/job", phone_campaign, batch_lexicon
        ).collect()
        return (
            post_count,
            json.loads(report_json)["evaluation"],
            set(store.read().inputFiles()),
        )

    *_, initial_files = run_batch((10, 1, 0), (11, 2**50, 1), (12, 2**51, 2))
    assert run_batch() == (3, 50.0, initial_files) and len(initial_files) == 3
    post_count, _, files = run_batch((5, 2**50, 3), (13, 2**52, 3))
    assert (post_count, len(files & initial_files)) == (4, 2)
    assert store.table.divisions() == ["1970-01-01", "1970-01-03", "1970-01-04"]
    assert run_batch(batch_lexicon=Lexicon(lexicon.entries.filter("word != 'good'")))[
        :2
    ] == (4, 0.0)


def test_feed_to_reports_recovers_from_interruption_between_stages(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    arguments = data.stream("feed_lines"), str(tmp_path), data.campaigns, data.lexicon
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("hearsay.operators.reports.tally", stop)
        feed_to_reports(*arguments)
    expected = run_sql(awkward_dir, catalog.sql_for("feed_to_report"))
    for _ in range(2):
        assert_results_equal(feed_to_reports(*arguments), expected)
        reports = [
            path.read_text(encoding="utf-8").removesuffix("\n")
            for path in tmp_path.glob("json/*/*.txt")
        ]
        assert sorted(reports) == sorted(expected["report"].to_pylist())


def test_import_is_idempotent_and_stores_or_quarantines_each_key(spark, tmp_path):
    writes = [
        write(1, "a2024010100000007", positive_words=",good"),
        write(2, "b2024010100000007"),
        write(3, "b2024010100000007", score="NaN"),
        write(4, "c2024010100000007", neutral_words=None),
        write(5, "probe"),
    ]
    for _ in range(2):
        result = import_keyed_store(
            create_df(spark, schemas.STORE_WRITES, writes),
            f"{tmp_path}/store",
            f"{tmp_path}/bad",
        )
        assert collect_sorted_rows(result.store.read().drop("row_key")) == [
            ("a", at(0.007), ["", "good"], [], [], 0.0)
        ]
        reasons = dict(
            collect_sorted_rows(result.quarantine.read().select("write_id", "reason"))
        )
        assert reasons == {3: "invalid score", 4: "missing word cell", 5: "invalid key"}


def test_rescoring_skips_rows_with_unknown_or_ambiguous_language(
    spark, tmp_path, lexicon
):
    campaign_rows = [
        ("one", "en", ""),
        ("one", "de", ""),
        ("two", "en", ""),
        ("two", "fr", ""),
    ]
    stored = (["sick", "shop"], ["sick"], ["the", "bad"], 100.0)
    history_df = create_df(
        spark,
        schemas.HISTORY,
        [(name, name, at(0), *stored) for name in ("one", "two", "gone")],
    )
    result = rescore_history(
        history_df,
        str(tmp_path),
        Campaigns(create_df(spark, schemas.CAMPAIGNS, campaign_rows)),
        lexicon,
    )
    rescored = ("one", ["sick"], ["sick", "bad"], ["shop"], -200.0)
    assert collect_sorted_rows(result.store.read().drop("row_key", "ts")) == [
        ("gone", *stored),
        rescored,
        ("two", *stored),
    ]
    assert result.untouched == 2


def test_compaction_recovers_from_interruption_and_keeps_latest_row_per_key(
    spark, awkward_dir, tmp_path
):
    store = KeyedStore(spark, str(tmp_path))
    writes = awkward.tables()["store_writes"]
    for offset in range(3):
        store.append(create_df(spark, schemas.STORE_WRITES, writes[offset::3]))
    expected = run_sql(awkward_dir, catalog.sql_for("latest_by_key"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", stop)
        compact_keyed_store(store)
    assert_results_equal(store.read(), expected)

    [orphan_dir] = leftovers(spark, str(tmp_path), timedelta())
    daily_stats = compact_keyed_store(store, retention=timedelta()).collect()
    data_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if not file.is_relative_to(orphan_dir)
    ]
    assert len(data_files) == sum(day.files_after for day in daily_stats)
    assert sum(day.rows_before for day in daily_stats) == len(writes)
    assert {(day.files_before, day.files_after) for day in daily_stats} == {(3, 1)}
    assert all(
        day.rows_before == day.rows_after
        for day in compact_keyed_store(store).collect()
    )
    assert_results_equal(store.table.read_unmerged().drop("period", "day"), expected)


def test_load_word_lists_requires_all_lists_for_requested_languages(
    spark, tmp_path, lexicon
):
    write_word_lists(
        lexicon.entries.filter("lang != 'pt' or kind != 'stop'"), f"{tmp_path}/lists"
    )
    with pytest.raises(MissingWordList, match="pt/stop"):
        load_word_lists(spark, f"{tmp_path}/lists", f"{tmp_path}/table")
    table = load_word_lists(spark, f"{tmp_path}/lists", f"{tmp_path}/table", ["en"])
    assert ("en", "positive", "good", 2) in collect_sorted_rows(table.read())


def test_load_word_lists_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(MissingWordList, match="en/positive"):
        load_word_lists(spark, str(tmp_path), f"{tmp_path}/table")


def test_applying_lexicon_edits_is_idempotent(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    edited_df = publish_edited_lists(
        data.table("lexicon"), data.table("lexicon_edits"), str(tmp_path)
    ).read()
    assert_results_equal(
        publish_edited_lists(
            edited_df, data.table("lexicon_edits"), str(tmp_path)
        ).read(),
        edited_df,
    )

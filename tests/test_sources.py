"""Tests for persistent tables, ScoredStore, KeyedStore, word-list files and readers."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from hearsay.sources import schemas
from hearsay.sources.feed import parse_lines
from hearsay.sources.files import Folder
from hearsay.sources.readers import (
    read_any_table,
    fill_missing_ids,
    fill_missing_timestamps,
)
from hearsay.sources.stores import KeyedStore, ScoredStore
from hearsay.sources.table import (
    Batch,
    ConcurrentWriteError,
    Table,
    merge_by_sum,
    leftovers,
    get_published_columns,
)
from hearsay.sources.word_lists import (
    read_list_files,
    read_word_lists,
    write_word_lists,
)
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.rows import at, create_df, post, create_posts_df, write

COUNTS_SCHEMA = "key string, n long"
DAY = 86_400
ZERO_RETENTION = timedelta()


def counts(spark, **counts_by_key):
    return create_df(spark, COUNTS_SCHEMA, counts_by_key.items())


def test_batch_append_is_idempotent_per_stream(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, merge=merge_by_sum(["key"]))
    assert (
        not get_published_columns(spark, str(tmp_path))
        and collect_sorted_rows(table.read()) == []
    )
    for batch in (
        Batch("one", 0),
        Batch("one", 0),
        Batch("other", 0),
        Batch("one", 1),
        Batch("one", 0),
    ):
        table.append(counts(spark, a=1), batch)
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(counts(spark, a=1))
    snapshot_df = table.read()
    table.replace(counts(spark, b=2))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(counts(spark, a=1))
    failing_df = spark.range(9).select(
        lit("b").alias("key"), when(col("id") == 8, raise_error("lost")).alias("n")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_clean_up_deletes_only_own_superseded_files_past_retention(spark, tmp_path):
    Table(spark, str(tmp_path), COUNTS_SCHEMA).append(counts(spark, a=1))
    [previous_run_dir] = tmp_path.glob("write=*")
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, merge=merge_by_sum(["key"]))
    for _ in range(3):
        table.append(counts(spark, a=1))
    (tmp_path / "write=under-way").mkdir()
    table.compact()
    table.clean_up()
    assert (
        len(list(tmp_path.glob("write=*"))) == 6
        and leftovers(spark, str(tmp_path)) == []
    )
    table.clean_up(ZERO_RETENTION)
    assert collect_sorted_rows(table.read_unmerged()) == [("a", 4)]
    assert set(leftovers(spark, str(tmp_path), ZERO_RETENTION)) == {
        str(previous_run_dir),
        str(tmp_path / "write=under-way"),
    }


def test_incremental_compaction_skips_already_compacted_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, merge=merge_by_sum(["key"]))
    for _ in range(2):
        table.upsert(counts(spark, a=1))
        table.upsert(counts(spark, a=2))
        table.compact(only_added=True)
    assert (
        collect_sorted_rows(table.read_unmerged()),
        collect_sorted_rows(table.read()),
    ) == ([("a", 3), ("a", 3)], [("a", 6)])


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    def create_files(writer_id: int) -> list[int]:
        folder = Folder(spark, str(tmp_path))
        return [n for n in range(30) if folder.create_text(str(n), str(writer_id))]

    with ThreadPoolExecutor(6) as pool:
        owners = [
            (n, writer_id)
            for writer_id, created in enumerate(pool.map(create_files, range(6)))
            for n in created
        ]
    assert sorted(owners) == [
        (n, int((tmp_path / str(n)).read_text())) for n in range(30)
    ]


@pytest.mark.parametrize("other_change", ["append", "replace"])
def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_replace(
    spark, tmp_path, other_change
):
    table, other_writer = (Table(spark, str(tmp_path), COUNTS_SCHEMA) for _ in range(2))
    table.append(counts(spark, a=1))
    table.append(counts(spark, b=1))

    def inject_concurrent_write(df):
        getattr(other_writer, other_change)(counts(spark, c=1))
        return df

    if other_change == "append":
        table.rewrite(inject_concurrent_write)
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]
    else:
        with pytest.raises(ConcurrentWriteError):
            table.rewrite(inject_concurrent_write)
        assert collect_sorted_rows(table.read()) == [("c", 1)]


def test_scored_store_partitions_edge_case_ids_separately_and_filters_by_campaign(
    spark, tmp_path
):
    ids = ["007", "7", "c1", "C1", "", "a/b=c: é"]
    scores = [
        {"campaign_id": campaign_id, "post_id": day, "ts": at(day * DAY)}
        for campaign_id in ids
        for day in (0, 1)
    ]
    scores_df = create_df(spark, schemas.CAMPAIGN_SCORES, scores)
    store = ScoredStore(spark, str(tmp_path))
    store.append(scores_df)
    store.divide(["2024-01-01"])
    assert_results_equal(store.read(), scores_df)
    assert len(store.read(["2024-01-01"]).inputFiles()) == len(ids)
    assert len(store.read(["2024-01-02"]).inputFiles()) == 1
    assert collect_sorted_rows(
        store.read(campaign_id="7").select("campaign_id", "post_id")
    ) == [("7", 0), ("7", 1)]
    assert [
        path.rpartition("/")[2]
        for path in leftovers(spark, str(tmp_path), ZERO_RETENTION)
    ] == ["day=2024-01-01"]
    assert_results_equal(
        read_any_table(spark, str(tmp_path), schemas.CAMPAIGN_SCORES), scores_df
    )


def test_keyed_store_upsert_keeps_entire_row_with_highest_write_id(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    key = "c12024010100000007"
    for writes in (
        [write(2, key, score=None), write(3, "probe")],
        [write(1, key, score="1.0")],
        [write(3, "probe")],
    ):
        store.upsert(create_df(spark, schemas.STORE_WRITES, writes))
    assert collect_sorted_rows(
        store.read().select("row_key", "score", "neutral_words")
    ) == [(key, None, ""), ("probe", "0.0", "")]
    assert store.table.divisions() == ["2024-01-01", "unknown"]


def test_keyed_store_deduplicates_within_single_append(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path))
    store.append(
        create_df(spark, schemas.STORE_WRITES, [write(1, "probe"), write(2, "probe")])
    )
    assert collect_sorted_rows(store.read().select("write_id")) == [(2,)]
    [append_dir] = tmp_path.glob("write=*")
    store.table.compact()
    assert collect_sorted_rows(store.table.read_unmerged().select("write_id")) == [(2,)]
    assert leftovers(spark, str(tmp_path), ZERO_RETENTION) == [str(append_dir)]


def test_word_lists_round_trip(spark, tmp_path):
    words = ["good", "good", "well done", "fine \t", "Nice", '"a",b', "", "é", "a b"]
    entries = [("en", "positive", word) for word in words] + [("fr", "stop", "le")]
    write_word_lists(
        create_df(spark, schemas.LEXICON, entries + [("en", "stop", "a\nb")]),
        str(tmp_path / "lists"),
    )
    assert_results_equal(
        read_word_lists(spark, str(tmp_path / "lists")),
        create_df(spark, schemas.LEXICON, entries),
    )


def test_read_list_files_accepts_arbitrary_paths(spark, tmp_path):
    (tmp_path / "praise.txt").write_text("good\r\nfine ")
    entries_df = read_list_files(
        spark, {("en", "positive"): str(tmp_path / "praise.txt")}
    )
    assert collect_sorted_rows(entries_df) == [
        ("en", "positive", "fine "),
        ("en", "positive", "good"),
    ]
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_list_files(spark, {("en", "negative"): str(tmp_path / "blame.txt")})


def test_fills_missing_timestamps(spark):
    posts = [
        post(1, "a", 5, ts=None),
        post(2, "a", 6, arrived_at=None),
        post(3, "a", ts=None, arrived_at=None),
    ]
    rows = collect_sorted_rows(
        fill_missing_timestamps(create_posts_df(spark, posts)).select(
            "post_id", "ts", "arrived_at"
        )
    )
    assert rows[:2] == [(1, at(5), at(5)), (2, at(6), at(6))]
    assert rows[2][1] == rows[2][2] > at(DAY)


def test_identical_posts_with_missing_ids_get_unique_ids(spark):
    posts_df = create_posts_df(spark, [post(None, "a"), post(None, "a"), post(7, "a")])
    ids = [
        row.post_id
        for origin in ("here", "there")
        for row in fill_missing_ids(posts_df, origin).collect()
    ]
    assert ids.count(7) == 2 and len({post_id for post_id in ids if post_id < 0}) == 4


def test_parse_lines_tolerates_duplicate_keys_in_unknown_fields(spark):
    # Synthetic feed payloads.
    payloads = [
        '{"id":1,"text":"a","timestamp_ms":"5","user":{"id":7,"x":1,"x":2,"followers_count":3}}',
        '{"delete":{"status":{"id":5,"u":1,"u":2}}}',
        '{"user":[{"id":7}],"reposted_status":"none","id":2,"text":"a","timestamp_ms":"5"}',
        '{"lang":{"x":{"y":1,"y":2},"id":9},"id":3,"text":"a","timestamp_ms":"5","user":{"id":8}}',
    ]
    parsed_df = parse_lines(
        create_df(
            spark,
            schemas.FEED_LINES,
            [(n, at(0), payload) for n, payload in enumerate(payloads)],
        )
    )
    assert collect_sorted_rows(
        parsed_df.select(
            "line_id", "kind", "post_id", "author_id", "followers", "withdrawn_id"
        )
    ) == [
        (0, "post", 1, 7, 3, None),
        (1, "delete", None, None, None, 5),
        (2, "post", 2, None, None, None),
        (3, "post", 3, 8, None, None),
    ]


def test_table_rejects_write_with_mismatched_schema(spark, tmp_path):
    Table(spark, str(tmp_path), COUNTS_SCHEMA).append(counts(spark, a=1))
    with pytest.raises(ValueError, match="another kind of table"):
        Table(spark, str(tmp_path), "key string").replace(counts(spark, a=1))


def test_folder_does_not_delete_or_overwrite_unowned_paths(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(KeyError):
        folder.discard("theirs")
    with pytest.raises(IsADirectoryError):
        folder.overwrite_text("theirs", "text")
    assert folder.create_text("note", "first") and not folder.create_text(
        "note", "second"
    )
    assert (folder.names(), folder.read_text("note")) == (["note", "theirs"], "first")

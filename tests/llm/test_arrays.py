"""Tests for the array helpers that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from hearsay.llm.arrays import distinct, mix64, stable_argsort
from hearsay.llm.hash_tables import HashTable, mappable_path, shard_of, write_shard
from hearsay.llm.parcels import PARCEL_SCHEMA, PARCELS_PER_RUN, Route, pack, unpack
from hearsay.llm.tasks import map_runs, runs
from hearsay.llm.words import Words
from hearsay.session import temporary_settings
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaab\x00é \n\x0b\x1c", max_size=60), max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert list(words.counts) == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(
    st.lists(
        st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_and_distinct_match_numpy(values):
    keys = np.array(values, np.uint64)
    assert list(stable_argsort(keys)) == list(np.argsort(keys, kind="stable"))
    assert list(map(list, distinct(keys))) == list(
        map(list, np.unique(keys, return_inverse=True))
    )


def test_rebatching_preserves_rows_and_respects_target_size():
    texts = ["x" * (n * 37 % 500) for n in range(300)] + [None, "y" * 9_000, ""]
    batches = list(runs(pa.table({"text": texts}).to_batches(70), 2_000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        sum(len(text or "") for text in batch["text"].to_pylist()[:-1]) < 2_000
        for batch in batches
    )


def test_unpack_handles_mixed_integer_widths():
    narrow = np.arange(1_000)
    wide = mix64(np.arange(10)).view(np.int64)
    first = pack([narrow, narrow % 2 == 0], narrow % 3)
    second = pack([wide, wide > 0], np.zeros(10, int))
    assert first["shard"] == [0, 1, 2] and pack([narrow[:0]], narrow[:0])["shard"] == []
    values, flags = unpack(pa.chunked_array([[first["parcel"][0]], second["parcel"]]))
    assert sorted(zip(values, flags)) == sorted(
        [*zip(narrow[::3], narrow[::3] % 2 == 0), *zip(wide, wide > 0)]
    )


def test_multi_stage_shuffle_routes_records_to_correct_shards(spark):
    with temporary_settings(spark, {PARCELS_PER_RUN.key: "4"}):
        route = Route.to(spark, 19)
    assert route.spans == (8, 2, 1)

    def send(batch):
        return route.send([batch["id"].to_numpy()], batch["id"].to_numpy() % 19)

    def receive(shard):
        return {
            "shard": shard["shard"][:1],
            "ids": [np.sort(*unpack(shard["parcel"])).tolist()],
        }

    sent_df = map_runs(spark.range(0, 2_000, numPartitions=5), send, PARCEL_SCHEMA)
    assert sent_df.count() == 5 * 3
    received = route.receive(sent_df, receive, "shard int, ids array<long>").collect()
    assert dict(received) == {
        shard: list(range(shard, 2_000, 19)) for shard in range(19)
    }


def test_hash_table_returns_stored_counts_and_zero_for_missing_keys(tmp_path):
    hashes = np.sort(mix64(np.arange(60_000)))
    counts = np.column_stack(
        [np.arange(60_000) % 700 + 1, np.arange(60_000) % 5 * 2**40]
    )
    is_stored = (np.arange(60_000) % 3 > 0) & (shard_of(hashes, 2) != 1)
    masks = {shard: is_stored & (shard_of(hashes, 2) == shard) for shard in (0, 2, 3)}
    files = {
        shard: write_shard(str(tmp_path), 2, hashes[mask], list(counts[mask].T))
        for shard, mask in masks.items()
    }
    assert (HashTable(2, 2, files).look_up(hashes) == counts * is_stored[:, None]).all()
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 8 * is_stored.sum()


def test_remote_file_is_fetched_once(spark, tmp_path):
    (tmp_path / "shard.tensors").write_bytes(b"first")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    cached_path = mappable_path(remote_fs, "shard.tensors")
    (tmp_path / "shard.tensors").write_bytes(b"second")
    assert (
        mappable_path(remote_fs, "shard.tensors") == cached_path
        and pa.memory_map(cached_path).read() == b"first"
    )

"""Tests that expiring old rows keeps reports exact, frees disk space and is safe to interrupt."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from hearsay.cli import main
from hearsay.jobs.backfill import backfill
from hearsay.jobs.report import report_store
from hearsay.jobs.retention import ExpiredDaysError, all_time_reports, expire
from hearsay.sources import schemas
from hearsay.sources.files import Folder
from hearsay.sources.stores import ScoredStore
from hearsay.sources.table import leftovers
from tests.compare import collect_sorted_rows
from tests.rows import at, create_df

DAY = 86_400
ZERO_RETENTION = timedelta()
SECOND_DAY = date(2024, 1, 2)
THIRD_DAY = date(2024, 1, 3)


def scored(
    campaign_id: str,
    post_id: int,
    seconds: float,
    score: float,
    positive: str = "",
    negative: str = "",
):
    return (
        campaign_id,
        post_id,
        at(seconds),
        "en",
        positive.split(),
        negative.split(),
        [],
        score,
    )


# The word "steady" ranks sixth on each of the first two days, but first overall.
ROWS = [
    scored("a", 1, 0, 100.0, "a b c d e " * 3 + "steady " * 2),
    scored("a", 2, 2 * DAY - 0.000001, 50.0, "f g h i j " * 3 + "steady " * 2),
    scored("a", 3, 2 * DAY, -33.33, negative="bad"),
    scored("a", 4, 2 * DAY + 60, 0.0),
    scored("gone", 1, 0, -50.0, negative="bad bad"),
]
TOP = [{"word": "steady", "n": 4}, *({"word": word, "n": 3} for word in "abcd")]
REPORTS = [
    (
        "a",
        TOP,
        [{"word": "bad", "n": 1}],
        29.17,
        "2024-01-01-00-00",
        "2024-01-03-00-01",
    ),
    (
        "gone",
        [],
        [{"word": "bad", "n": 2}],
        -50.0,
        "2024-01-01-00-00",
        "2024-01-01-00-00",
    ),
]


@pytest.fixture
def store(spark, tmp_path) -> ScoredStore:
    populated_store = ScoredStore(spark, str(tmp_path / "store"))
    populated_store.append(create_df(spark, schemas.CAMPAIGN_SCORES, ROWS))
    return populated_store


def get_retention_counts(
    store: ScoredStore, expected_reports: list[tuple] = REPORTS
) -> list[tuple]:
    """Assert that the reports match, then return (retained rows, expired rows, expired days) for each campaign."""
    rows = collect_sorted_rows(all_time_reports(store))
    assert [(row[0], *row[4:]) for row in rows] == expected_reports
    return [row[1:4] for row in rows]


def days_with_rows_on_disk(base_dir: Path) -> set[str]:
    return {
        path.parent.name.removeprefix("day=")
        for path in base_dir.glob("store/*/day=*/campaign=*")
    }


def test_reports_are_independent_of_expiry_cutoff(spark, store):
    store.append(create_df(spark, schemas.CAMPAIGN_SCORES, ROWS[:1]))
    assert get_retention_counts(store) == [(4, 0, 0), (1, 0, 0)]
    expire(store, SECOND_DAY, ZERO_RETENTION)
    assert get_retention_counts(store) == [(3, 1, 1), (0, 1, 1)]
    for cutoff in (THIRD_DAY, THIRD_DAY, SECOND_DAY):
        expire(store, cutoff, ZERO_RETENTION)
    assert get_retention_counts(store) == [(2, 2, 2), (0, 1, 1)]
    expire(store, date.max, ZERO_RETENTION)
    assert get_retention_counts(store) == [(0, 4, 3), (0, 1, 1)]


def test_only_expired_partitions_are_deleted_after_retention_period(store, tmp_path):
    retained_files = store.read(["2024-01-03"]).inputFiles()
    expire(store, THIRD_DAY)
    assert len(days_with_rows_on_disk(tmp_path)) == 3
    expire(store, THIRD_DAY, ZERO_RETENTION)
    assert days_with_rows_on_disk(tmp_path) == {"2024-01-03"}
    assert store.read().inputFiles() == retained_files


@pytest.mark.parametrize("step", ["create_text", "discard"])
def test_interrupted_expiry_does_not_lose_or_duplicate_rows(
    spark, store, tmp_path, monkeypatch, step
):
    def interrupt(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, step, interrupt)
        expire(store, THIRD_DAY, ZERO_RETENTION)
    reopened_store = ScoredStore.at(spark, str(tmp_path / "store"))
    assert [
        retained + expired
        for retained, expired, _ in get_retention_counts(reopened_store)
    ] == [4, 1]
    expire(reopened_store, THIRD_DAY, ZERO_RETENTION)
    assert get_retention_counts(reopened_store) == [(2, 2, 2), (0, 1, 1)]


def test_late_arriving_row_is_merged_into_expired_day(spark, store):
    expire(store, THIRD_DAY)
    store.append(create_df(spark, schemas.CAMPAIGN_SCORES, [scored("gone", 9, 1, 0.0)]))
    store.table.compact()
    expected_reports = [REPORTS[0], (*REPORTS[1][:3], -25.0, *REPORTS[1][4:])]
    assert get_retention_counts(store, expected_reports)[1] == (1, 1, 1)
    expire(store, THIRD_DAY)
    assert get_retention_counts(store, expected_reports)[1] == (0, 2, 1)


def test_expired_days_reject_partial_backfill_but_allow_full_replace(
    spark, store, tmp_path, phone_campaign, lexicon
):
    expire(store, THIRD_DAY)
    with pytest.raises(ExpiredDaysError, match="2024-01-02 to 2024-01-02"):
        backfill(
            spark,
            f"{tmp_path}/posts",
            f"{tmp_path}/store",
            phone_campaign,
            lexicon,
            first_day=SECOND_DAY,
        )
    store.replace(create_df(spark, schemas.CAMPAIGN_SCORES, ROWS))
    assert get_retention_counts(store) == [(4, 0, 0), (1, 0, 0)]


def test_expire_command_preserves_report_and_lists_orphaned_files(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("hearsay.cli.build_session", lambda _name: spark)
    paths = f"{tmp_path}/store", f"{tmp_path}/report.json"
    report_before = report_store(spark, *paths)
    main(["expire", "--store", paths[0], "--before", "2024-01-03"])
    assert report_store(spark, *paths) == report_before
    assert store.read().count() == 2
    assert [Path(path).name for path in leftovers(spark, paths[0], ZERO_RETENTION)] == [
        "day=2024-01-01",
        "day=2024-01-02",
    ]


def test_folder_discard_rejects_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "other" / "day").mkdir(parents=True)
    folder = Folder(spark, str(tmp_path))
    owned_subfolder = folder.new_subfolder("write=")
    for name in (
        "other",
        "other/day",
        f"{owned_subfolder}/..",
        f"{owned_subfolder}/../other",
        "",
    ):
        with pytest.raises(KeyError):
            folder.discard(name)
    assert (tmp_path / "other" / "day").is_dir()

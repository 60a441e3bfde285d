"""End-to-end CLI tests that use the output of one command as the input of the next."""

import json

import pytest

from hearsay import catalog
from hearsay.cli import main
from hearsay.jobs.report import report_store
from hearsay.sources import schemas
from hearsay.sources.readers import read_any_table
from hearsay.sources.stores import ScoredStore
from hearsay.sources.word_lists import write_word_lists
from tests import awkward
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.rows import post


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("hearsay.cli.build_session", lambda _name: spark)


def test_upserted_writes_import_into_typed_store(spark, awkward_dir, tmp_path):
    main(
        f"upsert --source {awkward_dir}/store_writes.parquet --folder {tmp_path} --once --compact".split()
    )
    main(
        f"import-store --source {tmp_path}/cells --store {tmp_path}/typed --quarantine {tmp_path}/bad".split()
    )
    main(f"divide --store {tmp_path}/typed 2023-12-28".split())
    imported_df = ScoredStore(spark, f"{tmp_path}/typed", schemas.HISTORY).read()
    assert_results_equal(
        imported_df, run_sql(awkward_dir, catalog.sql_for("store_import"))
    )


def test_ingested_posts_can_be_backfilled(spark, awkward_dir, tmp_path):
    input_args = f"--campaigns {awkward_dir}/campaigns.parquet --lexicon {awkward_dir}/lexicon.parquet"
    main(
        f"ingest --source {awkward_dir}/feed_lines.parquet --folder {tmp_path} --once".split()
    )
    main(
        f"backfill --source {tmp_path}/posts --store {tmp_path}/scores {input_args}".split()
    )
    reference_sql = catalog.resolve_sql_dependencies(
        "-- uses: feed_ingest as distinct_posts, scored_store\nFROM scored_store\n"
    )
    assert_results_equal(
        ScoredStore(spark, f"{tmp_path}/scores").read(),
        run_sql(awkward_dir, reference_sql),
    )


def test_backfill_with_three_word_list_files(spark, tmp_path):
    for name, word in {"praise": "bon", "blame": "nul", "skip": "le"}.items():
        (tmp_path / name).write_text(word)
    awkward.write_tables(
        tmp_path, {"posts": [post(1, "le bon nul nul café", lang="fr")]}
    )
    main(
        f"backfill --campaign c --lang fr --keywords café --list-files {tmp_path}/praise {tmp_path}/blame "
        f"{tmp_path}/skip --source {tmp_path}/posts.parquet --store {tmp_path}/store".split()
    )
    stored_df = (
        ScoredStore(spark, f"{tmp_path}/store").read().select(*schemas.WORD_COLUMNS)
    )
    assert collect_sorted_rows(stored_df) == [(["bon"], ["nul", "nul"], ["café"])]


def test_missing_store_exits_with_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["compact", "--store", str(tmp_path)])
    assert "no table has been published" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("score_options", "store"), [("", "scores"), ("--cells", "cells")]
)
def test_scores_json_posts_and_writes_report(
    spark, tmp_path, lexicon, score_options, store
):
    write_word_lists(lexicon.entries, f"{tmp_path}/lists")
    posts = [
        post(1, "Good phone", 1),
        post(2, "bad bad phone", 61),
        post(3, "good shop", 2),
    ]
    (tmp_path / "posts.json").write_text(
        "\n".join(json.dumps(row, default=lambda ts: ts.isoformat()) for row in posts)
    )

    main(
        f"score --lang en --campaign c1 --keywords phone --word-lists {tmp_path}/lists {score_options} "
        f"--source {tmp_path}/posts.json --format json --folder {tmp_path}/c1 --once".split()
    )
    main(
        f"report --output {tmp_path}/report.json --store {tmp_path}/c1/{store}".split()
    )

    assert json.loads((tmp_path / "report.json").read_text()) == {
        "top5Pos": [{"good": 1}],
        "top5Neg": [{"bad": 2}],
        "evaluation": -75.0,
        "startDate": "2024-01-01-00-00",
        "stopDate": "2024-01-01-00-01",
    }
    previews_df = read_any_table(
        spark, f"{tmp_path}/c1/preview/previews", "preview string"
    )
    assert collect_sorted_rows(previews_df) == [
        ("bad bad phone-2024-01-01-00:01:30/////",)
    ]


def test_posts_without_ids_are_scored_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    lines = [
        json.dumps({"lang": "en", "text": text})
        for text in ["bad phone"] * 9 + ["good phone"]
    ]
    (tmp_path / "posts.json").write_text("\n".join(lines))
    for _ in range(2):
        main(
            f"score --lang en --campaign c1 --keywords phone --lexicon {awkward_dir}/lexicon.parquet "
            f"--source {tmp_path}/posts.json --format json --folder {tmp_path}/out --once".split()
        )
        result = report_store(
            spark, f"{tmp_path}/out/scores", f"{tmp_path}/report.json"
        )
        assert (result.rows, json.loads(result.text)["evaluation"]) == (10, -40.0)


@pytest.mark.parametrize(
    "command",
    ["score --once --folder {}/one", "score --once --folder {}/{}", "backfill"],
)
def test_report_combines_two_campaign_runs(spark, awkward_dir, tmp_path, command):
    awkward.write_tables(
        tmp_path, {"posts": [post(1, "good phone"), post(2, "bad bad shop")]}
    )
    for keyword in ("phone", "shop"):
        main(
            f"{command.format(tmp_path, keyword)} --lang en --campaign {keyword} --keywords {keyword} --store "
            f"{tmp_path}/store --lexicon {awkward_dir}/lexicon.parquet --source {tmp_path}/posts.parquet".split()
        )
    result = report_store(spark, f"{tmp_path}/store", f"{tmp_path}/report.json")
    assert (result.rows, json.loads(result.text)["evaluation"]) == (2, -75.0)


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "report --store s",
        "report --output o",
        "score --source p --folder f --word-lists w --lang en --campaign c1",
        "score --source p --folder f --word-lists w --campaigns all --campaign c1",
        "score --source p --folder f --lang en --campaign c1 --keywords k",
        "query no_such_query --data d",
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())

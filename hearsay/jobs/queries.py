"""Query wrappers for the batch jobs. Each runs a job on a data folder and reads back its output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearsay.dataset import Dataset
from hearsay.jobs.backfill import backfill, daily_totals
from hearsay.jobs.feed_report import feed_to_reports
from hearsay.jobs.report import report_store
from hearsay.jobs.shared_store import SharedStore, run_launches_sequentially
from hearsay.jobs.upkeep import import_keyed_store, rescore_history
from hearsay.jobs.word_lists import publish_edited_lists
from hearsay.plans.scratch import create_scratch_folder


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON report for the entire keyed store."""
    output_path = f"{create_scratch_folder(spark, 'report')}/report.json"
    report_store(spark, Dataset(spark, data_dir).path("store_writes"), output_path)
    return spark.read.text(output_path, wholetext=True).toDF("report")


def scored_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all posts in one batch and return every row of the resulting store."""
    dataset = Dataset(spark, data_dir)
    return backfill(
        spark,
        dataset.path("posts"),
        create_scratch_folder(spark, "scores"),
        dataset.campaigns,
        dataset.lexicon,
    ).read()


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all posts, reprocess the latest day, and return totals per campaign and day."""
    dataset = Dataset(spark, data_dir)
    run_backfill = partial(
        backfill,
        spark,
        dataset.path("posts"),
        create_scratch_folder(spark, "scores"),
        dataset.campaigns,
        dataset.lexicon,
    )
    store = run_backfill()
    if days := store.table.divisions():
        latest_day = date.fromisoformat(days[-1])
        run_backfill(first_day=latest_day, last_day=latest_day)
    return daily_totals(store.read())


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON report per campaign for the posts in the raw feed."""
    dataset = Dataset(spark, data_dir)
    return feed_to_reports(
        dataset.stream("feed_lines"),
        create_scratch_folder(spark, "feed"),
        dataset.campaigns,
        dataset.lexicon,
    )


def store_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed store's valid rows with typed columns, parsing campaign and timestamp from the row key."""
    folder = create_scratch_folder(spark, "import")
    writes = Dataset(spark, data_dir).store_writes
    return import_keyed_store(
        writes, f"{folder}/store", f"{folder}/quarantine"
    ).store.read()


def shared_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shared store's size and JSON report after each language's launch and after backfilling one campaign."""
    dataset = Dataset(spark, data_dir)
    shared_store = SharedStore(
        spark, create_scratch_folder(spark, "shared"), dataset.lexicon
    )
    return run_launches_sequentially(
        shared_store, dataset.table("campaigns"), dataset.path("posts")
    )


def history_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose score changes under the current word lists."""
    dataset = Dataset(spark, data_dir)
    return rescore_history(
        dataset.history,
        create_scratch_folder(spark, "rescored"),
        dataset.campaigns,
        dataset.lexicon,
    ).changes


def lexicon_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word lists with all curator edits applied."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "lexicon")
    return publish_edited_lists(
        dataset.table("lexicon"), dataset.table("lexicon_edits"), folder
    ).read()

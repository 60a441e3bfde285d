"""Run multiple campaign launches against a shared store with a single combined report."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearsay.jobs.backfill import backfill
from hearsay.jobs.report import write_report
from hearsay.jobs.retention import read_rows_and_summaries
from hearsay.operators.campaigns import Campaigns
from hearsay.operators.lexicon import Lexicon
from hearsay.plans.scratch import materialize
from hearsay.plans.shaping import coalesce_single_split, create_empty_df
from hearsay.sources import schemas
from hearsay.sources.files import Folder
from hearsay.sources.readers import read_stream
from hearsay.sources.stores import ScoredStore
from hearsay.streaming.stores import ScoreStream

RUN_SCHEMA = "run int, requested string, stored long, campaigns long, report string"

_REPORT_FILE = "report.json"


@dataclass
class SharedStore:
    """A folder containing a scored store, a checkpoint for each launch that writes to it, and one JSON report.

    Launches may run in any order, concurrently or repeatedly, because the store deduplicates by campaign and post.
    """

    spark: SparkSession
    folder: str
    lexicon: Lexicon

    @property
    def path(self) -> str:
        """Path of the scored store."""
        return f"{self.folder}/scores"

    @property
    def store(self) -> ScoredStore:
        """The scored store shared by all launches."""
        return ScoredStore(self.spark, self.path)

    def launch(self, campaigns: Campaigns) -> ScoreStream:
        """Create a scoring job for the given campaigns that starts, stops and resumes independently of other jobs."""
        return ScoreStream(self.spark, self.folder, campaigns, self.lexicon, self.path)

    def backfill(self, archive_path: str, campaigns: Campaigns) -> None:
        """Score an archive for the given campaigns and overwrite their stored rows. Other campaigns are unaffected."""
        backfill(self.spark, archive_path, self.path, campaigns, self.lexicon)

    def campaign_ids(self) -> DataFrame:
        """Return the distinct stored campaign ids. Replays do not affect the result, so rows are read unmerged."""
        return self.store.table.read_unmerged().select("campaign_id").distinct()

    def report(self) -> DataFrame:
        """Overwrite the report and return a one-row snapshot of its counts and text, unaffected by later runs."""
        scored_df, summaries = read_rows_and_summaries(self.store)
        outcome = write_report(
            scored_df, f"{self.folder}/{_REPORT_FILE}", summaries=summaries
        )
        text = Folder(self.spark, self.folder).read_text(_REPORT_FILE)
        report_df = self.spark.range(1, numPartitions=1).select(
            lit(outcome.rows).cast("long").alias("stored"),
            lit(outcome.campaigns).cast("long").alias("campaigns"),
            lit(text).alias("report"),
        )
        return materialize(report_df)


def run_launches_sequentially(
    shared_store: SharedStore, launches: DataFrame, posts_path: str
) -> DataFrame:
    """Stream the posts once per distinct raw ``lang`` value, then backfill the stored campaign with the lowest id.

    Returns the ``SharedStore.report`` after each ``run``, along with the ``requested`` language (null for the
    backfill). The backfill is skipped if the store is empty.
    """
    launches = coalesce_single_split(launches)
    reports_by_lang = {}
    for requested_lang in sorted(
        row.lang for row in launches.select("lang").distinct().collect()
    ):
        job = shared_store.launch(
            Campaigns(launches.filter(col("lang") == requested_lang))
        )
        job.drain(read_stream(shared_store.spark, posts_path, schemas.POSTS))
        reports_by_lang[requested_lang] = shared_store.report()

    first_campaign_id = shared_store.campaign_ids().agg(F.min("campaign_id")).first()[0]
    if first_campaign_id is not None:
        shared_store.backfill(
            posts_path,
            Campaigns(launches.filter(col("campaign_id") == first_campaign_id)),
        )
        reports_by_lang[None] = shared_store.report()

    run_dfs = (
        report_df.withColumns(
            {"run": lit(run_number), "requested": lit(requested_lang).cast("string")}
        )
        for run_number, (requested_lang, report_df) in enumerate(
            reports_by_lang.items(), start=1
        )
    )
    return reduce(
        DataFrame.unionByName, run_dfs, create_empty_df(shared_store.spark, RUN_SCHEMA)
    )

"""Report job that summarises an entire store as a single JSON object."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from hearsay.jobs.retention import read_rows_and_summaries
from hearsay.operators import history
from hearsay.operators.reports import (
    TOP_WORDS,
    report,
    report_json,
    build_report_with_counts,
)
from hearsay.plans.shaping import repartition_small_scan
from hearsay.sources import schemas
from hearsay.sources.files import Folder
from hearsay.sources.readers import read_any_table
from hearsay.sources.stores import ScoredStore
from hearsay.sources.table import get_published_columns

_LOG = logging.getLogger(__name__)

# Maps each cell used by the report to the column that holds its value.
_CELL_TO_COLUMN = {
    "date_stamp": "ts",
    "positive_words": "positive_words",
    "negative_words": "negative_words",
    "score": "score",
}


@dataclass(frozen=True)
class ReportOutcome:
    """The report text, the number of rows covered, and the counts of skipped null or malformed cells by name.

    ``campaigns`` is the number of campaigns covered. It is only set for a ``ScoredStore``'s rows and summaries.
    """

    text: str
    rows: int
    skipped: dict[str, int]
    campaigns: int | None = None


def write_report(
    scored_df: DataFrame,
    output_path: str,
    top_n: int = TOP_WORDS,
    summaries: DataFrame | None = None,
) -> ReportOutcome:
    """Build a report from scored rows and optional summaries of expired rows, overwriting ``output_path``.

    All report fields are computed in a single scan.
    """
    if not output_path:
        raise ValueError("the report needs an output path")
    null_flags = {
        f"skipped_{cell}": isnull(column).cast("long")
        for cell, column in _CELL_TO_COLUMN.items()
    }
    flagged_df = scored_df.withColumns(null_flags)
    if summaries is None:
        report_df = report(flagged_df, top=top_n, sums=list(null_flags))
        campaign_count_col = lit(None)
    else:
        report_df = build_report_with_counts(
            flagged_df,
            summaries,
            top=top_n,
            sums=list(null_flags),
            distinct=["campaign_id"],
        )
        campaign_count_col = col("campaign_id")
    text, row_count, campaign_count, *skipped_counts = report_df.select(
        report_json(), "posts", campaign_count_col, *null_flags
    ).first()
    folder, file_name = posixpath.split(output_path)
    Folder(scored_df.sparkSession, folder or ".").overwrite_text(file_name, text)
    outcome = ReportOutcome(
        text, row_count, dict(zip(_CELL_TO_COLUMN, skipped_counts)), campaign_count
    )
    log_level = logging.WARNING if any(skipped_counts) else logging.INFO
    _LOG.log(
        log_level,
        "reported on %d rows; null or malformed cells skipped: %s",
        row_count,
        outcome.skipped,
    )
    return outcome


def report_store(
    spark: SparkSession, store_path: str, output_path: str, top_n: int = TOP_WORDS
) -> ReportOutcome:
    """Run ``write_report`` on all campaigns in a ``ScoredStore``, ``KeyedStore``, or Parquet files of keyed writes."""
    if not store_path:
        raise ValueError("the report needs the path of a store")
    if "ts" in get_published_columns(spark, store_path):
        scored_df, summaries = read_rows_and_summaries(
            ScoredStore.at(spark, store_path)
        )
        return write_report(scored_df, output_path, top_n, summaries)
    writes = repartition_small_scan(
        read_any_table(spark, store_path, schemas.STORE_WRITES), "row_key"
    )
    return write_report(history.parse_latest_cells(writes), output_path, top_n)

"""Retention for a scored store: limit its growth while keeping all-time reports exact.

Old rows are rolled up per campaign and day into opinion word counts, a row count, a score sum, and the first and
last timestamps. These aggregates are mergeable, so reports do not depend on the cut-off date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from hearsay.operators import reports
from hearsay.sources.stores import ScoredStore
from hearsay.sources.table import RETENTION

SUMMARY_SCHEMA = f"campaign_id string, {reports.COUNTS_SCHEMA}, day date"


class ExpiredDaysError(ValueError):
    """Raised when a job needs rows from expired days, for which only summaries remain."""


def expire(store: ScoredStore, cut_off: date, retention: timedelta = RETENTION) -> None:
    """Replace the rows of the UTC days before ``cut_off`` with summaries. Later days are neither read nor written.

    The replacement is atomic, so an interruption cannot lose or double-count a row.
    Files written by ``store`` itself are deleted once they have been superseded for ``retention``; ``leftovers``
    lists the others.

    Late-arriving rows for an expired day count as new and are rolled up by the next expiry. Summaries contain
    no ids to deduplicate on, so the cut-off should be older than any post that may be replayed.
    """
    days_to_expire = [
        day for day in store.table.divisions() if day < cut_off.isoformat()
    ]
    store.table.summarise(
        lambda df: reports.tally(df, ["campaign_id", "day"]), days_to_expire
    )
    store.table.clean_up(retention)


def read_rows_and_summaries(store: ScoredStore) -> tuple[DataFrame, DataFrame]:
    """Read a store's retained rows and the summaries of its expired rows from the same snapshot."""
    return store.table.read_with_summaries(SUMMARY_SCHEMA)


def all_time_reports(store: ScoredStore, top_n: int = reports.TOP_WORDS) -> DataFrame:
    """Return one report per campaign covering ``kept`` and ``expired`` rows, with the number of ``expired_days``."""
    retained_df, summaries = read_rows_and_summaries(store)
    counter_cols = {"kept": lit(1), "expired": lit(0), "expired_days": lit(0)}
    # A day that was expired twice has two summaries, so count distinct days.
    expiry_stats = (
        summaries.filter(col("polarity") == reports.ROW_TOTALS)
        .groupBy("campaign_id", "polarity", "word")
        .agg(F.sum("n").alias("expired"), count_distinct("day").alias("expired_days"))
    )
    expired_counts = summaries.unionByName(expiry_stats, allowMissingColumns=True)
    report_df = reports.build_report_with_counts(
        retained_df.withColumns(counter_cols),
        expired_counts,
        ["campaign_id"],
        top_n,
        list(counter_cols),
    )
    return report_df.select(
        "campaign_id",
        *counter_cols,
        "top_positive",
        "top_negative",
        "evaluation",
        "start_date",
        "stop_date",
    )


def check_not_expired(
    store: ScoredStore, first_day: date | None, last_day: date | None
) -> None:
    """Raise ``ExpiredDaysError`` if any day in the inclusive range has summaries. ``None`` means unbounded."""
    start = (first_day or date.min).isoformat()
    end = (last_day or date.max).isoformat()
    if expired := [
        day for day in store.table.summarised_divisions() if start <= day <= end
    ]:
        raise ExpiredDaysError(
            f"the store keeps only summaries of {expired[0]} to {expired[-1]}; start on a later day"
        )

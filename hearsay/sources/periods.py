"""Partition pruning and data skipping, so that a micro-batch reads only the stored rows relevant to it.

Tables partitioned by ``day`` also store each row's ten-minute ``period``. The day filter prunes partitions and the
period filter lets Parquet skip nearly all files within them, so the cost of a batch does not grow with table size.
"""

import math
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hearsay.functions import times
from hearsay.sources.table import Table

PERIOD = 10 * times.MINUTE

_EPOCH = date(1970, 1, 1)


def period_of(ts: Column | str) -> Column:
    """Return the index of the period containing a timestamp."""
    return times.period_number(ts, PERIOD)


def with_period(df: DataFrame, ts: Column | str) -> DataFrame:
    """Add ``period`` and ``day`` columns derived from a timestamp."""
    return df.withColumns({"period": period_of(ts), "day": times.utc_day(ts)})


def expand_periods(
    periods: Collection[int],
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> set[int]:
    """Return the given periods, each extended backward by ``before`` and forward by ``after``."""
    lookback, lookahead = (
        math.ceil(duration / timedelta(microseconds=PERIOD))
        for duration in (before, after)
    )
    return {
        period + offset
        for period in periods
        for offset in range(-lookback, lookahead + 1)
    }


def periods_to_days(periods: Collection[int]) -> set[str]:
    """Return the UTC dates that contain the given periods."""
    return {
        str(_EPOCH + timedelta(days=period * PERIOD // times.DAY)) for period in periods
    }


def read_periods(table: Table, periods: Collection[int]) -> DataFrame:
    """Read a table's rows for the given periods."""
    return table.read(
        periods_to_days(periods),
        expr(f"period in ({', '.join(map(str, periods)) or 'null'})"),
    )

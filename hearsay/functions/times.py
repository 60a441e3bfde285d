"""Date, time window and timestamp helpers. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(ts: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    micros = unix_micros(ts)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    return timestamp_micros(period_number(ts, period_micros) * period_micros)


def add_micros(ts: Column | str, micros: int) -> Column:
    """Add a fixed number of microseconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def minute_stamp(ts: Column | str) -> Column:
    """Format ``ts`` as yyyy-MM-dd-HH-mm for stored rows and reports."""
    return translate(substring(_format_utc(ts), 1, 16), " :", "--")


def second_stamp(ts: Column | str) -> Column:
    """Format ``ts`` as yyyy-MM-dd-HH:mm:ss for previews."""
    return translate(_format_utc(ts), " ", "-")


def millisecond_stamp(ts: Column | str) -> Column:
    """Format ``ts`` as a row key suffix: yyyyMMddHHmmss plus milliseconds, zero-padded to at least two digits."""
    millis = pmod(unix_millis(ts), lit(1000))
    padding = when(millis < 10, "0").otherwise("")
    return concat(translate(_format_utc(ts), "- :", ""), padding, millis.cast("string"))


def parse_minute_stamp(ts_string: Column) -> Column:
    """Strictly parse a yyyy-MM-dd-HH-mm string. Return null if the format or timestamp is invalid."""
    return when(
        ts_string.rlike(r"\A\d{4}(-\d\d){4}\z"),
        _parse_utc(ts_string, "yyyy-MM-dd-HH-mm"),
    )


def parse_millisecond_stamp(ts_string: Column) -> Column:
    """Parse a 16- or 17-digit timestamp string. Return null if the timestamp is invalid."""
    base_ts = _parse_utc(substring(ts_string, 1, 14), "yyyyMMddHHmmss")
    return timestamp_millis(
        unix_millis(base_ts) + substring(ts_string, 15, 3).try_cast("int")
    )


def _format_utc(ts: Column | str) -> Column:
    """Format ``ts`` as yyyy-MM-dd HH:mm:ss in UTC. ``date_format`` would use the session time zone instead."""
    ts_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    return substring(ts_ntz.cast("string"), 1, 19)


def _parse_utc(ts_string: Column, pattern: str) -> Column:
    return try_to_timestamp(concat(ts_string, lit("Z")), lit(pattern + "X"))

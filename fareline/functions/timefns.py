"""Time expressions: durations, truncation, epoch conversions and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a wall-clock or instant timestamp
    (wall clock read as UTC)."""
    return F.unix_seconds(_c(ts).cast("timestamp"))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end: both truncated to the
    minute, then differenced.  10:00:59 to 10:01:01 is 1."""
    s = F.date_trunc("minute", _c(start).cast("timestamp"))
    e = F.date_trunc("minute", _c(end).cast("timestamp"))
    return ((F.unix_seconds(e) - F.unix_seconds(s)) / 60).cast("bigint")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, over 3600, as double."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / 3600.0


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_c(ts).cast("date"), "month")


def truncate_time(ts: Column | str, unit: str) -> Column:
    """Start of the hour, day, month or year of a wall-clock timestamp,
    keeping the wall-clock type."""
    if unit not in ("hour", "day", "month", "year"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.date_trunc(unit, _c(ts)).cast("timestamp_ntz")


def millis_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(_c(ms).cast("long"))


def instant_to_millis(ts: Column | str) -> Column:
    """Instant to epoch milliseconds."""
    return F.unix_millis(_c(ts).cast("timestamp"))


def format_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, fraction dropped."""
    return F.date_format(_c(ts), TEXT_FORMAT)


def parse_text_utc(text: Column | str) -> Column:
    """Instant from ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL when the
    text does not parse."""
    return F.try_to_timestamp(_c(text), F.lit(TEXT_FORMAT)).cast("timestamp")


def ts_lit(value) -> Column:
    """Literal for a Python datetime: naive values are wall-clock
    (``timestamp_ntz``), aware values are instants; neither depends on the
    Python process's local time zone."""
    import datetime as _dt
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
        utc = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.make_timestamp_ntz(F.lit(utc.year), F.lit(utc.month), F.lit(utc.day), F.lit(utc.hour),
                                    F.lit(utc.minute), F.lit(utc.second + utc.microsecond / 1e6)
                                    ).cast("timestamp")
    return F.lit(value)

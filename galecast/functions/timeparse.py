"""Wall-clock time handling for zone-less series.

Loggers write local time, sometimes with an offset (``+02:00``) or ``Z``.
Series keep the written clock time: the offset is dropped, never applied.
All helpers are plain Column expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', optionally followed by a
# zone suffix 'Z' or '+HH:MM' / '-HH:MM'.
WALL_CLOCK_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: Column | str) -> Column:
    """Parse date-time text to ``timestamp_ntz`` keeping the written clock time.

    Null when the text is null, blank, junk or names an impossible date
    (month 13, 30 February): ``try_cast`` yields null instead of failing.
    """
    t = F.trim(_col(text))
    date = F.regexp_extract(t, WALL_CLOCK_PATTERN, 1)
    clock = F.regexp_extract(t, WALL_CLOCK_PATTERN, 2)
    return F.when(t.rlike(WALL_CLOCK_PATTERN),
                  F.concat_ws(" ", date, clock).try_cast("timestamp_ntz"))


def zone_suffix(text: Column | str) -> Column:
    """The zone suffix of a date-time text: 'Z', '+HH:MM', '-HH:MM' or ''."""
    return F.regexp_extract(F.trim(_col(text)), WALL_CLOCK_PATTERN, 3)


def offset_seconds(text: Column | str) -> Column:
    """Offset east of UTC in seconds; null when the text carries no zone."""
    z = zone_suffix(text)
    sign = F.when(F.substring(z, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hhmm = (F.substring(z, 2, 2).cast("int") * 3600 + F.substring(z, 5, 2).cast("int") * 60)
    return (F.when(z == "Z", F.lit(0).cast("bigint"))
            .when(z != "", (sign * hhmm).cast("bigint")))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds between 1970-01-01 00:00 and a zone-less timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts))


def from_epoch_seconds(secs: Column) -> Column:
    return F.timestamp_add("SECOND", secs, _epoch())


def bucket_start(ts: Column | str, step_seconds: int | Column,
                 anchor: Column | None = None) -> Column:
    """Start of the fixed-length bucket holding ``ts``.

    Without ``anchor`` buckets are aligned to whole multiples of the step
    since midnight 1970-01-01 (so 10-minute and hourly buckets start at whole
    10 minutes and hours). With ``anchor`` (a timestamp column) they start at
    the anchor and every step after it.
    """
    step = F.lit(step_seconds) if isinstance(step_seconds, int) else step_seconds
    if anchor is None:
        secs = epoch_seconds(ts)
        return from_epoch_seconds(F.floor(secs / step).cast("bigint") * step)
    secs = F.timestamp_diff("SECOND", anchor, _col(ts))
    return F.timestamp_add("SECOND", F.floor(secs / step).cast("bigint") * step, anchor)


def month_index(month_text: Column | str) -> Column:
    """'YYYY-MM' to a running month number (year * 12 + month - 1)."""
    m = _col(month_text)
    return (F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1)


def month_text(index: Column) -> Column:
    """Running month number back to 'YYYY-MM'."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)

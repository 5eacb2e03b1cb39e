"""Date and time expressions.

Shop times are TIMESTAMP_NTZ (no zone), so calendar parts are taken as stored
and none of these expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending(ts: str | Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``ts``'s date."""
    day = F.to_date(col_of(ts))
    return F.next_day(F.date_sub(day, 1), "Sun")


def hour_start(ts: str | Column) -> Column:
    """The stored time truncated to its hour, as TIMESTAMP_NTZ (no zone conversion)."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01T00:00:00, rounded down."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def floor_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, rounded toward minus infinity."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def iso_text(ts: str | Column) -> Column:
    """ISO text ``YYYY-MM-DDTHH:MM:SS``, with ``.ffffff`` only when the microseconds are not zero.

    Built from the stored calendar fields, so no time-zone conversion is
    involved whatever the session zone.
    """
    t = col_of(ts)
    micros = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000
    whole = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t),
                            F.hour(t), F.minute(t), F.second(t))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        micros != 0, F.concat(whole, F.format_string(".%06d", micros))).otherwise(whole)


# ISO date and time as received in feeds: a date, 'T' or one space, a time and
# an optional fraction of 1 to 6 digits.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_iso_timestamp(text: str | Column) -> Column:
    """Parse ISO text into TIMESTAMP_NTZ keeping microseconds; null when not valid."""
    t = col_of(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))

"""Date and time readers for till text, built on regex and ``try_make_*``.

Each reader matches the whole trimmed value against a few shapes and builds
a ``timestamp_ntz`` from the captured parts; an impossible date (31/02) or a
value of any other shape gives null. Building from parts keeps the result
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfold.functions.text import strip_ws

# ISO date and time, "2024-01-05 10:11:12".
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
# Month-first till time, "1/2/2023 16:13" (one or two digits for month, day, hour).
MONTH_FIRST_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
# ISO date with an optional time, "2024-1-5" or "2024-01-05 10:11:12".
ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$"
# Day-first dates, "05-01-2024" and "5/1/2024".
DAY_FIRST_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
DAY_FIRST_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("int")


def _timestamp(s: Column, pattern: str, order: tuple[int, ...]) -> Column:
    """Timestamp from the groups of ``pattern``; ``order`` gives the group of
    year, month, day, hour, minute and second (0 means the value 0)."""
    parts = [(_part(s, pattern, g) if g else F.lit(0)) for g in order]
    return F.when(
        s.rlike(pattern),
        F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(8,6)")),
    )


def parse_invoice_time(c: Column) -> Column:
    """Till time: ISO ``yyyy-MM-dd HH:mm:ss`` or month-first ``M/d/yyyy H:mm``.

    Each shape is matched once, rearranged as ISO text if it is not, and cast.
    """
    s = strip_ws(c)

    def at(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    # The cast refuses second 60, which stands for the next minute.
    leap = F.try_make_timestamp_ntz(at(1, 4), at(6, 2), at(9, 2), at(12, 2), at(15, 2), at(18, 2).cast("decimal(8,6)"))
    iso = F.coalesce(s.try_cast("timestamp_ntz"), leap)
    month_first = F.regexp_replace(s, MONTH_FIRST_DATETIME, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")
    return F.when(s.rlike(ISO_DATETIME), iso).when(s.rlike(MONTH_FIRST_DATETIME), month_first)


def as_invoice_time(c: Column, dtype) -> Column:
    """The invoice time of a column of any type."""
    from pyspark.sql import types as T

    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp_ntz")
    return parse_invoice_time(c.cast("string"))


def parse_day_first_date(c: Column) -> Column:
    """Date read with the first matching shape of: ISO date (optionally with a
    time), day-first with dashes, day-first with slashes."""
    s = strip_ws(c)

    def read(pattern: str, iso: str) -> Column:
        return F.when(s.rlike(pattern), F.regexp_replace(s, pattern, iso).try_cast("date"))

    return F.coalesce(read(ISO_DATE, "$1-$2-$3"), read(DAY_FIRST_DASH, "$3-$2-$1"), read(DAY_FIRST_SLASH, "$3-$2-$1"))


def parse_day_first_midnight(c: Column) -> Column:
    """Day-first ``d/M/yyyy`` text as a timestamp at midnight."""
    s = strip_ws(c)
    return _timestamp(s, DAY_FIRST_SLASH, (3, 2, 1, 0, 0, 0))


def parse_month_first_minutes(c: Column) -> Column:
    """Month-first ``M/d/yyyy H:mm`` text as a timestamp, else null."""
    return _timestamp(strip_ws(c), MONTH_FIRST_DATETIME, (3, 1, 2, 4, 5, 0))

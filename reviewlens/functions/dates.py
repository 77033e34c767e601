"""Years of review times.

Review times are Unix seconds (epoch feed and typed rows) or ``yyyy-MM-dd``
text (ISO feed). Years are computed in an explicit zone, never the session's
or the machine's, so a job gives the same answer wherever it runs.
"""

from __future__ import annotations

import calendar
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.numbers import parse_int32

SECONDS_PER_DAY = 86400
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "ETC/GMT")


def epoch_year(seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar year, in zone ``tz``, of a Unix-seconds column.

    In UTC the year comes from whole days since 1970, which is plain integer
    and date arithmetic. Other zones go through a zone-free TIMESTAMP_NTZ in
    UTC that ``convert_timezone`` moves to local wall-clock time with the
    zone's historical rules.
    """
    t = _col(seconds).cast("bigint")
    if _is_utc(tz):
        days = F.floor(t / SECONDS_PER_DAY).try_cast("int")
        return F.year(F.date_from_unix_date(days))
    utc_wall = F.timestamp_add("SECOND", t, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.year(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def year_start_seconds(year: int, tz: str = "UTC") -> int:
    """Unix seconds of local midnight on 1 January of ``year`` in ``tz``."""
    if _is_utc(tz):
        return calendar.timegm((year, 1, 1, 0, 0, 0))
    return int(datetime(year, 1, 1, tzinfo=ZoneInfo(tz)).timestamp())


def seconds_in_years(seconds: Column | str, first_year: int | None, last_year: int | None,
                     tz: str = "UTC") -> Column:
    """Predicate: the time's year lies in [first_year, last_year] (either end open).

    Written as a comparison of the raw column with two constants, so on
    stored tables it reaches the Parquet scan as a pushed filter.
    """
    t = _col(seconds)
    cond = t.isNotNull()
    if first_year is not None:
        cond = cond & (t >= F.lit(year_start_seconds(first_year, tz)))
    if last_year is not None:
        cond = cond & (t < F.lit(year_start_seconds(last_year + 1, tz)))
    return cond


def in_int32_range(c: Column | str) -> Column:
    c = _col(c)
    return c.between(INT32_MIN, INT32_MAX)


def iso_year_text(c: Column | str) -> Column:
    """Lenient year: the text before the first dash, or all of it."""
    return F.substring_index(_col(c), "-", 1)


def iso_year_strict(c: Column | str) -> Column:
    """Strict year of a dash-separated date, NULL unless it looks like one.

    Trailing empty parts are dropped, at least three parts must remain, and
    the first must be a signed 32-bit integer. Month and day are not checked.
    """
    parts = F.split(F.regexp_replace(_col(c), r"-+\z", ""), "-", -1)
    return F.when(F.size(parts) >= 3, parse_int32(F.get(parts, 0)))

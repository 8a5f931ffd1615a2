"""Tolerant tweet-time parsing and time arithmetic, independent of the session zone.

Tweet times are wall-clock text such as ``2/23/26 0:10``. Parsing never
raises (ANSI mode on or off): anything that is not a real date and time
gives null. Times are taken as UTC wall clock. Every derived text (date,
arrival time) is built from the parsed fields, so the session time zone
plays no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading "M/d/y H:mm": month and day of one or two digits, a year of four or
# two digits, one space, hour and minute of one or two digits. Whatever
# follows the minute (seconds, for instance) is ignored.
TIME_PREFIX = r"^[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2}) [0-9]{1,2}:[0-9]{1,2}"

# Two-digit years below this pivot are 20yy, the others 19yy.
TWO_DIGIT_YEAR_PIVOT = 50

UTC = "UTC"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tweet_time(text: Column | str) -> Column:
    """Parse tweet time text into ``struct<ts, local, date, hour>``.

    ``ts`` is a TIMESTAMP (the wall clock read as UTC), ``local`` the same
    wall clock as TIMESTAMP_NTZ for arithmetic, ``date`` a ``yyyy-MM-dd``
    string and ``hour`` 0 to 23. All four are null when the text is not a
    valid time.

    All fields share one regex match and one split; inside a projection,
    whole-stage code generation evaluates that shared part once per row.
    Filtering directly on a field would repeat it (filters share no
    subexpressions), so callers select the fields first where they can.
    """
    matched = F.regexp_extract(_as_col(text), TIME_PREFIX, 0)
    return _fields_of_pieces(F.split(matched, "[/ :]"))


def _fields_of_pieces(parts: Column) -> Column:
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year_text = F.get(parts, 2)
    year = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) != 2, year)
        .when(year < TWO_DIGIT_YEAR_PIVOT, year + 2000)
        .otherwise(year + 1900)
    )
    hour = F.get(parts, 3).try_cast("int")
    minute = F.get(parts, 4).try_cast("int")
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    valid = local.isNotNull()
    return F.struct(
        F.when(valid, F.try_make_timestamp(year, month, day, hour, minute, F.lit(0),
                                           F.lit(UTC))).alias("ts"),
        local.alias("local"),
        F.when(valid, F.format_string("%04d-%02d-%02d", year, month, day)).alias("date"),
        F.when(valid, hour).alias("hour"),
    )


def utc_timestamp(local: Column | str) -> Column:
    """TIMESTAMP_NTZ wall clock to the TIMESTAMP of that wall clock in UTC."""
    n = _as_col(local)
    return F.make_timestamp(F.year(n), F.month(n), F.dayofmonth(n), F.hour(n), F.minute(n),
                            F.second(n), F.lit(UTC))


def short_time_text(local: Column | str) -> Column:
    """Wall clock as ``M/d/yy HH:mm``: month and day unpadded, two-digit year."""
    n = _as_col(local)
    return F.format_string("%d/%d/%02d %02d:%02d", F.month(n), F.dayofmonth(n),
                           F.pmod(F.year(n), F.lit(100)), F.hour(n), F.minute(n))


def on_day_before(as_of: dt.date, local: Column | str) -> Column:
    """The day before ``as_of`` at the hour and minute of ``local``, seconds 0, as UTC."""
    day = as_of - dt.timedelta(days=1)
    n = _as_col(local)
    return F.when(
        n.isNotNull(),
        F.make_timestamp(F.lit(day.year), F.lit(day.month), F.lit(day.day), F.hour(n),
                         F.minute(n), F.lit(0), F.lit(UTC)),
    )


def minutes_after(local: Column | str, minutes: Column) -> Column:
    """Wall clock plus a whole number of minutes."""
    return F.timestamp_add("MINUTE", minutes, _as_col(local))

"""Date and time expressions.

All times are ``TIMESTAMP_NTZ`` values holding UTC, so no expression here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 local date-time followed by a UTC offset, as the fixtures
# API writes kickoff times: 2022-11-20T19:00:00+03:00 (or a trailing Z).
ISO_WITH_OFFSET = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?"
    r"(Z|([+-])(\d{2}):(\d{2}))$")


def parse_day(text: Column) -> Column:
    """A ``yyyy-MM-dd`` day at midnight, or NULL for any other text.

    'TBD', '2019-02-30', '12/06/2004' and '2006-6-9' all give NULL.
    """
    return F.try_to_date(text, "yyyy-MM-dd").cast("timestamp_ntz")


def kickoff_utc(text: Column) -> Column:
    """UTC time without zone from ISO text with an offset; NULL if invalid.

    The local wall time minus the offset: '2022-11-20T19:00:00+03:00'
    gives 2022-11-20 16:00:00.  Seconds may be left out.  An impossible day
    or hour gives NULL, as does an offset over 18 hours.
    """
    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    valid = text.rlike(ISO_WITH_OFFSET)
    seconds = F.concat(F.lit("0"), F.regexp_extract(text, ISO_WITH_OFFSET, 6),
                       F.regexp_extract(text, ISO_WITH_OFFSET, 7)).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2),
                                     seconds)
    zulu = text.endswith("Z")
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours, minutes = (F.substring(text, at, 2).try_cast("int") for at in (-5, -2))
    offset_minutes = F.when(zulu, F.lit(0)).otherwise(sign * (hours * 60 + minutes))
    offset_ok = zulu | ((minutes <= 59) & (hours * 60 + minutes <= 18 * 60))
    shifted = local - F.make_dt_interval(mins=offset_minutes)
    return F.when(valid & offset_ok, shifted)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session and process time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_gap(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier``'s day to ``later``'s day, as BIGINT."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint")

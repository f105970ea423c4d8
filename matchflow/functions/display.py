"""Text forms the dashboard shows: signed numbers, percentages, counts, days.

Numbers round half to even on their shortest decimal form (``bround``)
before they are formatted, so 12.25 shows as 12.2 and 0.5 as +0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_whole(value: Column) -> Column:
    """'+300', '-150', '+0': a signed whole number."""
    return F.format_string("%+d", F.bround(value, 0).cast("bigint"))


def percent_text(probability: Column) -> Column:
    """'37.5%': a probability as a percentage with one decimal."""
    return F.concat(F.format_string("%.1f", F.bround(probability * 100, 1)), F.lit("%"))


def thousands(count: Column) -> Column:
    """'1,000': a count with thousands separators."""
    return F.format_number(count.cast("bigint"), 0)


def day_text(ts: Column) -> Column:
    """'2022-12-18': the first ten characters of a timestamp's text."""
    return F.substring(ts.cast("string"), 1, 10)

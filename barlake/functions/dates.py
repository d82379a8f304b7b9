"""Date helpers: tolerant parsing of the date texts found on index pages, and weekday counts.

Parsing uses an explicit, extendable list of accepted shapes instead of an
open-ended parser.  Anything else, empty or missing, gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday, the origin of the weekday count below.
_MONDAY = dt.date(1970, 1, 5)

# Accepted shapes: ISO 'yyyy-mm-dd' and 'Month d, yyyy' with the full English month name.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
LONG_PATTERN = r"^[A-Za-z]+ \d{1,2}, \d{4}$"
YEAR_PATTERN = r"^\d{4}$"


def _iso_or_long(t: Column) -> Column:
    return F.coalesce(
        F.when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(LONG_PATTERN), F.try_to_date(t, "MMMM d, yyyy")),
    )


def parse_change_date(text: Column) -> Column:
    """ISO or 'Month d, yyyy' dates; other texts give NULL."""
    return _iso_or_long(F.trim(text))


def parse_listing_date(text: Column) -> Column:
    """Like :func:`parse_change_date`, and a bare four-digit year gives 1 January of it."""
    t = F.trim(text)
    year_only = F.when(t.rlike(YEAR_PATTERN), F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
    return F.coalesce(_iso_or_long(t), year_only)


def _weekdays_through(d: Column) -> Column:
    """Monday-to-Friday dates from the origin Monday through ``d``, less one (a running count)."""
    n = F.datediff(d, F.lit(_MONDAY))
    weeks = F.floor(n / 7)
    return weeks * 5 + F.least(n - weeks * 7 + 1, F.lit(5))


def weekdays_between(after: Column, through: Column) -> Column:
    """Number of Monday-to-Friday dates ``d`` with ``after < d <= through``; 0 when ``through <= after``.

    A closed form, so no per-row array of dates is built however far apart
    the two dates are.
    """
    count = _weekdays_through(through) - _weekdays_through(after)
    return F.when(through <= after, F.lit(0)).otherwise(count).cast("long")

"""Numeric helpers: NaN means missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN; other values, NULL included, unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def share(violations: Column, total: Column) -> Column:
    """violations / total as a double, NULL when total is 0."""
    return F.try_divide(violations.cast("double"), total.cast("double"))

"""Date arithmetic on months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(col), "month")


def month_index_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: 12 x year gap + month gap.

    Days are ignored, so 31 Jan to 1 Feb is one month.
    """
    a, b = _c(later), _c(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def add_months_clamped(col: str | Column, months: str | Column | int) -> Column:
    """Date plus whole months; the day is clamped to the end of a shorter month."""
    m = F.lit(months) if isinstance(months, int) else _c(months)
    return F.add_months(_c(col), m)

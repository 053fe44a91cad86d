"""Spreading rows over the months of a calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_over_months(df: DataFrame, months: DataFrame, start: Column, end: Column | None = None,
                       out: str = "valuation_month", month_col: str = "date_month") -> DataFrame:
    """One row per row of ``df`` and month of ``months`` from ``start`` to ``end``
    (both first days of months, inclusive; no end means every later month).

    Each row's month range, clipped to the calendar's first and last month, is
    expanded in place and kept where the month is in the calendar, looked up in
    a map of calendar months built once by a scalar subquery (its size is the
    number of months in the horizon, not a function of the data). There is no
    join and no shuffle, so rows keep their partitioning for the window that
    usually follows. Extra columns of ``months`` come along.
    """
    extra = [c for c in months.columns if c != month_col]
    first = months.agg(F.min(month_col)).scalar()
    last = months.agg(F.max(month_col)).scalar()
    lookup = month_lookup(months, month_col, *extra) if extra else month_lookup(months, month_col)
    lo = F.greatest(start, first)
    hi = last if end is None else F.least(end, last)
    expanded = (df.withColumn(out, F.explode(F.sequence(lo, F.greatest(lo, hi),
                                                        F.expr("INTERVAL 1 MONTH"))))
                .withColumn("__entry", lookup[F.col(out)])
                .where((F.col(out) <= hi) & F.col("__entry").isNotNull()))
    return expanded.select(*df.columns, out, *[F.col(f"__entry.{c}").alias(c) for c in extra])


def month_lookup(months: DataFrame, month_col: str = "date_month",
                 *value_cols: str) -> Column:
    """A map from month to a struct of ``value_cols`` (``True`` without any),
    computed once by a scalar subquery.

    For looking up month-level facts (calendar index and flags, loadings) from
    large tables without a join: the map has one entry per month of the table,
    a size set by the horizon, and every row looks up its own month in place.
    A missing month gives null. The months must be distinct.
    """
    value = F.struct(*value_cols) if value_cols else F.lit(True)
    return months.agg(F.map_from_entries(F.collect_list(F.struct(F.col(month_col), value)))
                      ).scalar()

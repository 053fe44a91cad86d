"""Exact money arithmetic.

Amounts arrive as doubles with two decimals. Sums and products are taken on
decimals so that results do not depend on the order of addition, and halves round
away from zero; results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
FACTOR = T.DecimalType(18, 6)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: str | Column) -> Column:
    """A two-decimal amount as an exact decimal."""
    return _c(col).cast(MONEY)


def inflate(amount: str | Column, factor: str | Column) -> Column:
    """amount x factor on exact decimals, rounded to cents, as a decimal."""
    return F.round(money(amount) * _c(factor).cast(FACTOR), 2).cast(MONEY)


# Scale for order-independent sums of non-money doubles (ratios, earned fractions).
EXACT = T.DecimalType(38, 12)


def exact_sum(col: str | Column) -> Column:
    """Sum of doubles that does not depend on the order rows arrive in.

    Each value is fixed to 12 decimals and summed as a decimal, so reruns and
    different partitionings give the same bits; returned as a double.
    """
    return F.sum(_c(col).cast(EXACT)).cast("double")


def exact_avg(col: str | Column) -> Column:
    """Mean of doubles, independent of row order (see :func:`exact_sum`)."""
    return F.avg(_c(col).cast(EXACT)).cast("double")


def round_cents(col: str | Column, scale: int = 2) -> Column:
    """Round a computed double to ``scale`` decimals, halves away from zero.

    The double is first snapped to 10 decimals, which removes binary noise such
    as 5743.45 x 0.3 = 1723.0349999999999, so that halves round as they would in
    exact decimal arithmetic (1723.035 -> 1723.04).
    """
    return F.round(_c(col).cast(T.DecimalType(38, 10)), scale).cast("double")

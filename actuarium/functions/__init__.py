"""Column-level helpers: every function returns a built-in Spark ``Column``."""

from actuarium.functions.dates import add_months_clamped, month_index_diff, month_start
from actuarium.functions.keys import md5_key, surrogate_key
from actuarium.functions.money import MONEY, money

__all__ = [
    "MONEY",
    "add_months_clamped",
    "md5_key",
    "money",
    "month_index_diff",
    "month_start",
    "surrogate_key",
]

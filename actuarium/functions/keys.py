"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part of a composite key, so that null and empty differ.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def md5_key(col: str | Column) -> Column:
    """32-character lower-case hex MD5 digest of one column's UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of several columns joined by '-', a null part written as a fixed marker.

    With one non-null column this equals :func:`md5_key`.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))

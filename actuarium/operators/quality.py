"""Data-quality checks.

Each check returns the offending rows (or values with counts); an empty result is
a pass. Checks run on the rows as stored: nothing is de-duplicated, trimmed or
re-cased. :func:`run_checks` evaluates a list of declared checks in one Spark
job, folding all row-level checks of a table into a single aggregate pass, and
:func:`gate` turns the verdicts into a go / no-go for publishing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null (an empty string is not null)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-null value of ``col`` held by two or more rows, with its count."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Each combination of ``cols`` held by two or more rows; nulls group together."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Each distinct non-null value outside ``values`` (exact match), with its count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-null key matches no parent value."""
    keys = parent.select(F.col(field_).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__parent_key"), "left_anti"))


def check_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is false; a null result passes."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~p)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is below zero; zero and null pass."""
    return df.where(F.col(col) < 0)


def check_date_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows where ``earlier`` is after ``later``; the same day or a null passes."""
    return df.where(F.col(earlier) > F.col(later))


ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    """A declared check on a named relation.

    kind is one of not_null, unique, unique_combination, accepted_values,
    relationship, expression, non_negative, date_order. ``args`` holds the
    kind's parameters: values for accepted_values, (parent table, parent column)
    for relationship, a SQL predicate for expression, the earlier column for
    date_order, the key columns for unique_combination.
    """

    table: str
    column: str
    kind: str
    severity: str = ERROR
    args: tuple = field(default_factory=tuple)


def _row_failure(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "non_negative":
        return F.coalesce(c < 0, F.lit(False))
    if check.kind == "expression":
        return F.coalesce(~F.expr(check.args[0]), F.lit(False))
    if check.kind == "date_order":
        return F.coalesce(F.col(check.args[0]) > c, F.lit(False))
    raise ValueError(check.kind)


ROW_KINDS = {"not_null", "non_negative", "expression", "date_order"}


def _failure_counts(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        n = check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "unique_combination":
        n = check_unique_combination(df, list(check.args)).agg(
            F.count(F.lit(1)).alias("failures"))
    elif check.kind == "accepted_values":
        n = check_accepted_values(df, check.column, check.args).agg(
            F.count(F.lit(1)).alias("failures"))
    elif check.kind == "relationship":
        parent, pcol = check.args
        n = check_relationship(df, check.column, tables[parent], pcol).agg(
            F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(check.kind)
    return n


def run_checks(checks: Sequence[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One verdict per check: table_name, column_name, check_type, severity,
    failures (rows that the check of that kind returns) and status (pass, warn or error)."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, ch in enumerate(checks):
        if ch.kind in ROW_KINDS:
            by_table.setdefault(ch.table, []).append((i, ch))
    for table, row_checks in by_table.items():
        aggs = [F.count_if(_row_failure(ch)).alias(f"c{i}") for i, ch in row_checks]
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"{i}, c{i}" for i, _ in row_checks)
        parts.append(counts.selectExpr(f"stack({len(row_checks)}, {stack}) as (idx, failures)"))
    for i, ch in enumerate(checks):
        if ch.kind not in ROW_KINDS:
            parts.append(_failure_counts(ch, tables).select(F.lit(i).alias("idx"), "failures"))
    meta = tables[checks[0].table].sparkSession.createDataFrame(
        [(i, c.table, c.column, c.kind, c.severity) for i, c in enumerate(checks)],
        "idx int, table_name string, column_name string, check_type string, severity string")
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (meta.join(counts, "idx")
            .select("table_name", "column_name", "check_type", "severity",
                    F.col("failures").cast("bigint").alias("failures"),
                    F.when(F.col("failures") == 0, "pass")
                    .otherwise(F.col("severity")).alias("status"))
            .orderBy("table_name", "column_name", "check_type"))


def gate(report: DataFrame) -> bool:
    """True when no check has status error. Reads the one-row-per-check report."""
    return report.where(F.col("status") == ERROR).limit(1).count() == 0

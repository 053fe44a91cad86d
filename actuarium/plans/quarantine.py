"""Splitting sources into rows that pass the source checks and rows to be looked at.

One bad claim should not keep a whole delivery out. Its rows are set aside with the check
they fail, and so are the rows that refer to them; what stays passes the source gate.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuarium.operators.quality import Check
from actuarium.plans.checks import SOURCE_CHECKS, source_tables
from actuarium.plans.tables import Tables
from actuarium.sources.raw import source_path
from actuarium.sources.sinks import publish_set


def judge_rows(df: DataFrame, checks: list[Check], kept: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of a source with ``failed`` (column_name, check_type), the first check
    that the row fails, or null.

    ``kept`` holds the rows of other tables that stay; a key must be found there. Null
    keys are no missing parents. Repeats of a key are not told apart here, as rows that
    share one are copies of each other.
    """
    failures = []
    rows = df.distinct()
    for i, check in enumerate(checks):
        failure = F.struct(F.lit(check.column).alias("column_name"), F.lit(check.kind).alias("check_type"))
        if check.kind == "not_null":
            failures.append(F.when(F.col(check.column).isNull(), failure))
        elif check.kind == "relationship":
            parent, key = check.args
            found = kept[parent].select(F.col(key).alias(f"_key{i}")).where(F.col(key).isNotNull()).distinct()
            rows = rows.join(found, F.col(check.column) == F.col(f"_key{i}"), "left")
            failures.append(F.when(F.col(check.column).isNotNull() & F.col(f"_key{i}").isNull(), failure))
    nothing = F.lit(None).cast("struct<column_name:string,check_type:string>")
    return rows.withColumn("failed", F.coalesce(*failures, nothing)).select(*df.columns, "failed")


def source_quarantine(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write each source's passing rows and its failing rows, and report the failing ones.

    Each run writes a new folder under ``root``: ``clean`` is laid out like the folder read,
    so that every job can run on it; ``quarantine`` has the failing rows with all columns
    and the check they fail. All tables are published as one set, named ``clean/<table>``
    and ``quarantine/<table>``. Returns table_name, row_id (the row's own key), column_name and check_type.
    """
    folder = f"{root.rstrip('/')}/sources-{uuid4().hex}"
    sources, kept, paths, reports = source_tables(Tables(spark, data_dir)), {}, {}, []
    for table in parents_first(list(sources)):
        df, checks = sources[table], [c for c in SOURCE_CHECKS if c.table == table]
        judged = judge_rows(df, checks, kept).persist(StorageLevel.DISK_ONLY)
        for part, rows in (("clean", judged.where("failed is null").drop("failed")),
                           ("quarantine", judged.where("failed is not null").select(*df.columns, "failed.*"))):
            paths[f"{part}/{table}"] = path = source_path(f"{folder}/{part}", table)
            rows.write.parquet(path)
        judged.unpersist()
        kept[table] = spark.read.parquet(paths[f"clean/{table}"])
        reports.append(spark.read.parquet(paths[f"quarantine/{table}"]).select(
            F.lit(table).alias("table_name"), F.col(checks[0].column).cast("string").alias("row_id"), "column_name", "check_type"))
    publish_set(spark, root, paths)
    return reduce(DataFrame.union, reports)


def parents_first(tables: list[str]) -> list[str]:
    """The tables in an order in which each follows those that its keys refer to."""
    refers = {table: {c.args[0] for c in SOURCE_CHECKS if c.table == table and c.kind == "relationship"} for table in tables}
    order: list[str] = []
    while len(order) < len(tables):
        order += [table for table in tables if table not in order and refers[table] <= set(order)]
    return order

"""All layers by name: sources read from a catalog schema, staging and enriched tables
published as views, the marts as tables.

The marts' tables stand over stored versions. A build writes new versions of all six,
publishes them as one set, and only then turns the tables to them. If it stops before, the
tables keep their rows; if it stops while turning, the next build, or
:func:`turn_tables`, finishes the turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actuarium.plans.checks import intermediate_tables, staging_tables
from actuarium.plans.refresh import write_marts
from actuarium.plans.tables import Tables
from actuarium.schemas import CORE_SOURCES, SOURCES
from actuarium.sources.raw import read_table, source_path
from actuarium.sources.sinks import publish_view, published_set


class CatalogTables(Tables):
    """Raw tables read by name from a catalog schema."""

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, table)


def register_sources(spark: SparkSession, base_dir: str, schema: str) -> None:
    """Name the source tables stored in a folder in a catalog schema, which is made if missing.

    The catalog only refers to the files; names that exist already are kept as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for table in CORE_SOURCES:
        if not spark.catalog.tableExists(f"{schema}.{table}"):
            spark.catalog.createTable(f"{schema}.{table}", source_path(base_dir, table), "parquet", SOURCES[table])


def turn_tables(spark: SparkSession, root: str, schema: str) -> None:
    """Let the marts' tables show the set that was published last under ``root``."""
    for name, path in published_set(spark, root).items():
        table = f"{schema}.{name}"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path, "parquet")


def build_catalog(spark: SparkSession, sources: str, marts: str, root: str) -> DataFrame:
    """Build every layer from the tables of schema ``sources``.

    Staging and enriched tables become views of the session under the names of the jobs
    that define them; they follow the sources. The marts become tables of schema
    ``marts``, stored under ``root``, and keep their rows until the next build. Returns one
    row per relation: layer, relation_name, relation_type and the rows found by that name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {marts}")
    turn_tables(spark, root, marts)
    t = CatalogTables(spark, sources)
    stored = write_marts(t, root)
    turn_tables(spark, root, marts)
    views = {"staging": staging_tables(t), "intermediate": intermediate_tables(t)}
    for tables in views.values():
        for name, df in tables.items():
            publish_view(df, name)
    found = [(layer, name, "view", name) for layer, tables in views.items() for name in tables]
    found += [("mart", name, "table", f"{marts}.{name}") for name in stored]
    counts = [(layer, name, kind, spark.table(by).count()) for layer, name, kind, by in found]
    return spark.createDataFrame(counts, "layer string, relation_name string, relation_type string, row_count long")

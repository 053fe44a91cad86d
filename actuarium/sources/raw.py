"""Raw sources: Parquet or headed CSV read with a declared schema.

A stored file whose columns or types differ from the declared schema fails the
read; types are never inferred and no row is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuarium.schemas import CORE_SOURCES, SOURCES


class SchemaMismatch(ValueError):
    """A stored source does not have its declared columns and types."""


def source_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _check_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    extra = set(have) - {f.name for f in declared.fields}
    if extra:
        problems.append(f"undeclared columns {sorted(extra)}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_source(spark: SparkSession, base_dir: str, table: str,
                schema: T.StructType | None = None, validate: bool = True) -> DataFrame:
    """Scan one raw table stored as Parquet under ``base_dir`` with its declared schema.

    Validation reads only the file footers. Columns keep the declared order.
    """
    declared = schema or SOURCES[table]
    path = source_path(base_dir, table)
    if validate:
        _check_schema(table, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """One raw table by its name in a catalog schema, checked like :func:`read_source`."""
    df = spark.table(f"{schema}.{table}")
    _check_schema(table, df.schema, SOURCES[table])
    return df.select(SOURCES[table].names)


def read_sources(spark: SparkSession, base_dir: str, *tables: str) -> dict[str, DataFrame]:
    """Several raw tables at once, all validated before any is returned."""
    return {t: read_source(spark, base_dir, t) for t in tables}


def read_csv(spark: SparkSession, path: str, table: str | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """Load a headed CSV with a declared schema, failing on any malformed row.

    0/1 flags are read as integers, never as booleans.
    """
    declared = schema or SOURCES[table]
    return (spark.read.schema(declared)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path))


def load_raw_sources(spark: SparkSession, base_dir: str,
                     tables: tuple[str, ...] = CORE_SOURCES,
                     publish: bool = True) -> DataFrame:
    """Load the raw insurance sources unchanged and publish each as a named view.

    All schemas are checked before anything is published, so a mismatch loads
    nothing. Returns one row per source with the number of rows loaded.
    """
    frames = read_sources(spark, base_dir, *tables)
    if publish:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    counts = [
        spark.table(name).groupBy().count() if publish else frames[name].groupBy().count()
        for name in tables
    ]
    out = None
    for name, c in zip(tables, counts):
        row = c.select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out

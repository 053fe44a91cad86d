"""Publishing results: named views, marts replaced in full, CSV exports.

A mart is stored as numbered versions under its folder (``<root>/<name>/v00001``).
Each write goes to a new version; Spark marks it complete with ``_SUCCESS`` only
after the job commits, and readers take the newest complete version. A failed or
stopped write therefore never hides the previous mart.

Tables that belong together are written first and then published as one set: a small
table of their names and places, itself a version, is what readers follow. Until it is
complete they all see the set before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v"
PUBLISHED = "published"  # name of the table that lists a published set


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def numbered_folders(spark: SparkSession, table_dir: str, prefix: str = VERSION_PREFIX) -> list[tuple[int, str, bool]]:
    """Number, path and completeness of each folder named prefix and number, in order."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(name[len(prefix):]), status.getPath().toString(), done))
    return sorted(out)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a relation queryable by name in this session."""
    df.createOrReplaceTempView(name)
    return df


def write_mart(df: DataFrame, root: str, name: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Replace the mart ``name`` under ``root`` in full; returns the new version's path."""
    table_dir = f"{root.rstrip('/')}/{name}"
    existing = numbered_folders(_session(df), table_dir)
    next_version = (existing[-1][0] + 1) if existing else 1
    path = f"{table_dir}/{VERSION_PREFIX}{next_version:05d}"
    df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(path)
    return path


def _newest(spark: SparkSession, root: str, name: str) -> str | None:
    complete = [p for _, p, done in numbered_folders(spark, f"{root.rstrip('/')}/{name}") if done]
    return complete[-1] if complete else None


def publish_set(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make the stored tables at these paths the current ones under ``root``, all at once."""
    write_mart(spark.createDataFrame(sorted(paths.items()), "name string, path string").coalesce(1), root, PUBLISHED)


def published_set(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of the tables published together last, by name; empty if there are none."""
    path = _newest(spark, root, PUBLISHED)
    return {r["name"]: r["path"] for r in spark.read.parquet(path).collect()} if path else {}


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of a mart as published last with its set, or else of its newest complete
    version; None without either."""
    return published_set(spark, root).get(name) or _newest(spark, root, name)


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The mart as last written in full."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.format(fmt).load(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Export as comma-separated text with one header line; nulls as empty fields.

    Text keeps its spaces and line breaks; an empty text is a pair of quotes. Replaces an earlier export at ``path``.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export of :func:`write_csv` back with the mart's schema."""
    # Unquoted empty fields are null; a null mark that no text holds keeps "" apart.
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession

"""Payments kept in buckets, so that a batch rewrites only what it corrects.

Rows lie in buckets by the hash of their payment id. A batch adds its rows to their
buckets as new parts; a bucket is rewritten only where the batch replaces a payment that
it holds, or once it has gathered :data:`MOST_PARTS` parts. A small listing of the parts,
written last, is what readers follow: a load that stops half-way changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuarium.sources.sinks import read_current, write_mart

MOST_PARTS = 8
LISTING = "bucket int, path string, rows long, last_date date, buckets int"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("payment_id"), F.lit(buckets)).cast("int").alias("bucket")


def _add_parts(rows: DataFrame, root: str, name: str, buckets: int) -> list[tuple]:
    """Write rows as one new part per bucket; returns the parts' lines for the listing."""
    spark = rows.sparkSession
    path = write_mart(rows.withColumn("bucket", _bucket(buckets)).repartition("bucket"), root, f"{name}_parts", partition_by=("bucket",))
    # Without any rows there is no part file to read a schema from.
    written = spark.read.schema("payment_date date, bucket int").parquet(path)
    parts = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max("payment_date").alias("last_date"))
    return [(r["bucket"], f"{path}/bucket={r['bucket']}", r["rows"], r["last_date"], buckets) for r in parts.collect()]


def _list_parts(spark: SparkSession, parts: list[tuple], root: str, name: str) -> None:
    write_mart(spark.createDataFrame(sorted(parts, key=lambda part: part[:2]), LISTING).coalesce(1), root, name)


def store_payments(payments: DataFrame, root: str, name: str = "payments", buckets: int = 256) -> None:
    """Store a payments table anew, every row as it is.

    Choose ``buckets`` so that one bucket fits a task: a few hundred MB each.
    """
    _list_parts(payments.sparkSession, _add_parts(payments, root, name, buckets), root, name)


def _read(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored_payments(spark: SparkSession, root: str, schema, name: str = "payments") -> DataFrame:
    """The stored payments, with the columns of ``schema``."""
    return _read(spark, [r["path"] for r in read_current(spark, root, name).collect()], schema)


def upsert_payments(batch: DataFrame, root: str, name: str = "payments", lookback_days: int = 0) -> DataFrame:
    """Upsert the batch's payments dated after the newest stored one, less ``lookback_days``.

    One row per payment id is taken and replaces the stored rows of that id; rows without a
    date are left out. Running the same batch again changes nothing unless a lookback takes
    its rows again, which gives the same table. Returns one row per bucket: rows, parts, and
    whether it was ``rewritten``, ``extended`` or ``unchanged``.
    """
    spark, schema = batch.sparkSession, batch.schema
    parts = [tuple(r) for r in read_current(spark, root, name).collect()]
    buckets = parts[0][4] if parts else 256
    newest = max((last for *_, last, _ in parts if last), default=None)
    taken = batch.where(F.col("payment_date").isNotNull() if newest is None
                        else F.col("payment_date") > F.date_sub(F.lit(newest), lookback_days)).dropDuplicates(["payment_id"])
    touched = {r["bucket"] for r in taken.select(_bucket(buckets)).distinct().collect()}
    rewritten = {b for b in touched if sum(part[0] == b for part in parts) >= MOST_PARTS}
    asked = [path for b, path, *_ in parts if b in touched - rewritten]
    stored_ids = _read(spark, asked, schema).select("payment_id")
    rewritten |= {r["bucket"] for r in stored_ids.join(taken.select("payment_id"), "payment_id", "left_semi")
                  .select(_bucket(buckets)).distinct().collect()}
    kept = _read(spark, [path for b, path, *_ in parts if b in rewritten], schema).join(
        taken.select("payment_id"), "payment_id", "left_anti").select(*batch.columns)
    if touched:
        parts = [part for part in parts if part[0] not in rewritten] + _add_parts(kept.unionByName(taken), root, name, buckets)
        _list_parts(spark, parts, root, name)
    change = F.when(F.col("bucket").isin(*rewritten), "rewritten").when(F.col("bucket").isin(*touched), "extended").otherwise("unchanged")
    return (read_current(spark, root, name).groupBy("bucket")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("parts")).withColumn("change", change))

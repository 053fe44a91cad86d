"""Refresh jobs: rebuild, gate, store and export the reserving marts.

Every stored table is written under a root folder as numbered versions (see
:mod:`actuarium.sources.sinks`), so a run that fails half-way leaves the
previous marts readable. The incurred triangle is stored first and the marts
derived from it read the stored copy: the claim-level work runs once per
refresh, and the lineage of the small marts is cut at the stored triangle.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuarium.operators import triangles
from actuarium.operators.quality import gate
from actuarium.plans import marts as mart_plans
from actuarium.plans.checks import layer_report, source_report
from actuarium.plans.tables import Tables
from actuarium.session import materialize
from actuarium.sources.sinks import (
    publish_set,
    read_exported_csv,
    write_csv,
    write_mart,
)


REPORT = "layer string, table_name string, column_name string, check_type string, severity string, failures long, status string"


class PublishBlocked(RuntimeError):
    """A source check failed with severity error, so no mart was written."""


def _counts(spark: SparkSession, paths: dict[str, str], label: str = "mart_name") -> DataFrame:
    out = None
    for name, path in paths.items():
        c = spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias(label), F.col("count").alias("row_count"))
        out = c if out is None else out.unionByName(c)
    return out


def _write_all(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write independent marts concurrently: Spark runs jobs submitted from
    several threads side by side, so small marts do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(write_mart, df, root, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def write_marts(t: Tables, root: str, payments: DataFrame | None = None, publish: bool = True) -> dict[str, str]:
    """Build and store the six marts under ``root``; returns each new version's path.

    They are published as one set, after the last is written; a build that fails before
    leaves the set before it in place. Without ``publish`` they are only stored.

    The cohort development (bounded by accident months x calendar months) is
    computed once and both triangles derive from it; the marts after the
    incurred triangle read its stored version.
    """
    spark = t.spark
    pay = payments if payments is not None else t.payments
    sc = triangles.segmented_claims(t.claims)
    dev = materialize(triangles.cohort_development(sc, pay, t.calendar))
    paths = _write_all({
        "paid_triangle": triangles.paid_triangle_from_development(dev),
        "incurred_triangle": triangles.incurred_triangle(
            t.claims, pay, t.reserves, t.calendar, seg_claims=sc, development=dev),
    }, root)
    tri = spark.read.parquet(paths["incurred_triangle"])
    factors_path = write_mart(mart_plans.as_coded_factors(tri), root, "cumulative_ldf")
    paths["cumulative_ldf"] = factors_path
    derived = mart_plans.marts_from_triangle(t, tri, spark.read.parquet(factors_path))
    paths.update(_write_all({name: derived[name] for name in
                             ("ultimate_loss", "loss_ratio_by_ay", "exposure_alignment")}, root))
    if publish:
        publish_set(spark, root, paths)
    return {n: paths[n] for n in mart_plans.MART_NAMES}


def reserving_full_refresh(spark: SparkSession, data_dir: str, root: str,
                           require_clean_sources: bool = False) -> DataFrame:
    """Rebuild every mart from the raw tables and replace each stored mart in full.

    No earlier output is read. With ``require_clean_sources`` the source checks
    run first and any error blocks publishing. Returns rows written per mart.
    """
    t = Tables(spark, data_dir)
    if require_clean_sources:
        source_quality_gate(spark, data_dir, root, publish=False, raise_on_error=True)
    return _counts(spark, write_marts(t, root))


def source_quality_gate(spark: SparkSession, data_dir: str, root: str, publish: bool = True,
                        raise_on_error: bool = False) -> DataFrame:
    """Run the source checks, store the report, and publish the marts only when
    no check fails. Returns the stored report."""
    t = Tables(spark, data_dir)
    path = write_mart(source_report(t), root, "source_quality_report")
    report = spark.read.parquet(path)
    if gate(report):
        if publish:
            write_marts(t, root)
    elif raise_on_error:
        raise PublishBlocked("source checks failed; no mart was published")
    return report


def checked_refresh(spark: SparkSession, data_dir: str, root: str,
                    layers: Sequence[str] = ("staging", "intermediate", "mart")) -> DataFrame:
    """Build the marts, check every relation of these layers, and publish the marts only if
    no check of severity error fails. Warnings never block.

    The marts are checked as they were stored, before any reader sees them. Returns the
    stored report, one row per declared check.
    """
    t = Tables(spark, data_dir)
    paths = write_marts(t, root, publish=False)
    verdicts = layer_report(t, {name: spark.read.parquet(path) for name, path in paths.items()}, layers)
    report = spark.read.parquet(write_mart(spark.createDataFrame(verdicts, REPORT).coalesce(1), root, "quality_report"))
    if gate(report):
        publish_set(spark, root, paths)
    return report


def export_marts_csv(spark: SparkSession, data_dir: str, export_root: str) -> DataFrame:
    """Write each mart as a headed CSV folder ``<export_root>/<mart>``, replacing
    earlier exports. The marts are computed once and stored, then exported. Returns the data rows written per mart, read back from the
    CSV with the mart's schema."""
    stored = write_marts(Tables(spark, data_dir), f"{export_root.rstrip('/')}/_stored")
    out = None
    for name in mart_plans.MART_NAMES:
        df = spark.read.parquet(stored[name])
        path = write_csv(df, f"{export_root.rstrip('/')}/{name}")
        c = read_exported_csv(spark, path, df.schema).groupBy().count().select(
            F.lit(name).alias("mart_name"), F.col("count").alias("row_count"))
        out = c if out is None else out.unionByName(c)
    return out


def merge_payments(stored: DataFrame, batch: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Stored payments upserted with the batch rows dated after the stored maximum.

    M = the largest stored payment date. Batch rows dated strictly after
    M - ``lookback_days`` (all dated rows when the store is empty) are taken, one
    per payment id; stored rows with a taken id are replaced, the others kept as
    they are. With the default of 0, rows dated on M or earlier are skipped; a
    lookback re-reads that margin so late rows are upserted too. Running the merge
    again with the same batch on its output changes nothing.
    """
    stored_max = stored.agg(F.max("payment_date")).scalar()
    cutoff = F.date_sub(F.coalesce(stored_max, F.lit("0001-12-31").cast("date")), lookback_days)
    taken = (batch.where(F.col("payment_date") > cutoff)
             .dropDuplicates(["payment_id"]))
    kept = stored.join(taken.select("payment_id"), "payment_id", "left_anti")
    cols = stored.columns
    return kept.select(*cols).unionByName(taken.select(*cols))


def incremental_payments_load(spark: SparkSession, stored: DataFrame, batch: DataFrame,
                              root: str, name: str = "payments",
                              lookback_days: int = 0) -> str:
    """Merge a batch into the stored payments and write the result as a new
    version of ``name`` under ``root``, never over the input it read. A rerun
    after a stop writes the same table again. Returns the new version's path."""
    return write_mart(merge_payments(stored, batch, lookback_days), root, name)


def monthly_close_refresh(spark: SparkSession, data_dir: str, root: str,
                          stored: DataFrame | None = None) -> DataFrame:
    """Month-end close: store the merged payments, then rebuild and store the
    incurred triangle from them. Returns the stored triangle.

    The batch is merged into ``raw_payments``, or into ``stored`` to go on from an
    earlier month's merged table.
    """
    t = Tables(spark, data_dir)
    merged_path = incremental_payments_load(
        spark, t.payments if stored is None else stored, t.payments_incoming, root)
    merged = spark.read.parquet(merged_path)
    tri_path = write_mart(mart_plans.incurred_triangle(t, merged), root, "incurred_triangle")
    return spark.read.parquet(tri_path)

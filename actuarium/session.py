"""Session settings and the shared storage folder."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "actuarium",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the reserving jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``, or from the checkpoint folder set on the
    running context. Without either, a session on one machine uses its warehouse
    folder; on a cluster that may be a folder that only the driver sees, so the job
    fails there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if sc_dir.isDefined():
        return sc_dir.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_actuarium"


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for one job's stored outputs over one input folder.

    Outputs of different input folders never mix: the folder name carries a
    digest of the input path.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{digest}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set to the shared folder if none is set."""
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if sc_dir.isDefined():
        return sc_dir.get()
    path = f"{shared_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    For results that several branches of a job read (a triangle, its factors):
    the rows are computed once, written to the reliable checkpoint folder and
    read from there, so later stages neither recompute the claim-level work nor
    depend on executors that may since have been lost. Use it only for results
    whose size is bounded independently of the portfolio size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    snapshot = kept.checkpoint(eager=True)
    kept.unpersist()
    return snapshot

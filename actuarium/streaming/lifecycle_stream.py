"""Structured Streaming over the claim lifecycle log and payments.

Sources are file streams: new Parquet files landing in a folder are picked up
in order, and each query keeps its progress and state in a checkpoint folder,
so a stopped query restarts where it left off with nothing lost or repeated.

Repeated deliveries are dropped with streaming de-duplication on the record id.
Deliveries can arrive long after their event time, so the de-duplication state
is not bounded by a watermark: it holds every id seen (the RocksDB state store
keeps that on disk). Per-claim results are emitted in update mode and stored as
a change log, one folder per micro-batch, written idempotently so a replayed
batch overwrites itself; :func:`current_state` resolves the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from actuarium.functions.money import MONEY
from actuarium.operators.lifecycle import EVENT_TYPES, clean_text
from actuarium.sources.sinks import VERSION_PREFIX, numbered_folders

BATCH_COL = "batch_id"
SNAPSHOTS = "_snapshots"  # after the change log's path


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: one file, or a folder in which part files arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern that only this path matches, it may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def distinct_deliveries(events: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Each transaction once, however often it is delivered.

    Without ``max_lateness`` the de-duplication state keeps every id seen, so a
    repeat arriving at any later time is still dropped. Where the feed bounds how
    late a delivery can be relative to the newest event seen (for example
    ``"120 days"``), that bound keeps the state to the ids within it; a delivery
    later than the bound is then dropped by the watermark, so choose it above
    the feed's real lateness.
    """
    if max_lateness is None:
        return events.dropDuplicates(["transaction_id"])
    # Watermarks need a zoned timestamp; the wall-clock time is read as UTC.
    timed = events.withColumn("__event_time",
                              F.to_utc_timestamp(F.col("event_timestamp").cast("timestamp"),
                                                 "UTC"))
    return (timed.withWatermark("__event_time", max_lateness)
            .dropDuplicatesWithinWatermark(["transaction_id"])
            .drop("__event_time"))


def ingest_transactions(events: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True,
                        max_lateness: str | None = None) -> StreamingQuery:
    """Append each distinct transaction once to the staged table at ``table_path``.

    Values pass through unchanged; the file sink commits each micro-batch
    atomically with the checkpoint, so readers never see a partial batch.
    """
    writer = (distinct_deliveries(events, max_lateness)
              .writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def claim_status_updates(events: DataFrame) -> DataFrame:
    """Per claim: the type and time of its latest event (ties to the larger
    transaction id) and its number of distinct kept events."""
    kept = (events.dropDuplicates(["transaction_id"])
            .withColumn("event_type", clean_text("event_type"))
            .where(F.col("event_type").isin(*EVENT_TYPES) & F.col("claim_id").isNotNull()))
    latest = F.max(F.struct("event_timestamp", "transaction_id", "event_type"))
    return (kept.groupBy("claim_id")
            .agg(latest.alias("latest"), F.count(F.lit(1)).alias("n_events"))
            .select("claim_id", F.col("latest.event_type").alias("status"),
                    F.col("latest.event_timestamp").alias("status_time"), "n_events"))


def paid_to_date_updates(payments: DataFrame) -> DataFrame:
    """Per claim: exact paid to date (0 when every amount is null), number of
    distinct payments and the latest payment date."""
    distinct = payments.dropDuplicates(["payment_id"]).where(F.col("claim_id").isNotNull())
    return (distinct.groupBy("claim_id")
            .agg(F.sum(F.col("payment_amount").cast(MONEY)).alias("paid"),
                 F.count(F.lit(1)).alias("n_payments"),
                 F.max("payment_date").alias("last_payment_date"))
            .select("claim_id",
                    F.round(F.coalesce("paid", F.lit(0).cast(MONEY)), 2).cast("double")
                    .alias("paid_to_date"),
                    "n_payments", "last_payment_date"))


def write_changes(updates: DataFrame, changes_path: str, checkpoint: str,
                  available_now: bool = True, key: Sequence[str] = ("claim_id",),
                  compact_every: int = 100) -> StreamingQuery:
    """Run an update-mode aggregation, storing each micro-batch's changed rows
    under ``<changes_path>/batch_id=<n>``; a replayed batch replaces its folder.
    After every ``compact_every`` batches the log is summed up by :func:`compact`."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/{BATCH_COL}={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, changes_path, key)

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest(spark: SparkSession, changes_path: str, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Latest row per key with the batch it came from, and the newest batch read: the
    newest complete snapshot and the batches after it."""
    snapshots = [s for s in numbered_folders(spark, f"{changes_path}{SNAPSHOTS}") if s[2]]
    through = snapshots[-1][0] if snapshots else -1
    later = [b for b in numbered_folders(spark, changes_path, f"{BATCH_COL}=") if b[2] and b[0] > through]
    parts = [spark.read.parquet(snapshots[-1][1])] if snapshots else []
    if later or not snapshots:
        parts.append(spark.read.option("basePath", changes_path).parquet(*[path for _, path, _ in later] or [changes_path]))
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in changes.columns if c not in (*key, BATCH_COL)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v")
    rows = changes.groupBy(*key).agg(latest, F.max(BATCH_COL).alias(BATCH_COL))
    return rows.select(*key, "__v.*", BATCH_COL), max([through, *(n for n, _, _ in later)])


def compact(spark: SparkSession, changes_path: str, key: Sequence[str]) -> None:
    """Write the latest row per key as a snapshot, numbered by the last batch in it.

    Readers then take the snapshot and later batches alone. Until it is complete they use
    the one before, and no change is removed, so a stop half-way loses nothing.
    """
    rows, through = _latest(spark, changes_path, key)
    done = {n for n, _, complete in numbered_folders(spark, f"{changes_path}{SNAPSHOTS}") if complete}
    if through >= 0 and through not in done:
        rows.write.mode("overwrite").parquet(f"{changes_path}{SNAPSHOTS}/{VERSION_PREFIX}{through:05d}")


def current_state(spark: SparkSession, changes_path: str, key: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Latest stored row per key across the change log."""
    return _latest(spark, changes_path, key)[0].select(*columns)

"""Streams end equal to the batch computation, across stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from actuarium import jobs, schemas
from actuarium.streaming import (
    claim_status_updates,
    compact,
    current_state,
    file_stream,
    ingest_transactions,
    paid_to_date_updates,
    write_changes,
)
from tests.compare import diff_rows


def collect(df):
    return [tuple(r) for r in df.collect()]


def _land_in_parts(spark, df, folder, n):
    """Split a table into n files landing one after another, repeats and all."""
    parts = df.withColumn("__part", F.abs(F.hash(*df.columns)) % n)
    for i in range(n):
        (parts.where(F.col("__part") == i).drop("__part").coalesce(1)
         .write.mode("append").parquet(folder))


def test_ingest_survives_restart(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/raw_transactions.parquet")
    landing = f"{scratch}/landing"
    _land_in_parts(spark, events.limit(0), landing, 1)
    _land_in_parts(spark, events.where("hash(transaction_id) % 2 = 0"), landing, 2)
    src = file_stream(spark, landing, schemas.RAW_TRANSACTIONS)
    ingest_transactions(src, f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    _land_in_parts(spark, events, landing, 3)  # the rest, plus repeats of what was sent
    src = file_stream(spark, landing, schemas.RAW_TRANSACTIONS)
    ingest_transactions(src, f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/table")
    assert got.count() == events.select("transaction_id").distinct().count()
    assert not diff_rows(collect(got), collect(events.distinct()))


def test_claim_status_survives_restart(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/raw_transactions.parquet")
    landing = f"{scratch}/landing"
    _land_in_parts(spark, events.where("hash(claim_id) % 3 = 0"), landing, 2)
    for _ in range(2):
        src = file_stream(spark, landing, schemas.RAW_TRANSACTIONS, max_files_per_trigger=1)
        write_changes(claim_status_updates(src), f"{scratch}/chg", f"{scratch}/ck").awaitTermination()
        _land_in_parts(spark, events, landing, 2)
    src = file_stream(spark, landing, schemas.RAW_TRANSACTIONS)
    write_changes(claim_status_updates(src), f"{scratch}/chg", f"{scratch}/ck").awaitTermination()
    got = current_state(spark, f"{scratch}/chg", ["claim_id"],
                        ["claim_id", "status", "status_time", "n_events"])
    want = claim_status_updates(events)
    assert not diff_rows(collect(got), collect(want))


def test_compacted_change_log_reads_only_its_tail(spark, scratch):
    key, columns = ["claim_id"], ["claim_id", "status"]
    log = f"{scratch}/log"

    def change(batch, rows):  # invented claims
        spark.createDataFrame(rows, "claim_id string, status string").coalesce(1).write.parquet(f"{log}/batch_id={batch}")

    def state():
        found = current_state(spark, log, key, columns)
        return dict(collect(found)), {f.split("/log")[1].rsplit("/", 1)[0] for f in found.inputFiles()}

    change(0, [("a", "open"), ("b", "open")])
    change(1, [("a", "closed")])
    compact(spark, log, key)
    compact(spark, log, key)
    assert state() == ({"a": "closed", "b": "open"}, {"_snapshots/v00001"})
    change(2, [("b", None), ("c", "open")])
    # A snapshot that was never finished is passed over.
    spark.createDataFrame([("z", "lost", 2)], "claim_id string, status string, batch_id int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}_snapshots/v00002")
    want = {"a": "closed", "b": None, "c": "open"}
    assert state() == (want, {"_snapshots/v00001", "/batch_id=2"})
    compact(spark, log, key)
    assert state() == (want, {"_snapshots/v00002"})


def test_streams_compact_as_they_go(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/raw_transactions.parquet")
    _land_in_parts(spark, events, f"{scratch}/landing", 5)
    src = file_stream(spark, f"{scratch}/landing", schemas.RAW_TRANSACTIONS, max_files_per_trigger=1)
    write_changes(claim_status_updates(src), f"{scratch}/chg", f"{scratch}/ck", compact_every=2).awaitTermination()
    got = current_state(spark, f"{scratch}/chg", ["claim_id"], ["claim_id", "status", "status_time", "n_events"])
    assert any("_snapshots/v00003" in f for f in got.inputFiles())
    assert not diff_rows(collect(got), collect(claim_status_updates(events)))


def test_paid_to_date_stream_matches_batch(spark, odd):
    got = jobs.paid_to_date_stream(spark, odd)
    want = paid_to_date_updates(spark.read.parquet(f"{odd}/raw_payments.parquet"))
    assert not diff_rows(collect(got), collect(want))
    again = jobs.paid_to_date_stream(spark, odd)  # restart: nothing new, same result
    assert not diff_rows(collect(again), collect(want))


def test_bounded_lateness_keeps_rows_within_the_bound(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/raw_transactions.parquet")
    landing = f"{scratch}/landing"
    _land_in_parts(spark, events, landing, 2)
    src = file_stream(spark, landing, schemas.RAW_TRANSACTIONS)
    ingest_transactions(src, f"{scratch}/table", f"{scratch}/ck",
                        max_lateness="3650 days").awaitTermination()
    got = spark.read.parquet(f"{scratch}/table")
    assert not diff_rows(collect(got), collect(events.distinct()))


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize("name", ["transactions_stream_ingest", "claim_status_stream", "paid_to_date_stream"])
def test_streams_read_single_files_and_folders_alike(spark, sf0001, scratch, name, parts):
    for table in ("raw_transactions", "raw_payments"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(parts).write.parquet(f"{scratch}/{table}.parquet")
    got = collect(getattr(jobs, name)(spark, scratch))
    assert got and not diff_rows(got, collect(getattr(jobs, name)(spark, sf0001)))

"""Stored marts, exports, source loading and payment upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from actuarium import schemas
from actuarium.plans import marts as mart_plans
from actuarium.plans import refresh
from actuarium.plans.tables import Tables
from actuarium.sources import raw, sinks
from tests.compare import diff_rows


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_full_refresh_replaces_each_mart(spark, sf0001, scratch):
    first = {r["mart_name"]: r["row_count"]
             for r in refresh.reserving_full_refresh(spark, sf0001, scratch).collect()}
    again = {r["mart_name"]: r["row_count"]
             for r in refresh.reserving_full_refresh(spark, sf0001, scratch).collect()}
    assert first == again
    assert set(first) == set(mart_plans.MART_NAMES)
    built = mart_plans.build_marts(Tables(spark, sf0001))
    for name in mart_plans.MART_NAMES:
        stored = sinks.read_current(spark, scratch, name)
        assert stored.count() == first[name]
        assert not diff_rows(collect(stored), collect(built[name]))


def test_failed_write_leaves_previous_version_readable(spark, scratch):
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.write_mart(good, scratch, "m")
    bad = spark.range(3).select((F.lit(1) / F.lit(0)).cast("int").alias("k"),
                                F.raise_error(F.lit("made-up failure for the test")).alias("v"))
    with pytest.raises(Exception):
        sinks.write_mart(bad, scratch, "m")
    assert collect(sinks.read_current(spark, scratch, "m")) == [(1, "a")]


def test_csv_export_round_trips(spark, sf0001, scratch):
    counts = {r["mart_name"]: r["row_count"]
              for r in refresh.export_marts_csv(spark, sf0001, scratch).collect()}
    built = mart_plans.build_marts(Tables(spark, sf0001))
    for name, df in built.items():
        back = sinks.read_exported_csv(spark, f"{scratch}/{name}", df.schema)
        assert counts[name] == back.count()
        assert not diff_rows(collect(back), collect(df))
        with open(next(p for p in __import__("glob").glob(f"{scratch}/{name}/part-*"))) as f:
            header = f.readline().strip()
        assert header == ",".join(df.columns)


def test_csv_keeps_spaces_empty_text_and_line_breaks(spark, scratch):
    df = spark.createDataFrame([(1, " West "), (2, ""), (3, None), (4, 'a\nb "c", d'), (5, "\t")], "k int, v string")
    path = sinks.write_csv(df, f"{scratch}/text")
    assert sorted(collect(sinks.read_exported_csv(spark, path, df.schema))) == sorted(collect(df))


def test_monthly_close_follows_its_inputs(spark, sf0001, scratch):
    for name in ("raw_claims", "raw_reserve_snapshot", "raw_calendar", "raw_payments_incoming"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    payments = spark.read.parquet(f"{sf0001}/raw_payments.parquet")

    def paid(factor):
        (payments.withColumn("payment_amount", F.col("payment_amount") * factor)
         .write.mode("overwrite").parquet(f"{scratch}/raw_payments.parquet"))
        return refresh.monthly_close_refresh(spark, scratch, f"{scratch}/out").agg(F.sum("paid_to_date")).first()[0]

    assert paid(2) > 1.5 * paid(1)


def test_load_raw_sources_counts_and_publishes(spark, odd):
    got = {r["table_name"]: r["row_count"] for r in raw.load_raw_sources(spark, odd).collect()}
    for name, n in got.items():
        assert spark.read.parquet(f"{odd}/{name}.parquet").count() == n
        assert spark.table(name).count() == n


def test_schema_mismatch_fails_and_loads_nothing(spark, sf0001, scratch):
    for name in schemas.CORE_SOURCES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "raw_claims":
            df = df.withColumn("claimant_age", F.col("claimant_age").cast("string"))
        df.write.parquet(f"{scratch}/{name}.parquet")
    spark.catalog.dropTempView("raw_policy")
    with pytest.raises(raw.SchemaMismatch):
        raw.load_raw_sources(spark, scratch)
    assert not spark.catalog.tableExists("raw_policy")


def test_incremental_load_is_idempotent(spark, odd, scratch):
    t = Tables(spark, odd)
    first = refresh.incremental_payments_load(spark, t.payments, t.payments_incoming, scratch)
    merged = spark.read.parquet(first)
    second = refresh.incremental_payments_load(spark, merged, t.payments_incoming, scratch)
    assert first != second
    assert not diff_rows(collect(spark.read.parquet(second)), collect(merged))


def test_incremental_load_on_empty_store_takes_dated_rows(spark, odd):
    t = Tables(spark, odd)
    empty = spark.createDataFrame([], schemas.RAW_PAYMENTS)
    merged = refresh.merge_payments(empty, t.payments_incoming)
    want = t.payments_incoming.where("payment_date IS NOT NULL").dropDuplicates(["payment_id"])
    assert not diff_rows(collect(merged), collect(want))


def test_same_day_rows_are_skipped(spark):
    import datetime as dt

    stored = spark.createDataFrame([("P1", "C1", dt.date(2025, 12, 31), 10.0)],
                                   schemas.RAW_PAYMENTS)
    batch = spark.createDataFrame([("P2", "C1", dt.date(2025, 12, 31), 5.0),
                                   ("P3", "C1", dt.date(2026, 1, 2), 7.0),
                                   ("P3", "C1", dt.date(2026, 1, 2), 7.0),
                                   ("P1", "C1", dt.date(2026, 1, 5), 11.0),
                                   ("P4", "C1", None, 1.0)], schemas.RAW_PAYMENTS)
    got = sorted(collect(refresh.merge_payments(stored, batch)))
    assert got == [("P1", "C1", dt.date(2026, 1, 5), 11.0), ("P3", "C1", dt.date(2026, 1, 2), 7.0)]


def test_gate_blocks_publishing_on_dirty_sources(spark, odd, scratch):
    report = refresh.source_quality_gate(spark, odd, scratch)
    assert report.count() == 19
    assert report.where("status = 'error'").count() > 0
    assert sinks.current_version(spark, scratch, "ultimate_loss") is None
    with pytest.raises(refresh.PublishBlocked):
        refresh.reserving_full_refresh(spark, odd, scratch, require_clean_sources=True)


def test_lookback_upserts_late_rows(spark):
    import datetime as dt

    stored = spark.createDataFrame([("P1", "C1", dt.date(2025, 12, 31), 10.0),
                                    ("P0", "C1", dt.date(2025, 12, 1), 3.0)], schemas.RAW_PAYMENTS)
    batch = spark.createDataFrame([("P2", "C1", dt.date(2025, 12, 31), 5.0),
                                   ("P0", "C1", dt.date(2025, 12, 1), 4.0),
                                   ("P5", "C1", dt.date(2025, 11, 1), 1.0)], schemas.RAW_PAYMENTS)
    got = sorted(collect(refresh.merge_payments(stored, batch, lookback_days=31)))
    assert got == [("P0", "C1", dt.date(2025, 12, 1), 4.0), ("P1", "C1", dt.date(2025, 12, 31), 10.0),
                   ("P2", "C1", dt.date(2025, 12, 31), 5.0)]
    again = refresh.merge_payments(refresh.merge_payments(stored, batch, 31), batch, 31)
    assert sorted(collect(again)) == got


def test_read_csv_with_declared_schema(spark, sf0001, scratch):
    claims = spark.read.parquet(f"{sf0001}/raw_claims.parquet")
    sinks.write_csv(claims, f"{scratch}/claims_csv")
    back = raw.read_csv(spark, f"{scratch}/claims_csv", "raw_claims")
    assert back.schema == schemas.RAW_CLAIMS
    assert not diff_rows(collect(back), collect(claims))
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("claim_id,policy_number,accident_date,reported_date,loss_type,claimant_age\n")
        f.write("X1,P1,not-a-date,2020-01-01,glass,40\n")  # made-up malformed row
    with pytest.raises(Exception):
        raw.read_csv(spark, f"{scratch}/bad.csv", "raw_claims").collect()

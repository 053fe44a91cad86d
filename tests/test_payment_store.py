"""Payments in buckets hold what a full merge gives, and small batches leave most files alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from actuarium.plans import payment_store
from actuarium.plans.refresh import merge_payments
from actuarium.plans.tables import Tables
from actuarium.sources.sinks import read_current
from tests.compare import diff_rows

SCHEMA = "payment_id string, claim_id string, payment_date date, payment_amount double"


def collect(df):
    return [tuple(r) for r in df.collect()]


def paths(spark, root):
    return {r["path"] for r in read_current(spark, root, "payments").collect()}


def payments(spark, ids, day, amount):
    """Invented payments, all on one day of January."""
    return spark.createDataFrame([(i, "c", dt.date(2024, 1, day), amount) for i in ids], SCHEMA)


@pytest.mark.parametrize("lookback", [0, 60])
def test_upsert_equals_a_full_merge(spark, odd, scratch, lookback):
    t = Tables(spark, odd)
    payment_store.store_payments(t.payments, scratch, buckets=16)
    want = collect(merge_payments(t.payments, t.payments_incoming, lookback))
    for _ in range(2):
        payment_store.upsert_payments(t.payments_incoming, scratch, lookback_days=lookback)
        assert not diff_rows(collect(payment_store.stored_payments(spark, scratch, t.payments.schema)), want)


def test_only_buckets_with_corrected_payments_are_rewritten(spark, scratch):
    payment_store.store_payments(payments(spark, [f"p{i}" for i in range(300)], 1, 10.0), scratch, buckets=32)
    before = paths(spark, scratch)
    changes = payment_store.upsert_payments(payments(spark, ["p7", "p7"], 2, 11.0), scratch)
    assert changes.where("change = 'rewritten'").count() == 1
    assert len(before & paths(spark, scratch)) == len(before) - 1
    before = paths(spark, scratch)
    payment_store.upsert_payments(payments(spark, ["new"], 3, 12.0), scratch)
    assert before < paths(spark, scratch)
    found = payment_store.stored_payments(spark, scratch, SCHEMA)
    assert found.count() == 301
    assert collect(found.where("payment_id = 'p7'").select("payment_amount")) == [(11.0,)]


def test_parts_are_joined_and_empty_tables_work(spark, scratch):
    payment_store.store_payments(payments(spark, [], 1, 0.0), scratch, buckets=1)
    for day in range(1, 12):
        changes = payment_store.upsert_payments(payments(spark, [f"d{day}"], day, 1.0).withColumn(
            "payment_id", F.concat("payment_id", F.lit("x"))), scratch)
        assert changes.agg(F.max("parts")).collect()[0][0] <= payment_store.MOST_PARTS
    assert payment_store.stored_payments(spark, scratch, SCHEMA).count() == 11
    assert payment_store.upsert_payments(payments(spark, [], 1, 0.0), scratch).where("change <> 'unchanged'").count() == 0

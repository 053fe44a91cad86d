"""Publishing as a set: the gate over all layers, the catalog build, clean sources and
restated triangles."""

from __future__ import annotations

import pytest
from actuarium.plans import catalog, quarantine, refresh, restatement
from actuarium.plans import marts as mart_plans
from actuarium.plans.tables import Tables
from actuarium.sources import sinks
from tests.compare import diff_rows


def collect(df):
    return [tuple(r) for r in df.collect()]


def stored_marts(spark, root):
    return {name: sorted(collect(sinks.read_current(spark, root, name)), key=repr) for name in mart_plans.MART_NAMES}


def fail_after(monkeypatch, module, n):
    """Let the n-th table written from now on fail."""
    written = []

    def write(df, root, name, **options):
        written.append(name)
        if len(written) == n:
            raise OSError("made-up failure for the test")
        return sinks.write_mart(df, root, name, **options)

    monkeypatch.setattr(module, "write_mart", write)


def test_clean_sources_pass_the_gate_and_nothing_is_lost(spark, odd, scratch):
    report = quarantine.source_quarantine(spark, odd, scratch)
    paths = sinks.published_set(spark, scratch)
    for table in ("raw_policy", "raw_claims", "raw_payments", "raw_transactions"):
        clean, failing = (spark.read.parquet(paths[f"{part}/{table}"]) for part in ("clean", "quarantine"))
        every = clean.union(failing.select(clean.columns))
        source = spark.read.parquet(f"{odd}/{table}.parquet").distinct()
        assert every.count() == source.count() and every.exceptAll(source).count() == 0
        assert failing.count() == report.where(f"table_name = '{table}'").count()
    clean_folder = paths["clean/raw_policy"].rsplit("/", 1)[0]
    assert {r.status for r in refresh.source_quality_gate(spark, clean_folder, f"{scratch}/out", publish=False).collect()} == {"pass"}


def test_restated_triangle_equals_a_full_rebuild(spark, odd, scratch, monkeypatch):
    t = Tables(spark, odd)
    restatement.store_triangle(t, scratch)
    before = {r[:2]: r for r in collect(sinks.read_current(spark, scratch, "incurred_triangle"))}
    with monkeypatch.context() as m:
        fail_after(m, restatement, 3)
        with pytest.raises(OSError):
            restatement.restate_triangle(spark, t, t.payments_incoming, scratch)
    assert {r[:2]: r for r in collect(sinks.read_current(spark, scratch, "incurred_triangle"))} == before

    cells = collect(restatement.restate_triangle(spark, t, t.payments_incoming, scratch))
    payments = sinks.read_current(spark, scratch, "payments")
    assert not diff_rows(collect(payments), collect(restatement.merged_payments(t.payments, t.payments_incoming)))
    after = {r[:2]: r for r in collect(mart_plans.incurred_triangle(t, payments))}
    assert not diff_rows(collect(sinks.read_current(spark, scratch, "incurred_triangle")), list(after.values()))
    assert not diff_rows(cells, [(*k, before[k][3], r[3], round(r[3] - before[k][3], 2), before[k][5], r[5])
                                 for k, r in after.items() if r[3] != before[k][3]])
    assert collect(restatement.restate_triangle(spark, t, t.payments_incoming.orderBy("payment_id"), scratch)) == []
    assert not diff_rows(collect(sinks.read_current(spark, scratch, "incurred_triangle")), list(after.values()))

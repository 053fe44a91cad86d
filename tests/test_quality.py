"""Each check kind catches a planted fault and passes clean rows."""

from __future__ import annotations

import datetime as dt

from actuarium import jobs
from actuarium.operators import quality as q
from actuarium.plans.checks import LAYERS

D = dt.date


def claims(spark):
    # Made-up claims for the test: a null policy, a repeated row, an odd loss type
    # and a report before the accident.
    rows = [
        ("C1", "P1", D(2020, 1, 5), D(2020, 1, 6), "glass", 30),
        ("C2", None, D(2020, 2, 5), D(2020, 2, 6), "Glass", 30),
        ("C3", "P9", D(2020, 3, 5), D(2020, 3, 1), " theft", 30),
        ("C3", "P9", D(2020, 3, 5), D(2020, 3, 1), " theft", 30),
        ("C4", "P1", D(2020, 4, 5), None, None, None),
    ]
    return spark.createDataFrame(
        rows, "claim_id string, policy_number string, accident_date date, reported_date date, "
              "loss_type string, claimant_age int")


def test_not_null(spark):
    assert [r.claim_id for r in q.check_not_null(claims(spark), "policy_number").collect()] == ["C2"]


def test_unique_counts_repeats(spark):
    assert [tuple(r) for r in q.check_unique(claims(spark), "claim_id").collect()] == [("C3", 2)]


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1)], "k string, m int")
    assert [tuple(r) for r in q.check_unique_combination(df, ["k", "m"]).collect()] == [(None, 1, 2)]


def test_accepted_values_exact(spark):
    got = sorted(tuple(r) for r in q.check_accepted_values(
        claims(spark), "loss_type", ["collision", "bodily", "glass", "theft"]).collect())
    assert got == [(" theft", 2), ("Glass", 1)]


def test_relationship(spark):
    policy = spark.createDataFrame([("P1",)], "policy_number string")
    got = q.check_relationship(claims(spark), "policy_number", policy, "policy_number")
    assert sorted(r.claim_id for r in got.collect()) == ["C3", "C3"]


def test_expression_and_date_order(spark):
    c = claims(spark)
    assert q.check_expression(c, "reported_date >= accident_date").count() == 2
    assert q.check_date_order(c, "accident_date", "reported_date").count() == 2


def test_non_negative(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "x double")
    assert q.check_non_negative(df, "x").count() == 1


def test_run_checks_verdicts(spark):
    c = claims(spark)
    checks = [q.Check("c", "policy_number", "not_null"),
              q.Check("c", "claim_id", "unique", q.WARN),
              q.Check("c", "claimant_age", "non_negative")]
    got = {r.check_type: (r.failures, r.status) for r in q.run_checks(checks, {"c": c}).collect()}
    assert got == {"not_null": (1, "error"), "unique": (1, "warn"), "non_negative": (0, "pass")}


def test_declared_check_counts():
    counts = {layer: len(checks) for layer, checks in LAYERS.items()}
    assert counts == {"source": 19, "staging": 63, "intermediate": 40, "mart": 24}
    warns = sum(c.severity == q.WARN for checks in LAYERS.values() for c in checks)
    assert warns == 8


def test_quality_report_over_all_layers(spark, sf0001):
    report = jobs.quality_report(spark, sf0001).collect()
    assert len(report) == 146
    assert {r.layer for r in report} == {"source", "staging", "intermediate", "mart"}
    assert all(r.status in ("pass", "warn", "error") for r in report)
    assert any(r.status == "error" for r in report)

"""Plan shape: built-in expressions only, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from actuarium import jobs

CORE = ["paid_triangle", "incurred_triangle", "claim_monthly_paid", "claim_incurred",
        "paid_as_of", "installment_schedule", "handler_monthly_activity", "exposure_summary",
        "earn_exposure", "macro_loadings", "expected_claims"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_udf_or_cartesian(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p


def test_as_of_filters_reach_the_scan(spark, sf0001):
    p = plan(jobs.incurred_triangle_as_of(spark, sf0001))
    assert "PushedFilters: [IsNotNull(payment_date), LessThanOrEqual(payment_date" in p


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan(jobs.paid_triangle(spark, sf0001))
    assert "ReadSchema: struct<claim_id:string,accident_date:date>" in p
    assert "policy_number" not in p


def test_triangle_has_no_claim_level_window(spark, sf0001):
    p = plan(jobs.incurred_triangle(spark, sf0001))
    assert "partitionBy(claim_id" not in p
    for line in p.splitlines():
        if "Window [" in line:
            assert "claim_id" not in line.split("Window [", 1)[1].split("]", 1)[0]


@pytest.mark.parametrize("name", [
    "payments_enriched", "paid_triangle", "incurred_triangle", "claim_incurred", "paid_as_of", "learning_curve_reserve",
    "claim_lifecycle_milestones", "lifecycle_events", "handler_monthly_activity", "open_claim_inventory"])
def test_payments_and_log_are_grouped_by_hashing(spark, sf0001, name):
    sorts = [line for line in plan(getattr(jobs, name)(spark, sf0001)).splitlines() if "SortAggregate" in line]
    assert not [s for s in sorts if "payment_id" in s or "transaction_id" in s or "month" in s]

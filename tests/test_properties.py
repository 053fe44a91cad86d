"""Laws the operators obey on the sample data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from actuarium import jobs
from actuarium.operators import chain_ladder as cl
from actuarium.operators import enrich, triangles
from actuarium.plans import marts
from actuarium.plans.tables import Tables
from tests.compare import diff_rows


def collect(df):
    return [tuple(r) for r in df.collect()]


def claim_level_paid_triangle(claims, payments, calendar):
    """The paid triangle by its plain definition, from one row per claim and month."""
    return (enrich.development_age(claims, payments, calendar)
            .groupBy("accident_year", F.col("development_month").alias("dev_month"))
            .agg(F.sum("paid_to_date").alias("paid_to_date"), F.countDistinct("claim_id").alias("n_claims")))


def test_cohort_triangle_equals_claim_level_triangle(spark, odd):
    t = Tables(spark, odd)
    cohort = triangles.paid_triangle(t.claims, t.payments, t.calendar)
    claim_level = claim_level_paid_triangle(t.claims, t.payments, t.calendar)
    cols = ["accident_year", "dev_month", "paid_to_date", "n_claims"]
    assert not diff_rows(collect(cohort.select(cols)), collect(
        claim_level.select(*cols[:2], F.col("paid_to_date").cast("double"), "n_claims")))


def test_incurred_is_paid_plus_reserve(spark, sf001):
    tri = jobs.incurred_triangle(spark, sf001).collect()
    assert tri
    for r in tri:
        assert r["incurred_amount"] == pytest.approx(r["paid_to_date"] + r["reserve_amount"],
                                                     abs=0.011)
        assert r["dev_year"] == r["valuation_year"] - r["accident_year"] + 1


def test_triangle_is_claim_incurred_summed(spark, odd):
    by_claim = (jobs.claim_incurred(spark, odd)
                .groupBy("accident_year", "valuation_year")
                .agg(F.round(F.sum("incurred_amount"), 2).alias("inc")))
    tri = jobs.incurred_triangle(spark, odd).select("accident_year", "valuation_year",
                                                    F.col("incurred_amount").alias("inc"))
    assert not diff_rows(collect(by_claim), collect(tri), abs_=0.011)


def test_factor_directions_meet_at_the_ends(spark, sf001):
    coded = jobs.cumulative_ldf(spark, sf001).orderBy("dev_year_from").collect()
    to_ult = jobs.cumulative_ldf_to_ultimate(spark, sf001).orderBy("dev_year_from").collect()
    assert to_ult[0]["cumulative_ldf"] == pytest.approx(coded[-1]["cumulative_ldf"])
    assert to_ult[-1]["cumulative_ldf"] == pytest.approx(to_ult[-1]["ldf"])


def test_regional_ultimates_add_up_to_the_portfolio(spark, sf001):
    regional = (jobs.regional_loss_ratio(spark, sf001).groupBy("accident_year")
                .agg(F.sum("ultimate_loss").alias("u")).collect())
    portfolio = {r["accident_year"]: r["ultimate_loss"]
                 for r in jobs.ultimate_loss(spark, sf001).collect()}
    regional = {r["accident_year"]: r["u"] for r in regional if r["u"] is not None}
    assert regional
    for year, total in regional.items():
        n_regions = 8  # rounding to cents per region
        assert total == pytest.approx(portfolio[year], abs=0.005 * n_regions + 1e-6)


def test_regional_triangle_adds_up_to_the_portfolio(spark, sf001):
    reg = (jobs.incurred_triangle_by_region(spark, sf001)
           .groupBy("accident_year", "valuation_year")
           .agg(F.sum("incurred_amount").alias("inc")))
    tri = jobs.incurred_triangle(spark, sf001).select(
        "accident_year", "valuation_year", F.col("incurred_amount").alias("inc"))
    assert not diff_rows(collect(reg), collect(tri), abs_=0.1)


def test_segments_do_not_depend_on_each_other(spark, sf001):
    t = Tables(spark, sf001)
    by = ["loss_type"]
    all_segments = jobs.ultimate_loss_by_loss_type(spark, sf001).where("loss_type = 'bodily'")
    bodily_claims = t.claims.where("loss_type = 'bodily'")
    tri = triangles.incurred_triangle(bodily_claims, t.payments, t.reserves, t.calendar, by=by)
    alone = cl.ultimate_loss(tri, cl.cumulative_ldf(cl.average_ldf(cl.link_ratios(tri, by), by),
                                                     by), by)
    assert not diff_rows(collect(all_segments), collect(alone))


def test_as_of_far_future_equals_the_triangle(spark, odd):
    t = Tables(spark, odd)
    later = triangles.incurred_triangle_as_of(t.claims.where("reported_date IS NOT NULL"),
                                              t.payments, t.reserves, t.calendar, "2100-01-01")
    now = triangles.incurred_triangle(t.claims.where("reported_date IS NOT NULL"), t.payments,
                                      t.reserves, t.calendar)
    assert not diff_rows(collect(later.drop("as_of_date")), collect(now))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    tri = marts.incurred_triangle(t)
    spread = triangles.incurred_triangle(t.claims.repartition(13), t.payments.repartition(7),
                                         t.reserves.repartition(5), t.calendar)
    assert not diff_rows(collect(tri), collect(spread))


def test_exposure_summary_keeps_every_exposure_row(spark, odd):
    t = Tables(spark, odd)
    total = enrich.distinct_exposure(t.exposure).agg(F.sum("earned_premium")).first()[0]
    summary = enrich.exposure_summary(t.exposure, t.policy).agg(F.sum("earned_premium")).first()[0]
    assert summary == pytest.approx(total)


def test_approximate_counts_are_close(spark, sf001):
    exact = {(r["accident_year"], r["dev_month"]): r["n_claims"]
             for r in jobs.paid_triangle(spark, sf001).collect()}
    approx = {(r["accident_year"], r["dev_month"]): r["n_claims_approx"]
              for r in jobs.paid_triangle_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

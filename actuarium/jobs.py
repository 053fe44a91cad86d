"""Ready-to-run jobs: each takes a session and the folder holding the raw tables
(``<name>.parquet`` per table) and returns the result as a DataFrame.

These are the entry points a scheduler calls; the operators they compose live in
:mod:`actuarium.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuarium.operators import (
    accruals,
    claims_review,
    exposure,
    lifecycle,
    quality,
    reserve_risk,
    staging,
    triangles,
)
from actuarium.operators import chain_ladder as cl
from actuarium.operators import enrich
from actuarium.plans import marts
from actuarium.plans.tables import Tables
from actuarium.session import materialize


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Staging


def stage_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed policies with a hashed policy key."""
    return staging.stage_policy(_t(spark, data_dir).policy)


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claims with a hashed claim key."""
    return staging.stage_claims(_t(spark, data_dir).claims)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments."""
    return staging.stage_payments(_t(spark, data_dir).payments)


def stage_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reserve snapshots."""
    return staging.stage_reserves(_t(spark, data_dir).reserves)


def stage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly exposure."""
    return staging.stage_exposure(_t(spark, data_dir).exposure)


def stage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calendar with boolean flags."""
    return staging.stage_calendar(_t(spark, data_dir).calendar)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lifecycle log."""
    return staging.stage_transactions(_t(spark, data_dir).transactions)


# Enrichment


def claim_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched row per claim."""
    t = _t(spark, data_dir)
    return enrich.claim_base(t.claims, t.policy, t.calendar)


def payments_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with month, inflation and accident year."""
    t = _t(spark, data_dir)
    return enrich.payments_enriched(t.payments, t.claims, t.calendar)


def claim_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim x month spine."""
    t = _t(spark, data_dir)
    return enrich.claim_month_spine(t.claims, t.calendar)


def claim_monthly_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid per claim-month with running paid to date."""
    t = _t(spark, data_dir)
    return enrich.claim_monthly_paid(t.claims, t.payments, t.calendar)


def development_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-months with development ages."""
    t = _t(spark, data_dir)
    return enrich.development_age(t.claims, t.payments, t.calendar)


def reserves_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve snapshots with valuation month and accident year."""
    t = _t(spark, data_dir)
    return enrich.reserves_enriched(t.reserves, t.claims)


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earned exposure and premium by year and region."""
    t = _t(spark, data_dir)
    return enrich.exposure_summary(t.exposure, t.policy)


# Triangles and chain ladder


def paid_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid triangle by accident year and development month."""
    t = _t(spark, data_dir)
    return triangles.paid_triangle(t.claims, t.payments, t.calendar)


def paid_triangle_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid triangle with sketch-based claim counts."""
    t = _t(spark, data_dir)
    return triangles.paid_triangle_approx(t.claims, t.payments, t.calendar)


def claim_incurred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-level year-end paid, reserve and incurred."""
    t = _t(spark, data_dir)
    return triangles.claim_incurred(t.claims, t.payments, t.reserves, t.calendar)


def incurred_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incurred triangle by accident and valuation year."""
    return marts.incurred_triangle(_t(spark, data_dir))


def _stored_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incurred triangle computed once, for jobs that read it more than once."""
    return materialize(incurred_triangle(spark, data_dir))


def incurred_triangle_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incurred triangle per policy region."""
    t = _t(spark, data_dir)
    seg = enrich.claim_base(t.claims, t.policy, t.calendar).where(
        F.col("accident_date").isNotNull()).select(
        "claim_id", "accident_year", "accident_month", "region")
    return triangles.incurred_triangle(t.claims, t.payments, t.reserves, t.calendar,
                                       by=["region"], seg_claims=seg)


def incurred_triangle_as_of(spark: SparkSession, data_dir: str,
                            as_of: str = "2023-12-31") -> DataFrame:
    """Incurred triangle as known at an earlier date."""
    t = _t(spark, data_dir)
    return triangles.incurred_triangle_as_of(t.claims, t.payments, t.reserves, t.calendar, as_of)


def link_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-to-age incurred ratios."""
    return cl.link_ratios(incurred_triangle(spark, data_dir))


def average_ldf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple-average development factors."""
    return cl.average_ldf(link_ratios(spark, data_dir))


def volume_weighted_ldf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted development factors."""
    return cl.volume_weighted_ldf(link_ratios(spark, data_dir))


def cumulative_ldf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor table with the as-coded cumulative factor (ages up to each age)."""
    return cl.cumulative_ldf(average_ldf(spark, data_dir))


def cumulative_ldf_to_ultimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor table with the cumulative factor to ultimate."""
    return cl.cumulative_ldf_to_ultimate(average_ldf(spark, data_dir))


def latest_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells at the latest valuation year."""
    return cl.latest_diagonal(incurred_triangle(spark, data_dir))


def ultimate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate loss per accident year, as-coded factors."""
    tri = _stored_triangle(spark, data_dir)
    return cl.ultimate_loss(tri, marts.as_coded_factors(tri))


def chain_ladder_as_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate loss per accident year with volume-weighted factors to ultimate."""
    tri = _stored_triangle(spark, data_dir)
    return cl.ultimate_loss(tri, marts.documented_factors(tri))


def loss_ratio_by_ay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per triangle cell over the year's premium, as-coded factors."""
    t = _t(spark, data_dir)
    tri = materialize(marts.incurred_triangle(t))
    return cl.loss_ratio_by_ay(tri, marts.as_coded_factors(tri), enrich.premium_by_year(t.exposure))


def loss_ratio_by_ay_as_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per triangle cell with factors to ultimate."""
    t = _t(spark, data_dir)
    tri = materialize(marts.incurred_triangle(t))
    return cl.loss_ratio_by_ay(tri, marts.documented_factors(tri),
                               enrich.premium_by_year(t.exposure))


def exposure_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure rows with the year's portfolio ultimate."""
    t = _t(spark, data_dir)
    tri = materialize(marts.incurred_triangle(t))
    ult = cl.ultimate_loss(tri, marts.as_coded_factors(tri))
    return cl.exposure_alignment(enrich.exposure_summary(t.exposure, t.policy), ult)


def regional_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's own ultimate over its own premium."""
    t = _t(spark, data_dir)
    seg = enrich.claim_base(t.claims, t.policy, t.calendar).where(
        F.col("accident_date").isNotNull()).select(
        "claim_id", "accident_year", "accident_month", "region")
    cells = materialize(triangles.incurred_cells(t.claims, t.payments, t.reserves, t.calendar,
                                                 by=["region"], seg_claims=seg))
    tri = triangles.portfolio_triangle(cells, ["region"])
    return cl.regional_loss_ratio(cells, marts.as_coded_factors(tri),
                                  enrich.exposure_summary(t.exposure, t.policy))


def ultimate_loss_by_loss_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain ladder per loss type, each with its own triangle and factors."""
    t = _t(spark, data_dir)
    by = ["loss_type"]
    tri = materialize(triangles.incurred_triangle(t.claims, t.payments, t.reserves, t.calendar,
                                                  by=by))
    f = cl.cumulative_ldf(cl.average_ldf(cl.link_ratios(tri, by), by), by)
    return cl.ultimate_loss(tri, f, by)


def triangle_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and projected incurred cells."""
    tri = _stored_triangle(spark, data_dir)
    return cl.triangle_completion(tri, cl.average_ldf(cl.link_ratios(tri)))


# Reserve risk and reviews


def reserve_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding development per accident year with its standard error."""
    return reserve_risk.reserve_standard_error(_stored_triangle(spark, data_dir))


def bornhuetter_ferguson_ultimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate loss per accident year, the part still to come expected from premium."""
    tri = _stored_triangle(spark, data_dir)
    return reserve_risk.bornhuetter_ferguson(tri, marts.documented_factors(tri),
                                             enrich.premium_by_year(_t(spark, data_dir).exposure))


def ultimate_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate losses as each past year-end would have estimated them."""
    t = _t(spark, data_dir)
    return reserve_risk.ultimate_loss_backtest(materialize(
        reserve_risk.triangles_as_known(t.claims, t.payments, t.reserves, t.calendar)))


def case_reserve_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reserves at past year-ends against what the claims have cost since."""
    t = _t(spark, data_dir)
    return claims_review.case_reserve_runoff(t.claims, t.payments, t.reserves)


def policyholder_loss_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium, claims and losses per policyholder and year."""
    t = _t(spark, data_dir)
    return claims_review.policyholder_loss_run(t.policy, t.exposure, t.claims, t.payments, t.reserves)


# Exposure and frequency


def earn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly earned exposure and premium per policy."""
    t = _t(spark, data_dir)
    return exposure.earn_exposure(t.policy, t.calendar)


def macro_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of each claim's accident month."""
    t = _t(spark, data_dir)
    return exposure.macro_loadings(t.claims, t.loading_periods)


def expected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected claims per month of exposure."""
    t = _t(spark, data_dir)
    return exposure.expected_claims(t.exposure, t.loading_periods)


def claim_frequency_actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against expected claims per month."""
    t = _t(spark, data_dir)
    return exposure.claim_frequency_actual_vs_expected(t.exposure, t.claims, t.loading_periods)


def claim_frequency_by_macro_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim frequency with and without each calendar flag."""
    t = _t(spark, data_dir)
    return exposure.claim_frequency_by_macro_flag(t.claims, t.exposure, t.calendar)


# Expected payments and reserves


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled payments from the settlement pattern."""
    t = _t(spark, data_dir)
    return accruals.installment_schedule(t.claims, t.estimates, t.settlement_pattern,
                                         t.loading_periods)


def paid_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal paid to date at each monthly anniversary."""
    t = _t(spark, data_dir)
    return accruals.paid_as_of(t.claims, t.payments)


def learning_curve_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning-curve case and expense reserves."""
    t = _t(spark, data_dir)
    return accruals.learning_curve_reserve(t.claims, t.payments, t.estimates)


def scheduled_vs_actual_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled against actual paid per claim."""
    t = _t(spark, data_dir)
    return accruals.scheduled_vs_actual_paid(t.claims, t.payments, t.estimates,
                                             t.settlement_pattern, t.loading_periods)


# Lifecycle


def claim_lifecycle_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milestone times per claim."""
    return lifecycle.claim_lifecycle_milestones(_t(spark, data_dir).transactions)


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per claim milestone."""
    return lifecycle.lifecycle_events(claim_lifecycle_milestones(spark, data_dir))


def handler_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload per handler and month."""
    return lifecycle.handler_monthly_activity(_t(spark, data_dir).transactions)


def open_claim_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly roll-forward of open claims by loss type."""
    t = _t(spark, data_dir)
    return lifecycle.open_claim_inventory(t.transactions, t.claims, t.calendar)


# Data-quality checks with their standard parameters


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims without a policy number."""
    return quality.check_not_null(_t(spark, data_dir).claims, "policy_number")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids held by more than one row."""
    return quality.check_unique(_t(spark, data_dir).payments, "payment_id")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with more than one snapshot row in a month."""
    r = _t(spark, data_dir).reserves
    return quality.check_unique_combination(
        r, ["claim_id", F.trunc("valuation_date", "month").alias("valuation_month")])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss types outside the accepted list."""
    from actuarium.plans.checks import LOSS_TYPES

    return quality.check_accepted_values(_t(spark, data_dir).claims, "loss_type", LOSS_TYPES)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of unknown claims."""
    t = _t(spark, data_dir)
    return quality.check_relationship(t.payments, "claim_id", t.claims, "claim_id")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies that do not expire after inception."""
    return quality.check_expression(_t(spark, data_dir).policy,
                                    "expiration_date > inception_date")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with a negative case reserve."""
    return quality.check_non_negative(_t(spark, data_dir).reserves, "case_reserve_amount")


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims reported before their accident."""
    return quality.check_date_order(_t(spark, data_dir).claims, "accident_date", "reported_date")


# Frequency model


def claim_frequency_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson frequency GLM on policy-months, scored per policy with experience."""
    from actuarium.operators.frequency_model import claim_frequency_glm as fit_and_score

    t = _t(spark, data_dir)
    return fit_and_score(t.exposure, t.policy, t.claims, t.calendar)


# Loading, checks, refresh and export; outputs go to the session's shared folder


def load_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven raw sources with declared schemas and publish each as a view."""
    from actuarium.sources.raw import load_raw_sources as load

    return load(spark, data_dir)


def source_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source checks, stored as a report; marts are published only if all pass."""
    from actuarium.plans import refresh
    from actuarium.session import job_dir

    return refresh.source_quality_gate(spark, data_dir, job_dir(spark, data_dir, "marts"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks over every layer; the marts are published only without an error."""
    from actuarium.plans import refresh
    from actuarium.plans.checks import LAYERS
    from actuarium.session import job_dir

    return refresh.checked_refresh(spark, data_dir, job_dir(spark, data_dir, "checked_marts"), tuple(LAYERS))


def quality_report_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failing checks that keep new marts from being published; none if they were."""
    from actuarium.plans import refresh
    from actuarium.session import job_dir

    report = refresh.checked_refresh(spark, data_dir, job_dir(spark, data_dir, "marts"))
    return report.where("status = 'error'").select("table_name", "column_name", "check_type", "failures")


def reserving_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and replace the six stored marts; rows written per mart."""
    from actuarium.plans import refresh
    from actuarium.session import job_dir

    return refresh.reserving_full_refresh(spark, data_dir, job_dir(spark, data_dir, "marts"))


def reserving_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from named sources and publish it by name; rows per relation."""
    from actuarium.plans import catalog
    from actuarium.session import job_dir

    root = job_dir(spark, data_dir, "catalog")
    folder = root.rsplit("/", 2)[1]
    catalog.register_sources(spark, data_dir, f"sources_{folder}")
    return catalog.build_catalog(spark, f"sources_{folder}", f"marts_{folder}", root)


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean sources and set failing rows aside; one row per row set aside."""
    from actuarium.plans import quarantine
    from actuarium.session import job_dir

    return quarantine.source_quarantine(spark, data_dir, job_dir(spark, data_dir, "quarantine"))


def triangle_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored triangle of the delivered payments with the incoming batch; changed cells."""
    from actuarium.plans import restatement
    from actuarium.session import job_dir

    t, root = _t(spark, data_dir), job_dir(spark, data_dir, "restatement")
    restatement.store_triangle(t, root)
    return restatement.restate_triangle(spark, t, t.payments_incoming, root)


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six marts as headed CSV folders; rows written per mart."""
    from actuarium.plans import refresh
    from actuarium.session import job_dir

    return refresh.export_marts_csv(spark, data_dir, job_dir(spark, data_dir, "csv_export"))


def incremental_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming payment batch into the stored payments; the merged table."""
    from actuarium.plans import refresh
    from actuarium.session import job_dir

    t = _t(spark, data_dir)
    path = refresh.incremental_payments_load(
        spark, t.payments, t.payments_incoming, job_dir(spark, data_dir, "payments_load"))
    return spark.read.parquet(path)


def payment_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the payments in buckets and upsert the incoming batch; what changed per bucket."""
    from actuarium.plans import payment_store
    from actuarium.session import job_dir

    t, root = _t(spark, data_dir), job_dir(spark, data_dir, "payment_store")
    payment_store.store_payments(t.payments, root)
    return payment_store.upsert_payments(t.payments_incoming, root)


def monthly_close_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the month's payments, then rebuild the incurred triangle from them."""
    from actuarium.plans import refresh
    from actuarium.session import job_dir

    return refresh.monthly_close_refresh(spark, data_dir, job_dir(spark, data_dir, "monthly_close"))


# Streaming


def transactions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lifecycle log into a staged table, once per transaction."""
    from actuarium.schemas import RAW_TRANSACTIONS
    from actuarium.session import job_dir
    from actuarium.streaming import file_stream, ingest_transactions

    root = job_dir(spark, data_dir, "transactions_stream")
    events = file_stream(spark, f"{data_dir}/raw_transactions.parquet", RAW_TRANSACTIONS)
    ingest_transactions(events, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


def claim_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lifecycle status per claim, maintained from the log as a stream."""
    from actuarium.schemas import RAW_TRANSACTIONS
    from actuarium.session import job_dir
    from actuarium.streaming import claim_status_updates, current_state, file_stream, write_changes

    root = job_dir(spark, data_dir, "claim_status_stream")
    events = file_stream(spark, f"{data_dir}/raw_transactions.parquet", RAW_TRANSACTIONS)
    write_changes(claim_status_updates(events), f"{root}/changes",
                  f"{root}/checkpoint").awaitTermination()
    return current_state(spark, f"{root}/changes", ["claim_id"],
                         ["claim_id", "status", "status_time", "n_events"])


def paid_to_date_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running paid to date per claim, maintained from payments as a stream."""
    from actuarium.schemas import RAW_PAYMENTS
    from actuarium.session import job_dir
    from actuarium.streaming import current_state, file_stream, paid_to_date_updates, write_changes

    root = job_dir(spark, data_dir, "paid_to_date_stream")
    payments = file_stream(spark, f"{data_dir}/raw_payments.parquet", RAW_PAYMENTS)
    write_changes(paid_to_date_updates(payments), f"{root}/changes",
                  f"{root}/checkpoint").awaitTermination()
    return current_state(spark, f"{root}/changes", ["claim_id"],
                         ["claim_id", "paid_to_date", "n_payments", "last_payment_date"])

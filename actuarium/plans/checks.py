"""The declared data checks of the reserving project, by layer.

Source checks guard the raw tables before anything is built; staging,
intermediate and mart checks assert the declared grain, domains and signs of
each relation. 146 checks in all: 19 on sources, 63 on staging, 40 on
intermediate relations and 24 on marts; 8 of them are warnings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

from actuarium.operators import enrich, staging
from actuarium.operators.quality import ERROR, WARN, Check, run_checks
from actuarium.plans.tables import Tables

# Accepted values of the coded columns.
REGIONS = ("North", "South", "East", "West")
LOSS_TYPES = ("collision", "bodily", "glass", "theft")
EVENT_TYPES = ("received", "opened", "investigation", "approved", "closed", "reopened")
HANDLING_MODES = ("auto rule", "manual adjuster")


def _not_null(table: str, *cols: str, severity: str = ERROR) -> list[Check]:
    return [Check(table, c, "not_null", severity) for c in cols]


def _unique(table: str, *cols: str) -> list[Check]:
    return [Check(table, c, "unique") for c in cols]


def _combo(table: str, *cols: str) -> Check:
    return Check(table, "+".join(cols), "unique_combination", ERROR, tuple(cols))


def _nonneg(table: str, col: str, severity: str = ERROR) -> Check:
    return Check(table, col, "non_negative", severity)


def _accepted(table: str, col: str, values: tuple) -> Check:
    return Check(table, col, "accepted_values", ERROR, tuple(values))


def _rel(table: str, col: str, parent: str, pcol: str) -> Check:
    return Check(table, col, "relationship", ERROR, (parent, pcol))


SOURCE_CHECKS: list[Check] = [
    *_not_null("raw_policy", "policy_number"),
    *_not_null("raw_exposure", "policy_number", "date_month"),
    *_not_null("raw_claims", "claim_id", "policy_number"),
    *_not_null("raw_payments", "payment_id", "claim_id"),
    *_not_null("raw_reserve_snapshot", "claim_id", "valuation_date"),
    *_not_null("raw_calendar", "date_month"),
    *_not_null("raw_transactions", "transaction_id", "claim_id"),
    *_unique("raw_policy", "policy_number"),
    *_unique("raw_claims", "claim_id"),
    *_unique("raw_payments", "payment_id"),
    *_unique("raw_calendar", "date_month"),
    *_unique("raw_transactions", "transaction_id"),
    _rel("raw_claims", "policy_number", "raw_policy", "policy_number"),
    _rel("raw_payments", "claim_id", "raw_claims", "claim_id"),
]

STAGING_CHECKS: list[Check] = [
    *_not_null("stage_policy", "policy_number", "inception_date", "policy_holder_id",
               "premium_amount", "region", "expiration_date", "policy_key"),
    *_unique("stage_policy", "policy_number", "policy_key"),
    _accepted("stage_policy", "region", REGIONS),
    _nonneg("stage_policy", "premium_amount", WARN),
    Check("stage_policy", "expiration_date", "expression", ERROR,
          ("expiration_date > inception_date",)),
    *_not_null("stage_claims", "claim_id", "policy_number", "accident_date", "reported_date",
               "loss_type", "claimant_age", "claim_key"),
    *_unique("stage_claims", "claim_id", "claim_key"),
    _accepted("stage_claims", "loss_type", LOSS_TYPES),
    Check("stage_claims", "reported_date", "date_order", ERROR, ("accident_date",)),
    *_not_null("stage_payments", "payment_id", "claim_id", "payment_date", "payment_amount"),
    *_unique("stage_payments", "payment_id"),
    *_not_null("stage_reserves", "claim_id", "valuation_date", "case_reserve_amount",
               "expense_reserve_amount"),
    _combo("stage_reserves", "claim_id", "valuation_date"),
    _nonneg("stage_reserves", "case_reserve_amount", WARN),
    *_not_null("stage_exposure", "policy_number", "inception_date", "premium_amount",
               "expiration_date", "date_month", "earned_exposure", "earned_premium"),
    _combo("stage_exposure", "policy_number", "date_month"),
    _nonneg("stage_exposure", "earned_exposure", WARN),
    *_not_null("stage_calendar", "date_month", "is_covid_wave", "is_covid_lockdown",
               "is_weather_event", "macro_inflation_factor", "travel_boom"),
    *_unique("stage_calendar", "date_month"),
    *[_accepted("stage_calendar", f, (True, False))
      for f in ("is_covid_wave", "is_covid_lockdown", "is_weather_event", "travel_boom")],
    *_not_null("stage_transactions", "transaction_id", "claim_id", "event_type",
               "event_timestamp", "handler_id", "auto_or_manual"),
    *_unique("stage_transactions", "transaction_id"),
    _accepted("stage_transactions", "event_type", EVENT_TYPES),
    _accepted("stage_transactions", "auto_or_manual", HANDLING_MODES),
]

INTERMEDIATE_CHECKS: list[Check] = [
    *_not_null("claim_base", "claim_id", "policy_number", "accident_date", "reported_date"),
    *_unique("claim_base", "claim_id"),
    _accepted("claim_base", "loss_type", LOSS_TYPES),
    _accepted("claim_base", "region", REGIONS),
    Check("claim_base", "reported_date", "date_order", ERROR, ("accident_date",)),
    *_not_null("payments_enriched", "payment_id", "claim_id", "payment_date",
               "payment_amount"),
    *_unique("payments_enriched", "payment_id"),
    _rel("payments_enriched", "claim_id", "claim_base", "claim_id"),
    _nonneg("payments_enriched", "payment_amount", WARN),
    _nonneg("payments_enriched", "payment_amount_inflated", WARN),
    *_not_null("claim_monthly_paid", "claim_id", "valuation_month"),
    _combo("claim_monthly_paid", "claim_id", "valuation_month"),
    _rel("claim_monthly_paid", "claim_id", "claim_base", "claim_id"),
    _nonneg("claim_monthly_paid", "paid_in_month", WARN),
    _nonneg("claim_monthly_paid", "paid_to_date", WARN),
    *_not_null("development_age", "claim_id", "valuation_month"),
    _combo("development_age", "claim_id", "valuation_month"),
    _rel("development_age", "claim_id", "claim_base", "claim_id"),
    _nonneg("development_age", "development_month"),
    _nonneg("development_age", "development_quarter"),
    *_not_null("reserves_enriched", "claim_id", "valuation_month"),
    _combo("reserves_enriched", "claim_id", "valuation_month"),
    _rel("reserves_enriched", "claim_id", "claim_base", "claim_id"),
    _nonneg("reserves_enriched", "case_reserve_amount"),
    _nonneg("reserves_enriched", "expense_reserve_amount"),
    *_not_null("exposure_summary", "accident_year", "region"),
    _combo("exposure_summary", "accident_year", "region"),
    _accepted("exposure_summary", "region", REGIONS),
    _nonneg("exposure_summary", "earned_exposure"),
    _nonneg("exposure_summary", "earned_premium"),
]

MART_CHECKS: list[Check] = [
    *_not_null("paid_triangle", "accident_year"),
    _combo("paid_triangle", "accident_year", "dev_month"),
    _nonneg("paid_triangle", "dev_month"),
    _nonneg("paid_triangle", "paid_to_date", WARN),
    *_not_null("incurred_triangle", "accident_year", "dev_year"),
    _combo("incurred_triangle", "accident_year", "dev_year"),
    _nonneg("incurred_triangle", "incurred_amount"),
    _nonneg("incurred_triangle", "reserve_amount"),
    *_not_null("cumulative_ldf", "dev_year_from"),
    _combo("cumulative_ldf", "dev_year_from", "dev_year_to"),
    _nonneg("cumulative_ldf", "ldf"),
    _nonneg("cumulative_ldf", "cumulative_ldf"),
    *_not_null("ultimate_loss", "accident_year"),
    *_unique("ultimate_loss", "accident_year"),
    _nonneg("ultimate_loss", "ultimate_loss"),
    *_not_null("loss_ratio_by_ay", "accident_year", "valuation_year"),
    _combo("loss_ratio_by_ay", "accident_year", "valuation_year"),
    _nonneg("loss_ratio_by_ay", "loss_ratio"),
    *_not_null("exposure_alignment", "accident_year", "region"),
    _combo("exposure_alignment", "accident_year", "region"),
    _nonneg("exposure_alignment", "loss_ratio"),
]

LAYERS = {
    "source": SOURCE_CHECKS,
    "staging": STAGING_CHECKS,
    "intermediate": INTERMEDIATE_CHECKS,
    "mart": MART_CHECKS,
}


def source_tables(t: Tables) -> dict[str, DataFrame]:
    return {
        "raw_policy": t.policy, "raw_exposure": t.exposure, "raw_claims": t.claims,
        "raw_payments": t.payments, "raw_reserve_snapshot": t.reserves,
        "raw_calendar": t.calendar, "raw_transactions": t.transactions,
    }


def staging_tables(t: Tables) -> dict[str, DataFrame]:
    """The typed source tables."""
    return {
        "stage_policy": staging.stage_policy(t.policy),
        "stage_claims": staging.stage_claims(t.claims),
        "stage_payments": staging.stage_payments(t.payments),
        "stage_reserves": staging.stage_reserves(t.reserves),
        "stage_exposure": staging.stage_exposure(t.exposure),
        "stage_calendar": staging.stage_calendar(t.calendar),
        "stage_transactions": staging.stage_transactions(t.transactions),
    }


def intermediate_tables(t: Tables) -> dict[str, DataFrame]:
    """The enriched tables between the sources and the marts."""
    return {
        "claim_base": enrich.claim_base(t.claims, t.policy, t.calendar),
        "payments_enriched": enrich.payments_enriched(t.payments, t.claims, t.calendar),
        "claim_monthly_paid": enrich.claim_monthly_paid(t.claims, t.payments, t.calendar),
        "development_age": enrich.development_age(t.claims, t.payments, t.calendar),
        "reserves_enriched": enrich.reserves_enriched(t.reserves, t.claims),
        "exposure_summary": enrich.exposure_summary(t.exposure, t.policy),
    }


def source_report(t: Tables) -> DataFrame:
    """Verdicts of the 19 source checks."""
    return run_checks(SOURCE_CHECKS, source_tables(t)).select(
        "table_name", "column_name", "check_type", "failures", "status")


def layer_report(t: Tables, marts: dict[str, DataFrame], layers: Sequence[str] = tuple(LAYERS)) -> list[Row]:
    """Verdicts of all declared checks of these layers, with their layer and severity.

    ``marts`` holds the six marts as stored. Enriched tables are computed once and kept on
    the executors' disks while their checks read them.
    """
    enriched = intermediate_tables(t)
    enriched["claim_monthly_paid"] = enriched["development_age"]  # the same rows and more columns
    kept = {name: df.persist(StorageLevel.DISK_ONLY) for name, df in enriched.items() if name != "claim_monthly_paid"}
    tables = {**source_tables(t), **staging_tables(t), **enriched, **marts}
    try:
        return [Row(layer=layer, **verdict.asDict()) for layer in layers
                for verdict in run_checks(LAYERS[layer], tables).collect()]
    finally:
        for df in kept.values():
            df.unpersist()


__all__ = ["LOSS_TYPES", "REGIONS", "layer_report", "source_report"]

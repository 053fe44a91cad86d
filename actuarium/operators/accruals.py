"""Expected payments and reserves from claim estimates.

A settlement pattern spreads a claim's expected cost over months after the
accident; paid-to-date at monthly anniversaries drives a reserve that recognises
the expected cost gradually. All joins are on the claim key or against small
fixed tables (pattern, loadings), which are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuarium.functions.dates import add_months_clamped, month_start
from actuarium.functions.money import money, round_cents
from actuarium.operators.enrich import distinct_claims, distinct_payments
from actuarium.operators.exposure import WEATHER, with_loadings

# The valuation cutoff of the stored portfolio.
DEFAULT_CUTOFF = "2025-12-31"


def latest_estimate(estimates: DataFrame) -> DataFrame:
    """Per claim, the expected loss of the latest dated non-null estimate."""
    return (estimates.where(F.col("expected_loss").isNotNull())
            .groupBy("claim_id")
            .agg(F.max_by("expected_loss", "estimate_date").alias("expected_loss")))


def installment_schedule(claims: DataFrame, estimates: DataFrame, pattern: DataFrame,
                         loading_periods: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Scheduled payments: the claim's latest expected loss, loaded for weather at
    the accident month, split by the pattern of its loss type, loaded again for
    weather at the payment month, rounded to cents; dates after ``cutoff`` dropped.
    """
    c = (distinct_claims(claims).select("claim_id", "accident_date", "loss_type")
         .join(latest_estimate(estimates), "claim_id"))
    sched = (c.join(pattern.select("loss_type", "month_offset", "share"), "loss_type")
             .withColumn("payment_date", add_months_clamped("accident_date", "month_offset"))
             .where(F.col("payment_date") <= F.lit(cutoff).cast("date")))
    sched = with_loadings(sched, "accident_date", loading_periods, (WEATHER,), "acc_")
    sched = with_loadings(sched, "payment_date", loading_periods, (WEATHER,), "pay_")
    amount = (F.col("expected_loss") * F.col(f"acc_{WEATHER}") * F.col("share")
              * F.col(f"pay_{WEATHER}"))
    return sched.select("claim_id", F.col("month_offset").cast("int"), "payment_date",
                        round_cents(amount).alias("amount"))


def paid_as_of(claims: DataFrame, payments: DataFrame, cutoff: str = DEFAULT_CUTOFF,
               max_months: int = 120) -> DataFrame:
    """Nominal paid to date per claim at each monthly anniversary of the accident.

    Anniversary m (0 <= m < ``max_months``) is the accident date plus m months,
    clamped to month end and always offset from the accident date; those after
    ``cutoff`` are dropped. Payments dated on the anniversary count.

    Payments are summed per claim and day and gathered into one small array per
    claim (at most one entry per day, however many payments the claim has),
    joined to the claim on the claim key; the anniversaries are then expanded in
    place and each sums the entries dated on or before it, so the
    anniversary rows are never shuffled.
    """
    cut = F.lit(cutoff).cast("date")
    zero = F.lit(0).cast("decimal(28,2)")
    daily = (distinct_payments(payments)
             .where(F.col("payment_date").isNotNull())
             .groupBy("claim_id", "payment_date")
             .agg(F.sum(money("payment_amount")).alias("amount"))
             .groupBy("claim_id")
             .agg(F.collect_list(F.struct("payment_date", "amount")).alias("paid_days")))
    anniversaries = (distinct_claims(claims)
                     .where(F.col("accident_date").isNotNull())
                     .select("claim_id", "accident_date")
                     .join(daily, "claim_id", "left")
                     .withColumn("month_index",
                                 F.explode(F.sequence(F.lit(0), F.lit(max_months - 1))))
                     .withColumn("valuation_date",
                                 add_months_clamped("accident_date", "month_index"))
                     .where(F.col("valuation_date") <= cut))
    upto = F.filter(F.coalesce("paid_days", F.array().cast(
        "array<struct<payment_date:date,amount:decimal(28,2)>>")),
        lambda p: p["payment_date"] <= F.col("valuation_date"))
    paid = F.aggregate(upto, zero, lambda acc, p: F.coalesce(
        (acc + p["amount"]).cast("decimal(28,2)"), acc))
    return anniversaries.select("claim_id", "month_index", "valuation_date",
                                paid.cast("double").alias("paid_to_date"))


def learning_curve_reserve(claims: DataFrame, payments: DataFrame, estimates: DataFrame,
                           initial: float = 0.6, tau: float = 18.0,
                           expense_ratio: float = 0.10, cutoff: str = DEFAULT_CUTOFF,
                           max_months: int = 120) -> DataFrame:
    """Case and expense reserves at each anniversary.

    estimate = E x (initial + (1 - initial) x (1 - exp(-m / tau))), E the latest
    expected loss; case = max(0, estimate - paid to date); expense =
    ``expense_ratio`` x the unrounded case. Both rounded to cents.
    """
    e = latest_estimate(estimates)
    m = F.col("month_index").cast("double")
    estimate = F.col("expected_loss") * (
        F.lit(initial) + F.lit(1.0 - initial) * (F.lit(1.0) - F.exp(-m / F.lit(tau))))
    case = F.greatest(F.lit(0.0), estimate - F.col("paid_to_date"))
    return (paid_as_of(claims, payments, cutoff, max_months).join(e, "claim_id")
            .select("claim_id", "month_index", "valuation_date",
                    round_cents(case).alias("case_reserve_amount"),
                    round_cents(F.lit(expense_ratio) * case).alias("expense_reserve_amount")))


def scheduled_vs_actual_paid(claims: DataFrame, payments: DataFrame, estimates: DataFrame,
                             pattern: DataFrame, loading_periods: DataFrame,
                             cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per scheduled claim: scheduled paid, actual nominal paid up to ``cutoff`` and
    the difference, each to cents."""
    sched = (installment_schedule(claims, estimates, pattern, loading_periods, cutoff)
             .groupBy("claim_id").agg(F.sum(money("amount")).alias("scheduled")))
    actual = (distinct_payments(payments)
              .where(F.col("payment_date") <= F.lit(cutoff).cast("date"))
              .groupBy("claim_id").agg(F.sum(money("payment_amount")).alias("actual")))
    a = F.coalesce("actual", F.lit(0).cast("decimal(28,2)"))
    return (sched.join(actual, "claim_id", "left")
            .select("claim_id", F.col("scheduled").cast("double").alias("scheduled_paid"),
                    a.cast("double").alias("actual_paid"),
                    (a - F.col("scheduled")).cast("double").alias("difference")))

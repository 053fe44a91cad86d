"""Enrichment and time axes: claim, payment, reserve and exposure facts made ready
for triangles.

Raw tables may deliver the same row more than once; every function here counts an
exact repeat once. The sources promise that rows sharing their natural key are
exact copies. The large tables (payments, the lifecycle log) are grouped by all their
columns, which Spark does by hashing; keeping the first row per key would sort them,
since text cannot be updated in place in a hash table. Of the others one row per key is
kept, so that columns nobody needs are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actuarium.functions.dates import month_index_diff, month_start
from actuarium.functions.keys import md5_key
from actuarium.functions.money import EXACT, exact_sum, inflate, money
from actuarium.functions.months import month_lookup, spread_over_months
from actuarium.operators.staging import stage_calendar

# Natural keys of the raw tables; rows that share one are exact copies.
CLAIM_KEY = ["claim_id"]
POLICY_KEY = ["policy_number"]
PAYMENT_KEY = ["payment_id"]
RESERVE_KEY = ["claim_id", "valuation_date"]
EXPOSURE_KEY = ["policy_number", "date_month"]
ESTIMATE_KEY = ["claim_id", "estimate_date"]


def distinct_claims(claims: DataFrame) -> DataFrame:
    """One row per claim id."""
    return claims.dropDuplicates(CLAIM_KEY)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Every payment once."""
    return payments.distinct()


def distinct_reserves(reserves: DataFrame) -> DataFrame:
    """One row per claim and snapshot date."""
    return reserves.dropDuplicates(RESERVE_KEY)


def distinct_exposure(exposure: DataFrame) -> DataFrame:
    """One row per policy-month."""
    return exposure.dropDuplicates(EXPOSURE_KEY)


def policy_regions(policy: DataFrame) -> DataFrame:
    """``policy_number -> region`` with one row per policy."""
    return policy.select("policy_number", "region").dropDuplicates(POLICY_KEY)


def claim_dates(claims: DataFrame, *extra: str) -> DataFrame:
    """Distinct claims with accident month and year, dropping null accident dates."""
    return (distinct_claims(claims)
            .where(F.col("accident_date").isNotNull())
            .select("claim_id",
                    F.year("accident_date").alias("accident_year"),
                    month_start("accident_date").alias("accident_month"),
                    *extra))


def claim_base(claims: DataFrame, policy: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per claim with accident year and month, the policy's region and the
    accident month's calendar flags. A failed lookup leaves nulls and keeps the claim.
    """
    flags = month_lookup(stage_calendar(calendar), "date_month", "is_covid_wave",
                         "is_covid_lockdown", "is_weather_event", "travel_boom")
    c = distinct_claims(claims).select(
        "claim_id", "policy_number", "accident_date", "reported_date", "loss_type",
        "claimant_age",
        F.year("accident_date").alias("accident_year"),
        month_start("accident_date").alias("accident_month"),
    )
    month = flags[F.col("accident_month")]
    return (c.join(policy_regions(policy), "policy_number", "left")
             .select("claim_id", md5_key("claim_id").alias("claim_key"), "policy_number",
                     "accident_date", "reported_date", "accident_year", "accident_month",
                     "loss_type", "claimant_age", "region",
                     month["is_covid_wave"].alias("covid_wave_flag"),
                     month["is_covid_lockdown"].alias("covid_lockdown_flag"),
                     month["is_weather_event"].alias("weather_event_flag"),
                     month["travel_boom"].alias("travel_boom_flag")))


def payments_enriched(payments: DataFrame, claims: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each distinct payment with its month, year, the month's inflation index, the
    inflated amount (exact, rounded to cents) and the claim's accident year.
    """
    index = month_lookup(calendar, "date_month", "inflation_factor")
    ay = distinct_claims(claims).select("claim_id", F.year("accident_date").alias("accident_year"))
    return (distinct_payments(payments)
            .withColumn("payment_month", month_start("payment_date"))
            .withColumn("inflation_factor", index[F.col("payment_month")]["inflation_factor"])
            .join(ay, "claim_id", "left")
            .select("payment_id", "claim_id", "payment_date", "payment_month",
                    F.year("payment_date").alias("payment_year"), "payment_amount",
                    "inflation_factor",
                    inflate("payment_amount", "inflation_factor").cast("double")
                    .alias("payment_amount_inflated"),
                    "accident_year"))


def monthly_inflated_paid(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inflated paid per claim and calendar month, as an exact decimal.

    Payments in months outside the calendar are dropped. Summing per claim-month
    before any claim join bounds a claim's rows by the number of calendar months,
    so a claim with a huge number of payments does not skew the joins after it.
    """
    index = month_lookup(calendar, "date_month", "inflation_factor")
    month = index[month_start("payment_date")]
    return (distinct_payments(payments)
            .select("claim_id", month_start("payment_date").alias("payment_month"),
                    "payment_amount", month["inflation_factor"].alias("inflation_factor"),
                    month.isNotNull().alias("__in_calendar"))
            .where(F.col("__in_calendar"))
            .groupBy("claim_id", "payment_month")
            .agg(F.sum(inflate("payment_amount", "inflation_factor")).alias("paid")))


def paid_by_month_per_claim(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per claim with a map from calendar month to the month's inflated paid.

    A claim's map holds at most one entry per calendar month, so it stays small
    however many payments the claim has; it is shuffled on the claim key only.
    """
    return (monthly_inflated_paid(payments, calendar)
            .groupBy("claim_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("payment_month", "paid")))
                 .alias("paid_by_month")))


def claim_month_spine(claims: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per claim and calendar month from the claim's accident month on.

    Claims never close. Each claim's month range is expanded where the claim
    already is and matched to the calendar by an equi-join.
    """
    return (spread_over_months(claim_dates(claims), calendar.select("date_month"),
                               F.col("accident_month"))
            .select("claim_id", "accident_year", "accident_month", "valuation_month"))


def claim_monthly_paid(claims: DataFrame, payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inflated paid per claim-month over the claim's spine, zero-filled, with the
    running paid to date.

    Only claims and their small month-to-paid maps are shuffled, both on the
    claim key; the spine is expanded after that join, so the running sum per
    claim needs no further shuffle of spine-sized data.
    """
    w = (Window.partitionBy("claim_id").orderBy("valuation_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_paid = claim_dates(claims).join(paid_by_month_per_claim(payments, calendar),
                                         "claim_id", "left")
    spine = spread_over_months(with_paid, calendar.select("date_month"), F.col("accident_month"))
    paid = F.coalesce(F.element_at("paid_by_month", F.col("valuation_month")),
                      F.lit(0).cast("decimal(28,2)"))
    return (spine.withColumn("paid_in_month", paid)
            .select("claim_id", "accident_year", "accident_month", "valuation_month",
                    F.col("paid_in_month").cast("double").alias("paid_in_month"),
                    F.sum("paid_in_month").over(w).cast("double").alias("paid_to_date")))


def with_development_age(df: DataFrame) -> DataFrame:
    """Add valuation year and development age in months (from 0), years (from 1)
    and quarters (months / 3, not floored)."""
    dev_month = month_index_diff("valuation_month", "accident_month")
    return (df.withColumn("valuation_year", F.year("valuation_month"))
              .withColumn("development_month", dev_month)
              .withColumn("development_year",
                          F.col("valuation_year") - F.col("accident_year") + 1)
              .withColumn("development_quarter", F.col("development_month") / F.lit(3.0)))


def development_age(claims: DataFrame, payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Claim-month paid with valuation year and development ages."""
    return with_development_age(claim_monthly_paid(claims, payments, calendar)).select(
        "claim_id", "accident_year", "accident_month", "valuation_month", "valuation_year",
        "development_month", "development_year", "development_quarter", "paid_in_month",
        "paid_to_date")


def reserves_enriched(reserves: DataFrame, claims: DataFrame) -> DataFrame:
    """Each distinct snapshot with its valuation month and the claim's accident year
    and month; unknown claims keep null accident fields."""
    c = claim_dates(claims)
    return (distinct_reserves(reserves)
            .join(c, "claim_id", "left")
            .select("claim_id", "accident_year", "accident_month", "valuation_date",
                    month_start("valuation_date").alias("valuation_month"),
                    "case_reserve_amount", "expense_reserve_amount"))


def exposure_summary(exposure: DataFrame, policy: DataFrame) -> DataFrame:
    """Earned exposure and premium by calendar year of earning (``accident_year``)
    and policy region as stored; an unknown policy forms the null region.

    Exposure is summed per policy and year before the region lookup, so a policy
    with a very large number of rows (a fleet) reaches the join as a few rows.
    """
    per_policy = (distinct_exposure(exposure)
                  .groupBy("policy_number", F.year("date_month").alias("accident_year"))
                  .agg(F.sum(F.col("earned_exposure").cast(EXACT)).alias("earned_exposure"),
                       F.sum(F.col("earned_premium").cast(EXACT)).alias("earned_premium")))
    return (per_policy.join(policy_regions(policy), "policy_number", "left")
            .groupBy("accident_year", "region")
            .agg(F.sum("earned_exposure").cast("double").alias("earned_exposure"),
                 F.sum("earned_premium").cast("double").alias("earned_premium")))


def premium_by_year(exposure: DataFrame) -> DataFrame:
    """Earned premium per calendar year of earning, every region together.

    Equals summing :func:`exposure_summary` over regions; the region lookup is
    skipped because it cannot change the total.
    """
    return (distinct_exposure(exposure)
            .groupBy(F.year("date_month").alias("accident_year"))
            .agg(exact_sum("earned_premium").alias("earned_premium")))


def reserve_amount(df: DataFrame) -> DataFrame:
    """Snapshot reserve = case + expense as an exact decimal, 0 if either is null."""
    return df.withColumn(
        "reserve", F.coalesce(money("case_reserve_amount") + money("expense_reserve_amount"),
                              F.lit(0).cast("decimal(19,2)")))

"""Reviews of claims in hand: whether past reserves were enough, and what each
policyholder has cost.

Exact repeated rows count once. Payments and snapshots are summed per claim, then per
policy and year, before they meet other tables, so that no claim or fleet policy brings
more than a few rows to a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actuarium.functions.money import EXACT, money
from actuarium.operators.enrich import (
    distinct_claims,
    distinct_exposure,
    distinct_payments,
    distinct_reserves,
    reserve_amount,
)

ZERO = "decimal(28,2)"


def _or_zero(amount: str | Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast(ZERO))


def _cents(amount: str | Column) -> Column:
    return F.round(amount, 2).cast("double")


def case_reserve_runoff(claims: DataFrame, payments: DataFrame, reserves: DataFrame, cutoff: str = "2025-12-31") -> DataFrame:
    """Case reserves held at each past year-end against what the same claims have cost since.

    A claim holds the case reserve of its latest snapshot by then. Since then it has cost its
    later payments, not inflated, and the reserve left at ``cutoff``; what this exceeds the
    reserve held by is the ``shortfall``. A claim counts from the year of its first snapshot;
    later payments and snapshots than ``cutoff`` do not count.
    """
    by = F.lit(cutoff).cast("date")
    latest = (distinct_reserves(reserves).where(F.col("valuation_date") <= by)
              .groupBy("claim_id", F.year("valuation_date").alias("year"))
              .agg(F.max_by(money("case_reserve_amount"), "valuation_date").alias("amount")))
    held = latest.groupBy("claim_id").agg(F.collect_list(F.struct("year", "amount")).alias("held"))
    paid = (distinct_payments(payments).where(F.col("payment_date") <= by)
            .groupBy("claim_id", F.year("payment_date").alias("year")).agg(F.sum(money("payment_amount")).alias("amount"))
            .groupBy("claim_id").agg(F.collect_list(F.struct("year", "amount")).alias("paid")))
    year = F.col("valuation_year")
    paid_since = F.aggregate(F.filter(F.coalesce("paid", F.array()), lambda p: p["year"] > year), F.lit(0).cast(ZERO),
                             lambda total, p: (total + _or_zero(p["amount"])).cast(ZERO))
    first, last = F.array_min("held")["year"], F.year(by) - 1
    rows = (distinct_claims(claims).select("claim_id", F.year("accident_date").alias("accident_year"))
            .join(held, "claim_id").join(paid, "claim_id", "left").where(first <= last)
            .withColumn("valuation_year", F.explode(F.sequence(first, last)))
            .select("valuation_year", "accident_year", F.array_max(F.filter("held", lambda h: h["year"] <= year))["amount"].alias("held"),
                    paid_since.alias("paid"), F.array_max("held")["amount"].alias("left")))
    sums = rows.groupBy("valuation_year", "accident_year").agg(*(_or_zero(F.sum(c)).alias(c) for c in ("held", "paid", "left")))
    return sums.select("valuation_year", "accident_year", _cents("held").alias("reserve_held"), _cents("paid").alias("paid_since"),
                       _cents("left").alias("reserve_left"), _cents(F.col("paid") + F.col("left") - F.col("held")).alias("shortfall"))


def policyholder_loss_run(policy: DataFrame, exposure: DataFrame, claims: DataFrame, payments: DataFrame,
                          reserves: DataFrame) -> DataFrame:
    """Loss record per policyholder and year over all their policies, as renewal needs it.

    Premium counts in the year it is earned, a claim in the year of its accident, with all
    its payments (not inflated) and the case and expense reserve of its latest snapshot; a
    reserve with a null part counts 0. Rows of unknown policies are left out.
    """
    paid = distinct_payments(payments).groupBy("claim_id").agg(F.sum(money("payment_amount")).alias("paid"))
    left = reserve_amount(distinct_reserves(reserves)).groupBy("claim_id").agg(F.max_by("reserve", "valuation_date").alias("reserve"))
    cost = (distinct_claims(claims).select("claim_id", "policy_number", F.year("accident_date").alias("accident_year"))
            .join(paid, "claim_id", "left").join(left, "claim_id", "left")
            .groupBy("policy_number", "accident_year")
            .agg(F.count(F.lit(1)).alias("n_claims"), F.sum("paid").alias("paid"), F.sum("reserve").alias("reserve")))
    earned = (distinct_exposure(exposure).groupBy("policy_number", F.year("date_month").alias("accident_year"))
              .agg(F.sum(F.col("earned_premium").cast(EXACT)).alias("premium")))
    holders = policy.select("policy_number", "policy_holder_id").dropDuplicates(["policy_number"])
    years = (earned.unionByName(cost, allowMissingColumns=True).join(holders, "policy_number")
             .groupBy("policy_holder_id", "accident_year")
             .agg(F.coalesce(F.sum("premium").cast("double"), F.lit(0.0)).alias("earned_premium"),
                  F.coalesce(F.sum("n_claims"), F.lit(0)).cast("long").alias("n_claims"),
                  _or_zero(F.sum("paid")).alias("paid"), _or_zero(F.sum("reserve")).alias("reserve"))
             .withColumn("incurred_amount", _cents(F.col("paid") + F.col("reserve"))))
    return years.select(
        "policy_holder_id", "accident_year", "earned_premium", "n_claims", _cents("paid").alias("paid_amount"),
        _cents("reserve").alias("reserve_amount"), "incurred_amount",
        F.when(F.col("earned_premium") != 0, F.col("incurred_amount") / F.col("earned_premium")).alias("loss_ratio"))

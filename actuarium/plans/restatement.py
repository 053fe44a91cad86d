"""Bringing a stored incurred triangle up to date with a batch of payments.

A payment changes its claim's accident year at every year-end from its month on. So the
batch, less the earlier versions of the payments that it corrects, gives the change of
each cell; the triangle is not built anew, and claims without a new payment are not read
beyond their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuarium.functions.money import money
from actuarium.functions.months import spread_over_months
from actuarium.operators.enrich import PAYMENT_KEY, monthly_inflated_paid
from actuarium.operators.triangles import december_snapshots, segmented_claims
from actuarium.plans import marts
from actuarium.plans.tables import Tables
from actuarium.sources.sinks import publish_set, read_current, write_mart

CELL = ["accident_year", "valuation_year"]


def merged_payments(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored payments with those of the batch added, or put in place of the same payment_id."""
    return (stored.dropDuplicates(PAYMENT_KEY).join(batch.select("payment_id").distinct(), "payment_id", "left_anti")
            .select(stored.columns).union(batch.dropDuplicates(PAYMENT_KEY).select(stored.columns)))


def paid_changes(stored: DataFrame, batch: DataFrame, claims: DataFrame, reserves: DataFrame, calendar: DataFrame) -> DataFrame:
    """(accident_year, valuation_year, change): what the batch adds to each cell's paid to date.

    Inflated like the triangle's own payments. A claim with several snapshots in one
    December counts once for each, as it does in the triangle.
    """
    replaced = stored.join(batch.select("payment_id").distinct(), "payment_id", "left_semi")
    claim_months = (monthly_inflated_paid(batch, calendar)
                    .union(monthly_inflated_paid(replaced, calendar).withColumn("paid", -F.col("paid")))
                    .groupBy("claim_id", "payment_month").agg(F.sum("paid").alias("change")).where("change <> 0"))
    touched = segmented_claims(claims.join(claim_months.select("claim_id").distinct(), "claim_id", "left_semi"))
    year_ends = calendar.where(F.month("date_month") == 12).select("date_month")
    changes = spread_over_months(claim_months.join(touched, "claim_id").where("payment_month >= accident_month"),
                                 year_ends, F.col("payment_month"))
    times = (december_snapshots(touched, reserves, calendar).groupBy("claim_id", "valuation_month")
             .agg(F.count(F.lit(1)).alias("times")))
    return (changes.join(times, ["claim_id", "valuation_month"], "left")
            .groupBy("accident_year", F.year("valuation_month").alias("valuation_year"))
            .agg(F.sum(F.col("change") * F.coalesce("times", F.lit(1))).alias("change")).where("change <> 0"))


def store_triangle(t: Tables, root: str) -> None:
    """Start under ``root`` from the payments as delivered and the triangle built from them."""
    publish_set(t.spark, root, {"payments": write_mart(t.payments.dropDuplicates(PAYMENT_KEY), root, "payments"),
                                "incurred_triangle": write_mart(marts.incurred_triangle(t), root, "incurred_triangle")})


def restate_triangle(spark: SparkSession, t: Tables, batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch into the stored payments, update the stored triangle, and return every
    cell whose paid to date changes, before and after.

    Late and corrected payments count as well as new ones. Payments and triangle are
    published together: a run that stops leaves both as they were, and running it again, or
    giving a batch twice, restates nothing twice.
    """
    payments, triangle = (read_current(spark, root, name) for name in ("payments", "incurred_triangle"))
    changes = paid_changes(payments, batch, t.claims, t.reserves, t.calendar)
    restated = triangle.join(changes, CELL, "left").withColumn("change", F.coalesce("change", F.lit(0).cast("decimal(28,2)")))
    after = {c: (money(c) + F.col("change")).cast("double") for c in ("paid_to_date", "incurred_amount")}
    cells = restated.where("change <> 0").select(
        *CELL, F.col("paid_to_date").alias("paid_before"), after["paid_to_date"].alias("paid_after"),
        F.col("change").cast("double").alias("paid_change"), F.col("incurred_amount").alias("incurred_before"),
        after["incurred_amount"].alias("incurred_after"))
    paths = {"restated_cells": write_mart(cells, root, "restated_cells"),
             "payments": write_mart(merged_payments(payments, batch), root, "payments"),
             "incurred_triangle": write_mart(restated.withColumns(after).select(triangle.columns), root, "incurred_triangle")}
    publish_set(spark, root, paths)
    return spark.read.parquet(paths["restated_cells"])

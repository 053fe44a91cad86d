"""Development triangles.

Triangles are built from accident-month cohorts instead of the claim x month
spine. Claims that share an accident month share a spine, so paid amounts are
summed by (cohort, payment month), claims are counted per cohort, and only the
cohorts are spread over the calendar. The work after the claim-key joins is
proportional to cohorts x months, not claims x months, and gives the same cells.
``by`` adds segment columns (region, loss type, ...) to the cohort key, so many
triangles come out of one job; a null segment value is its own segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuarium.functions.dates import month_index_diff, month_start
from actuarium.functions.money import money
from actuarium.functions.months import month_lookup, spread_over_months
from actuarium.operators.enrich import (
    claim_dates,
    claim_month_spine,
    distinct_reserves,
    monthly_inflated_paid,
    paid_by_month_per_claim,
    reserve_amount,
    with_development_age,
)


def _zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def _join_on(left: DataFrame, right: DataFrame, by: Sequence[str], keys: Sequence[str],
             how: str = "left") -> DataFrame:
    """Join on plain keys plus null-safe segment columns, keeping one copy of each."""
    if not by:
        return left.join(right, list(keys), how)
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for c in list(keys) + list(by):
        e = (left[c].eqNullSafe(r[f"__r_{c}"]) if c in by else left[c] == r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    joined = left.join(r, cond, how)
    keep = [left[c] for c in left.columns]
    extra = [r[f"__r_{c}"].alias(c) for c in right.columns if c not in left.columns]
    return joined.select(*keep, *extra)


def segmented_claims(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct claims with accident month and year and the segment columns."""
    return claim_dates(claims, *by)


def cohort_development(seg_claims: DataFrame, payments: DataFrame, calendar: DataFrame,
                       by: Sequence[str] = ()) -> DataFrame:
    """Cohort-level development: one row per segment, accident month and calendar
    month on or after it, with the cohort's claim count, inflated paid in the month
    and paid to date (exact decimals).
    """
    by = list(by)
    cohort = ["accident_year", "accident_month"]
    sizes = seg_claims.groupBy(*by, *cohort).agg(F.count(F.lit(1)).alias("n_claims"))
    paid = (monthly_inflated_paid(payments, calendar)
            .join(seg_claims.select("claim_id", *by, *cohort), "claim_id")
            .where(F.col("payment_month") >= F.col("accident_month"))
            .groupBy(*by, *cohort, F.col("payment_month").alias("valuation_month"))
            .agg(F.sum("paid").alias("paid_in_month")))
    spine = spread_over_months(sizes, calendar.select("date_month"), F.col("accident_month"))
    w = (Window.partitionBy(*by, *cohort).orderBy("valuation_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_join_on(spine, paid, by, cohort + ["valuation_month"])
            .withColumn("paid_in_month", F.coalesce("paid_in_month", _zero()))
            .withColumn("paid_to_date", F.sum("paid_in_month").over(w)))


def paid_triangle(claims: DataFrame, payments: DataFrame, calendar: DataFrame,
                  by: Sequence[str] = ()) -> DataFrame:
    """Cumulative inflated paid by accident year and development month, with the
    number of claims observed at that age (paid or not).

    Each claim is aged from its own accident month, so in an accident year's
    oldest ages later claims drop out and cumulative paid can fall.
    """
    dev = cohort_development(segmented_claims(claims, by), payments, calendar, by)
    return paid_triangle_from_development(dev, by)


def paid_triangle_from_development(dev: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The paid triangle from :func:`cohort_development` rows."""
    return (dev.groupBy(*by, "accident_year",
                        month_index_diff("valuation_month", "accident_month").alias("dev_month"))
               .agg(F.sum("paid_to_date").cast("double").alias("paid_to_date"),
                    F.sum("n_claims").cast("bigint").alias("n_claims")))


def december_snapshots(seg_claims: DataFrame, reserves: DataFrame, calendar: DataFrame,
                       by: Sequence[str] = ()) -> DataFrame:
    """Distinct December snapshots that fall on a claim's spine: known claim,
    month in the calendar and not before the accident month. Adds ``reserve``."""
    in_calendar = month_lookup(calendar)
    return reserve_amount(
        distinct_reserves(reserves)
        .where(F.month("valuation_date") == 12)
        .withColumn("valuation_month", month_start("valuation_date"))
        .where(in_calendar[F.col("valuation_month")].isNotNull())
        .join(seg_claims.select("claim_id", *by, "accident_year", "accident_month"), "claim_id")
        .where(F.col("valuation_month") >= F.col("accident_month")))


def incurred_cells(claims: DataFrame, payments: DataFrame, reserves: DataFrame,
                   calendar: DataFrame, by: Sequence[str] = (),
                   seg_claims: DataFrame | None = None,
                   development: DataFrame | None = None) -> DataFrame:
    """Year-end paid, reserve and incurred by segment, accident year and valuation
    year, as exact decimals (the incurred triangle before rounding and typing).

    A claim with k snapshots in one December repeats its paid to date k times,
    as the claim-level rows do; that correction touches only those claims.
    ``development`` may pass :func:`cohort_development` rows computed already.
    """
    by = list(by)
    sc = seg_claims if seg_claims is not None else segmented_claims(claims, by)
    cell = [*by, "accident_year", "valuation_year"]
    dev = (development if development is not None
           else cohort_development(sc, payments, calendar, by))
    paid = (dev.where(F.month("valuation_month") == 12)
               .groupBy(*by, "accident_year",
                        F.year("valuation_month").alias("valuation_year"))
               .agg(F.sum("paid_to_date").alias("paid")))
    snaps = (december_snapshots(sc, reserves, calendar, by)
             .groupBy("claim_id", *by, "accident_year", "accident_month", "valuation_month")
             .agg(F.sum("reserve").alias("reserve"), F.count(F.lit(1)).alias("n_snapshots")))
    res = (snaps.groupBy(*by, "accident_year",
                         F.year("valuation_month").alias("valuation_year"))
                .agg(F.sum("reserve").alias("reserve")))
    repeats = (snaps.where(F.col("n_snapshots") > 1)
                    .withColumn("extra", F.col("n_snapshots") - 1))
    claim_paid = monthly_inflated_paid(payments, calendar)
    extra = (repeats.join(claim_paid, "claim_id")
                    .where((F.col("payment_month") >= F.col("accident_month"))
                           & (F.col("payment_month") <= F.col("valuation_month")))
                    .groupBy(*by, "accident_year",
                             F.year("valuation_month").alias("valuation_year"))
                    .agg(F.sum(F.col("paid") * F.col("extra")).alias("extra_paid")))
    out = _join_on(_join_on(paid, res, by, ["accident_year", "valuation_year"]),
                   extra, by, ["accident_year", "valuation_year"])
    paid_total = (F.col("paid") + F.coalesce("extra_paid", _zero()))
    return out.select(
        *cell,
        (F.col("valuation_year") - F.col("accident_year") + 1).alias("dev_year"),
        paid_total.alias("paid_to_date"),
        F.coalesce("reserve", _zero()).alias("reserve_amount"),
        (paid_total + F.coalesce("reserve", _zero())).alias("incurred_amount"))


def _typed_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    return cells.select(
        *by, "accident_year", "valuation_year", "dev_year",
        *[F.round(c, 2).cast("double").alias(c)
          for c in ("paid_to_date", "reserve_amount", "incurred_amount")])


def incurred_triangle(claims: DataFrame, payments: DataFrame, reserves: DataFrame,
                      calendar: DataFrame, by: Sequence[str] = (),
                      seg_claims: DataFrame | None = None,
                      development: DataFrame | None = None) -> DataFrame:
    """Year-end paid, reserve and incurred by accident year and valuation year,
    each summed then rounded to cents; ``dev_year`` = valuation - accident year + 1.

    Only December valuations count; reserves are not carried forward, and a
    calendar ending before a December gives no valuation for that year.
    """
    return _typed_cells(incurred_cells(claims, payments, reserves, calendar, by, seg_claims,
                                       development), by)


def portfolio_triangle(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """The incurred triangle of the whole portfolio from segmented, unrounded
    cells: summed over the segments, then rounded as :func:`incurred_triangle`."""
    summed = (cells.groupBy("accident_year", "valuation_year", "dev_year")
              .agg(*[F.sum(c).alias(c)
                     for c in ("paid_to_date", "reserve_amount", "incurred_amount")]))
    return _typed_cells(summed, [])


def incurred_triangle_as_of(claims: DataFrame, payments: DataFrame, reserves: DataFrame,
                            calendar: DataFrame, as_of: str = "2023-12-31") -> DataFrame:
    """The incurred triangle as known at date ``as_of``, for back-testing.

    Keeps claims reported by then, payments and snapshots dated by then, and
    calendar months up to then. The date filters reach the Parquet scans.
    """
    t = F.lit(as_of).cast("date")
    tri = incurred_triangle(
        claims.where(F.col("reported_date") <= t),
        payments.where(F.col("payment_date") <= t),
        reserves.where(F.col("valuation_date") <= t),
        calendar.where(F.col("date_month") <= t))
    return tri.select(t.alias("as_of_date"), *tri.columns)


def claim_incurred(claims: DataFrame, payments: DataFrame, reserves: DataFrame,
                   calendar: DataFrame) -> DataFrame:
    """Per claim and year end: paid to date, the December reserve and their sum.

    One row per December snapshot of the claim-month, or one with reserve 0 when
    there is none; two snapshots in a December repeat the paid amount.

    The claim's monthly paid (a map, one entry per month at most) and its
    December snapshots (an array) are joined to the claim on the claim key; the
    year-end rows are then expanded in place, without shuffling them.
    """
    sc = segmented_claims(claims)
    decembers = calendar.where(F.month("date_month") == 12).select("date_month")
    snaps = (december_snapshots(sc, reserves, calendar)
             .groupBy("claim_id")
             .agg(F.collect_list(F.struct("valuation_month", "reserve")).alias("snapshots")))
    per_claim = (sc.join(paid_by_month_per_claim(payments, calendar), "claim_id", "left")
                 .join(snaps, "claim_id", "left"))
    year_ends = spread_over_months(per_claim, decembers, F.col("accident_month"))
    zero = F.lit(0).cast("decimal(28,2)")
    paid_so_far = F.aggregate(
        F.map_values(F.map_filter(F.coalesce("paid_by_month", F.create_map().cast(
            "map<date,decimal(28,2)>")), lambda k, v: (k >= F.col("accident_month")) & (k <= F.col("valuation_month")))),
        zero, lambda acc, v: F.coalesce((acc + v).cast("decimal(28,2)"), acc))
    matching = F.filter("snapshots", lambda s: s["valuation_month"] == F.col("valuation_month"))
    rows = (year_ends.withColumn("paid_to_date", paid_so_far)
            .withColumn("snapshot", F.explode_outer(matching))
            .withColumn("reserve", F.col("snapshot.reserve")))
    reserve = F.coalesce("reserve", F.lit(0).cast("decimal(19,2)"))
    return with_development_age(rows).select(
        "claim_id", "accident_year", "valuation_year",
        F.col("development_month").alias("dev_month"),
        F.col("development_year").alias("dev_year"),
        F.col("paid_to_date").cast("double").alias("paid_to_date"),
        reserve.cast("double").alias("reserve_amount"),
        (F.col("paid_to_date") + reserve).cast("double").alias("incurred_amount"))


def paid_triangle_approx(claims: DataFrame, payments: DataFrame, calendar: DataFrame,
                         lg_config_k: int = 14) -> DataFrame:
    """Paid triangle whose claim counts come from mergeable HLL sketches.

    Claims are sketched per accident month straight from the raw rows (repeats
    do not change a sketch), and each cell unions the sketches of the cohorts
    observed at that age. Paid amounts are exact. With ``lg_config_k`` = 14 the
    relative standard error is under 1%.
    """
    sketches = (claims.where(F.col("accident_date").isNotNull())
                .groupBy(F.year("accident_date").alias("accident_year"),
                         month_start("accident_date").alias("accident_month"))
                .agg(F.hll_sketch_agg("claim_id", lg_config_k).alias("sketch")))
    counts = (spread_over_months(sketches, calendar.select("date_month"), F.col("accident_month"))
              .groupBy("accident_year",
                       month_index_diff("valuation_month", "accident_month").alias("dev_month"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_claims_approx")))
    exact = paid_triangle(claims, payments, calendar).drop("n_claims")
    return (exact.join(counts, ["accident_year", "dev_month"], "left")
                 .select("accident_year", "dev_month", "paid_to_date",
                         F.col("n_claims_approx").cast("bigint")))


__all__ = [
    "claim_incurred",
    "claim_month_spine",
    "cohort_development",
    "december_snapshots",
    "incurred_cells",
    "incurred_triangle",
    "incurred_triangle_as_of",
    "money",
    "paid_triangle",
    "paid_triangle_approx",
    "segmented_claims",
]

"""Chain ladder on incurred triangles.

Triangle-sized inputs only: at most one row per accident year and development
year per segment, so these windows and joins are cheap at any portfolio size and
the factor tables are safe to broadcast. ``by`` lists segment columns; each
segment gets its own factors.

Two families are provided. The *as-coded* defaults reproduce the established
marts: a simple-average factor (:func:`average_ldf`) accumulated over ages up to
each age (:func:`cumulative_ldf`). The *as-documented* method, the sound one for
reserving, uses volume-weighted factors (:func:`volume_weighted_ldf`) accumulated
from each age to ultimate (:func:`cumulative_ldf_to_ultimate`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuarium.functions.money import exact_avg, exact_sum
from actuarium.operators.triangles import _join_on


def _w(by: Sequence[str], *order: Column | str) -> Window:
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(*order)


def link_ratios(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Age-to-age ratios of each accident year for consecutive development years
    whose incurred amounts are both above 0; a cell at or below 0 drops both pairs
    touching it."""
    w = Window.partitionBy(*by, "accident_year").orderBy("dev_year")
    return (triangle
            .select(*by, "accident_year", "dev_year", "incurred_amount",
                    F.lead("dev_year").over(w).alias("next_dev_year"),
                    F.lead("incurred_amount").over(w).alias("next_incurred"))
            .where((F.col("next_dev_year") == F.col("dev_year") + 1)
                   & (F.col("incurred_amount") > 0) & (F.col("next_incurred") > 0))
            .select(*by, "accident_year",
                    F.col("dev_year").alias("dev_year_from"),
                    F.col("next_dev_year").alias("dev_year_to"),
                    F.col("incurred_amount").alias("incurred_from"),
                    F.col("next_incurred").alias("incurred_to"),
                    (F.col("next_incurred") / F.col("incurred_amount")).alias("link_ratio")))


def average_ldf(ratios: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Simple (unweighted) mean link ratio per pair of development years."""
    return (ratios.groupBy(*by, "dev_year_from", "dev_year_to")
                  .agg(exact_avg("link_ratio").alias("ldf")))


def volume_weighted_ldf(ratios: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of later over sum of earlier incurred per pair of development years."""
    return (ratios.groupBy(*by, "dev_year_from", "dev_year_to")
                  .agg((exact_sum("incurred_to") / exact_sum("incurred_from")).alias("ldf")))


def cumulative_ldf(ldf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cumulative factor as the established marts compute it: the product of the
    factors of all ages up to and including this one (2.0, 1.5, 1.1 give 2.0,
    3.0, 3.3). This is not a factor to ultimate; see
    :func:`cumulative_ldf_to_ultimate` for that.
    """
    w = _w(by, "dev_year_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ldf.select(*by, "dev_year_from", "dev_year_to", "ldf",
                      F.product("ldf").over(w).alias("cumulative_ldf"))


def cumulative_ldf_to_ultimate(ldf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cumulative factor to ultimate: product of the factors from this age on
    (2.0, 1.5, 1.1 give 3.3, 1.65, 1.1)."""
    w = _w(by, F.desc("dev_year_from")).rowsBetween(Window.unboundedPreceding,
                                                     Window.currentRow)
    return ldf.select(*by, "dev_year_from", "dev_year_to", "ldf",
                      F.product("ldf").over(w).alias("cumulative_ldf"))


def latest_diagonal(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells at the latest valuation year of the whole triangle (of each segment),
    not of each accident year."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return (triangle
            .withColumn("__latest", F.max("valuation_year").over(w))
            .where(F.col("valuation_year") == F.col("__latest"))
            .select(*by, "accident_year", "valuation_year", "dev_year", "incurred_amount"))


def _project(cells: DataFrame, factors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach F = the cumulative factor at the cell's age (1.0 without one) and
    project: latest incurred (2 dp), F (4 dp), ultimate = incurred x F (2 dp)."""
    f = factors.select(*by, F.col("dev_year_from").alias("dev_year"),
                       F.col("cumulative_ldf").alias("__f"))
    factor = F.coalesce(F.col("__f"), F.lit(1.0))
    return (_join_on(cells, f, by, ["dev_year"])
            .withColumn("latest_incurred", F.round("incurred_amount", 2))
            .withColumn("cumulative_ldf", F.round(factor, 4))
            .withColumn("ultimate_loss", F.round(F.col("incurred_amount") * factor, 2)))


def ultimate_loss(triangle: DataFrame, factors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ultimate loss per accident year from the latest diagonal and cumulative
    factors; an age without a factor uses 1.0, and there is no tail factor."""
    return _project(latest_diagonal(triangle, by), factors, by).select(
        *by, "accident_year", "valuation_year", "dev_year", "latest_incurred",
        "cumulative_ldf", "ultimate_loss")


def _ratio(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d.isNotNull() & (d != 0), n / d)


def loss_ratio_by_ay(triangle: DataFrame, factors: DataFrame,
                     premium_by_year: DataFrame) -> DataFrame:
    """Every triangle cell projected to ultimate, over the accident year's earned
    premium of all regions. Ratio to 4 dp; null when the premium is 0 or missing.

    Old valuations use factors fitted on the whole triangle, so this is not a
    back-test.
    """
    p = premium_by_year.select("accident_year", F.col("earned_premium").alias("__p"))
    return (_project(triangle, factors, [])
            .join(p, "accident_year", "left")
            .select("accident_year", "valuation_year", "latest_incurred", "cumulative_ldf",
                    "ultimate_loss", F.round("__p", 2).alias("earned_premium"),
                    F.round(_ratio("ultimate_loss", "__p"), 4).alias("loss_ratio")))


def exposure_alignment(exposure_summary: DataFrame, ultimate: DataFrame) -> DataFrame:
    """Each accident-year and region exposure row with the year's ultimate loss and
    their unrounded ratio.

    The ultimate is the whole portfolio's year, repeated in every region, so
    summing it over regions overstates the loss. :func:`regional_loss_ratio`
    gives each region its own loss.
    """
    u = ultimate.select("accident_year", "ultimate_loss")
    return (exposure_summary.join(u, "accident_year", "left")
            .select("accident_year", "region", "earned_exposure", "earned_premium",
                    "ultimate_loss", _ratio("ultimate_loss", "earned_premium").alias("loss_ratio")))


def regional_loss_ratio(region_cells: DataFrame, factors: DataFrame,
                        exposure_summary: DataFrame) -> DataFrame:
    """Each region's own ultimate over its own premium, by accident year.

    ``region_cells`` is the incurred triangle by region, unrounded. The latest
    valuation year is the portfolio's; each region's incurred at that year is
    projected with the portfolio factor at the cell's age.
    """
    w = Window.partitionBy()
    latest = (region_cells
              .withColumn("__v", F.max("valuation_year").over(w))
              .where(F.col("valuation_year") == F.col("__v"))
              .groupBy("accident_year", "region", "dev_year")
              .agg(exact_sum("incurred_amount").alias("incurred_amount")))
    f = factors.select(F.col("dev_year_from").alias("dev_year"),
                       F.col("cumulative_ldf").alias("__f"))
    proj = (latest.join(f, "dev_year", "left")
            .select("accident_year", F.col("region").alias("__region"),
                    F.round(F.col("incurred_amount").cast("double")
                            * F.coalesce("__f", F.lit(1.0)), 2).alias("ultimate_loss")))
    cond = ((exposure_summary["accident_year"] == proj["accident_year"])
            & exposure_summary["region"].eqNullSafe(proj["__region"]))
    return (exposure_summary.join(proj, cond, "left")
            .select(exposure_summary["accident_year"], "region", "earned_exposure",
                    "earned_premium", "ultimate_loss",
                    _ratio("ultimate_loss", "earned_premium").alias("loss_ratio")))


def triangle_completion(triangle: DataFrame, ldf: DataFrame) -> DataFrame:
    """Observed cells plus projected future cells, age by age up to the last factor.

    From each accident year's latest-diagonal cell at age d0, the cell at age d
    (d0 < d <= N, N = largest ``dev_year_to``) is the cell at d - 1 times the
    factor of (d - 1, d), or 1.0 without one.
    """
    observed = triangle.select("accident_year", "dev_year", "incurred_amount",
                               F.lit(False).alias("is_projected"))
    last_age = ldf.agg(F.max("dev_year_to")).scalar()
    start = latest_diagonal(triangle).withColumn("__n", last_age).where(
        F.col("__n") > F.col("dev_year"))
    steps = start.select(
        "accident_year", F.col("incurred_amount").alias("__base"),
        F.explode(F.sequence(F.col("dev_year") + 1, F.col("__n"))).alias("dev_year"))
    f = ldf.select(F.col("dev_year_to").alias("dev_year"), F.col("ldf").alias("__f"))
    w = (Window.partitionBy("accident_year").orderBy("dev_year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    projected = (steps.join(f, "dev_year", "left")
                 .select("accident_year", "dev_year",
                         (F.col("__base") * F.product(F.coalesce("__f", F.lit(1.0))).over(w))
                         .alias("incurred_amount"),
                         F.lit(True).alias("is_projected")))
    return observed.unionByName(projected)

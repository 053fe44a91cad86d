"""Experience-rated claim frequency: a Poisson GLM on policy-months.

Each policy-month with positive earned exposure is one observation: the number
of claims with an accident in that month, with log(earned exposure) as offset so
the model predicts a yearly frequency. Rating factors are the policy region and
the month's calendar shock flags. Policy-months that agree in them expect the same
frequency, so their claims and exposure are summed before the fit: the sums have the same
likelihood, and Spark ML's iterations pass over at most 80 rows instead of the portfolio.

Each policy's model expectation is then credibility-weighted with its own
experience (Poisson-gamma): factor = (actual + c) / (expected + c), where c is
the prior strength in expected claims.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuarium.functions.dates import month_start
from actuarium.operators.enrich import distinct_claims, distinct_exposure
from actuarium.operators.exposure import CALENDAR_FLAGS
from actuarium.session import materialize

# Regions recognised as rating cells; anything else, null included, rates as OTHER.
RATED_REGIONS = ("North", "South", "East", "West")
OTHER = "Other"


def rating_region(col: str = "region"):
    cleaned = F.initcap(F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", "")))
    return F.when(cleaned.isin(*RATED_REGIONS), cleaned).otherwise(F.lit(OTHER))


def policy_months(exposure: DataFrame, policy: DataFrame, claims: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Training rows: one per policy-month with positive exposure, its claim count,
    rating region and calendar flags (0 outside the calendar)."""
    pm = (distinct_exposure(exposure)
          .groupBy("policy_number", "date_month")
          .agg(F.sum("earned_exposure").alias("earned_exposure"))
          .where(F.col("earned_exposure") > 0))
    counts = (distinct_claims(claims)
              .where(F.col("policy_number").isNotNull() & F.col("accident_date").isNotNull())
              .groupBy("policy_number", month_start("accident_date").alias("date_month"))
              .agg(F.count(F.lit(1)).alias("n_claims")))
    regions = policy.select("policy_number", "region").dropDuplicates(["policy_number"])
    flags = calendar.select("date_month", *CALENDAR_FLAGS)
    return (pm.join(counts, ["policy_number", "date_month"], "left")
            .join(regions, "policy_number", "left")
            .join(flags, "date_month", "left")
            .select("policy_number", "date_month", "earned_exposure",
                    F.coalesce("n_claims", F.lit(0)).cast("double").alias("n_claims"),
                    rating_region().alias("rating_region"),
                    *[F.coalesce(F.col(f), F.lit(0)).cast("double").alias(f)
                      for f in CALENDAR_FLAGS],
                    F.log("earned_exposure").alias("log_exposure")))


def frequency_pipeline(reg_param: float = 1e-4, max_iter: int = 25) -> Pipeline:
    """Region one-hot plus flags into a Poisson GLM with log link and exposure offset."""
    return Pipeline(stages=[
        StringIndexer(inputCol="rating_region", outputCol="region_idx",
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["region_idx"], outputCols=["region_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["region_vec", *CALENDAR_FLAGS], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="n_claims",
                                    offsetCol="log_exposure", featuresCol="features",
                                    predictionCol="expected", regParam=reg_param,
                                    maxIter=max_iter),
    ])


def rating_cells(rows: DataFrame) -> DataFrame:
    """Claims and exposure of the policy-months, summed by region and calendar flags."""
    return (rows.groupBy("rating_region", *CALENDAR_FLAGS)
            .agg(F.sum("n_claims").alias("n_claims"), F.sum("earned_exposure").alias("earned_exposure"))
            .withColumn("log_exposure", F.log("earned_exposure")))


def fit_frequency_model(rows: DataFrame, reg_param: float = 1e-4) -> PipelineModel:
    """Fit on policy-months; every iteration reads their stored sums."""
    return frequency_pipeline(reg_param).fit(materialize(rating_cells(rows)))


def score_policies(model: PipelineModel, rows: DataFrame, credibility: float = 2.0) -> DataFrame:
    """Per policy: exposure, actual and expected claims, model frequency and the
    experience-rated frequency."""
    scored = model.transform(rows)
    per_policy = (scored.groupBy("policy_number")
                  .agg(F.first("rating_region").alias("rating_region"),
                       F.sum("earned_exposure").alias("earned_exposure"),
                       F.sum("n_claims").cast("bigint").alias("actual_claims"),
                       F.sum("expected").alias("expected_claims")))
    factor = ((F.col("actual_claims") + F.lit(credibility))
              / (F.col("expected_claims") + F.lit(credibility)))
    return per_policy.select(
        "policy_number", "rating_region", "earned_exposure", "actual_claims", "expected_claims",
        (F.col("expected_claims") / F.col("earned_exposure")).alias("model_frequency"),
        factor.alias("experience_factor"),
        (F.col("expected_claims") * factor / F.col("earned_exposure"))
        .alias("experience_rated_frequency"))


def claim_frequency_glm(exposure: DataFrame, policy: DataFrame, claims: DataFrame,
                        calendar: DataFrame, credibility: float = 2.0,
                        reg_param: float = 1e-4) -> DataFrame:
    """Fit the frequency GLM on all policy-months and score every policy."""
    rows = policy_months(exposure, policy, claims, calendar)
    model = fit_frequency_model(rows, reg_param)
    return score_policies(model, rows, credibility)

"""The Poisson frequency GLM recovers known rates on simulated policy-months."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from actuarium.operators.frequency_model import fit_frequency_model, frequency_pipeline, score_policies

FLAGS = ("is_covid_wave", "is_covid_lockdown", "is_weather_event", "travel_boom")


def simulated_rows(spark, n=40000, seed=7):
    # Made-up portfolio for the test: yearly frequency 0.8 in the North, 0.4 in
    # the South, halved in covid-wave months; exposure one month.
    rng = np.random.default_rng(seed)
    region = rng.choice(["North", "South"], size=n)
    wave = rng.integers(0, 2, size=n)
    rate = np.where(region == "North", 0.8, 0.4) * np.where(wave == 1, 0.5, 1.0) / 12
    counts = rng.poisson(rate)
    rows = [(f"P{i % 4000}", float(1 / 12), float(counts[i]), str(region[i]), float(wave[i]),
             0.0, 0.0, 0.0, math.log(1 / 12)) for i in range(n)]
    return spark.createDataFrame(
        rows, "policy_number string, earned_exposure double, n_claims double, "
              "rating_region string, is_covid_wave double, is_covid_lockdown double, "
              "is_weather_event double, travel_boom double, log_exposure double")


def test_recovers_frequencies(spark):
    rows = simulated_rows(spark)
    model = fit_frequency_model(rows, reg_param=0.0)
    probe = spark.createDataFrame(
        [("x", 1.0, 0.0, r, w, 0.0, 0.0, 0.0, 0.0) for r in ("North", "South") for w in (0.0, 1.0)],
        rows.schema)
    got = {(r.rating_region, r.is_covid_wave): r.expected
           for r in model.transform(probe).collect()}
    assert got[("North", 0.0)] == pytest.approx(0.8, rel=0.1)
    assert got[("South", 0.0)] == pytest.approx(0.4, rel=0.1)
    assert got[("North", 1.0)] / got[("North", 0.0)] == pytest.approx(0.5, rel=0.15)


def test_scores_balance_actual_claims(spark):
    rows = simulated_rows(spark, n=20000, seed=3)
    model = fit_frequency_model(rows, reg_param=0.0)
    scored = score_policies(model, rows)
    tot = scored.agg(F.sum("actual_claims").alias("a"), F.sum("expected_claims").alias("e")).first()
    assert tot.e == pytest.approx(tot.a, rel=1e-3)
    assert scored.where("experience_factor <= 0").count() == 0


def test_summed_cells_fit_like_single_rows(spark):
    rows = simulated_rows(spark, n=8000, seed=5)
    summed, single = fit_frequency_model(rows).stages[-1], frequency_pipeline().fit(rows).stages[-1]
    assert summed.coefficients.toArray() == pytest.approx(single.coefficients.toArray(), abs=1e-5)
    assert summed.intercept == pytest.approx(single.intercept, abs=1e-5)

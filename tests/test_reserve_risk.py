"""Standard errors, premium-based ultimates and back-tests, by hand and by another way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from actuarium import jobs
from actuarium.operators import chain_ladder as cl
from actuarium.plans import marts
from tests.compare import diff_rows

# Accident years 1 to 4 by development year.
CELLS = {1: [100, 150, 180, 189], 2: [110, 180, 204], 3: [120, 180], 4: [130]}


def triangle(spark, cells=CELLS):
    rows = [(y, y + d - 1, d, float(x)) for y, row in cells.items() for d, x in enumerate(row, 1)]
    return spark.createDataFrame(rows, "accident_year int, valuation_year int, dev_year int, incurred_amount double")


@pytest.mark.parametrize("sample", ["sf0001", "odd"])
def test_backtest_equals_one_triangle_per_year_end(spark, request, sample):
    folder = request.getfixturevalue(sample)
    got = jobs.ultimate_loss_backtest(spark, folder).collect()
    for year in (2016, 2019, 2023, 2025):
        tri = jobs.incurred_triangle_as_of(spark, folder, f"{year}-12-31").drop("as_of_date").checkpoint()
        want = cl.ultimate_loss(tri, marts.documented_factors(tri)).where(F.col("valuation_year") == year)
        assert not diff_rows([(r.valuation_year, r.accident_year, r.dev_year, r.known_incurred, r.estimated_ultimate) for r in got if r.valuation_year == year],
                             [(r.valuation_year, r.accident_year, r.dev_year, r.latest_incurred, r.ultimate_loss) for r in want.collect()])
    assert {r.estimate_error for r in got if r.valuation_year == 2025} <= {0.0, None}

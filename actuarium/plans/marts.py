"""The reserving marts, composed from the operators.

``incurred_triangle -> factors -> ultimate / loss ratio / alignment`` all read
the same triangle, so callers that need several marts should store the triangle
once (see :mod:`actuarium.plans.refresh`) rather than recompute it per mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from actuarium.operators import chain_ladder as cl
from actuarium.operators import enrich, triangles
from actuarium.plans.tables import Tables

# The six stored marts, in build order.
MART_NAMES = (
    "paid_triangle",
    "incurred_triangle",
    "cumulative_ldf",
    "ultimate_loss",
    "loss_ratio_by_ay",
    "exposure_alignment",
)


def incurred_triangle(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    return triangles.incurred_triangle(t.claims, payments if payments is not None else t.payments,
                                       t.reserves, t.calendar)


def as_coded_factors(triangle: DataFrame) -> DataFrame:
    """Simple-average factors accumulated over ages up to each age."""
    return cl.cumulative_ldf(cl.average_ldf(cl.link_ratios(triangle)))


def documented_factors(triangle: DataFrame) -> DataFrame:
    """Volume-weighted factors accumulated from each age to ultimate."""
    return cl.cumulative_ldf_to_ultimate(cl.volume_weighted_ldf(cl.link_ratios(triangle)))


def marts_from_triangle(t: Tables, triangle: DataFrame,
                        factors: DataFrame | None = None) -> dict[str, DataFrame]:
    """The marts that derive from the incurred triangle (plus exposure)."""
    f = factors if factors is not None else as_coded_factors(triangle)
    ult = cl.ultimate_loss(triangle, f)
    return {
        "cumulative_ldf": f,
        "ultimate_loss": ult,
        "loss_ratio_by_ay": cl.loss_ratio_by_ay(triangle, f, enrich.premium_by_year(t.exposure)),
        "exposure_alignment": cl.exposure_alignment(
            enrich.exposure_summary(t.exposure, t.policy), ult),
    }


def build_marts(t: Tables) -> dict[str, DataFrame]:
    """All six marts as lazy DataFrames over the raw tables."""
    tri = incurred_triangle(t)
    return {
        "paid_triangle": triangles.paid_triangle(t.claims, t.payments, t.calendar),
        "incurred_triangle": tri,
        **marts_from_triangle(t, tri),
    }

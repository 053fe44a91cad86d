"""The command-line runner stores a job's result where it is told."""

from __future__ import annotations

from actuarium import jobs
from actuarium.__main__ import job_names, main
from tests.compare import diff_rows


def test_every_job_is_runnable_by_name():
    names = job_names()
    assert "ultimate_loss" in names and "reserving_full_refresh" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_to_csv(spark, sf0001, scratch):
    main(["ultimate_loss", sf0001, f"{scratch}/ult", "--format", "csv"])
    want = jobs.ultimate_loss(spark, sf0001)
    got = spark.read.schema(want.schema).option("header", True).csv(f"{scratch}/ult")
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])

"""Jobs equal a second calculation: a plain SQL statement, or one claim by claim."""

from __future__ import annotations

import pytest

from actuarium import jobs
from actuarium.plain_sql import PLAIN_SQL
from tests.compare import diff_rows, duck_rows
from tests.expected import TRIANGLES

NAMES = sorted(PLAIN_SQL)


def _check(spark, name: str, data_dir: str) -> None:
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(PLAIN_SQL[name], data_dir)
    assert df.columns == cols
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_sample(spark, sf001, name):
    _check(spark, name, sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    _check(spark, name, odd)


@pytest.mark.parametrize("name", sorted(TRIANGLES))
def test_triangles_match_claim_by_claim_sums(spark, sf0001, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()]
    assert not diff_rows(got, TRIANGLES[name](sf0001))

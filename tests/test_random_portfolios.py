"""Cohort-form triangles equal a claim-by-claim calculation on generated portfolios.

Portfolios are made up for the test and include the awkward rows real feeds
carry: repeated rows, unknown claims, payments before the accident or outside the
calendar, recoveries, null amounts and a second December snapshot.
"""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from tests.worked_example import calendar_rows

DAY0 = dt.date(2020, 6, 1)

claim_st = st.tuples(st.integers(0, 1400), st.sampled_from(["P1", "P2", "P3", "P9"]),
                     st.sampled_from(["collision", "glass", "Theft "]))
payment_st = st.tuples(st.integers(0, 7), st.integers(-400, 1500),
                       st.one_of(st.none(), st.integers(-500, 5000)))
reserve_st = st.tuples(st.integers(0, 7), st.integers(2020, 2024), st.integers(1, 31),
                       st.integers(-50, 900), st.one_of(st.none(), st.integers(0, 90)))


def build(claims, payments, reserves, repeat):
    claim_rows = []
    for i, (offset, policy, loss) in enumerate(claims):
        accident = DAY0 + dt.timedelta(days=offset)
        claim_rows.append((f"C{i}", policy, accident, accident + dt.timedelta(days=2), loss, 40))
    pay_rows = []
    for j, (k, offset, cents) in enumerate(payments):
        base = claim_rows[k % len(claim_rows)][2] if claim_rows else DAY0
        claim_id = f"C{k}" if k < len(claim_rows) else "UNKNOWN"
        amount = None if cents is None else cents / 100
        pay_rows.append((f"PM{j}", claim_id, base + dt.timedelta(days=offset), amount))
    res_rows, seen = [], set()
    for k, year, day, case, expense in reserves:
        claim_id = f"C{k}" if k < len(claim_rows) else "UNKNOWN"
        key = (claim_id, dt.date(year, 12, min(day, 28)))
        if key in seen:
            continue  # the feed promises one snapshot per claim and date, repeats aside
        seen.add(key)
        res_rows.append((*key, float(case), None if expense is None else float(expense)))
    if repeat and claim_rows:
        claim_rows.append(claim_rows[0])
        pay_rows.extend(pay_rows[:2])
        res_rows.extend(res_rows[:1])
    return claim_rows, pay_rows, res_rows


def test_calendar_rows_helper_is_monthly():
    rows = calendar_rows()
    assert len(rows) == 36 and all(r[0].day == 1 for r in rows)

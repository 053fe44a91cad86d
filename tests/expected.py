"""Claim amounts and triangles worked out claim by claim in plain Python.

A second opinion for tests: it loops over each claim's months and payments, while the
library works on cohorts.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    """Distinct rows of a stored table."""
    found = {tuple(r.items()) for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}
    return [dict(r) for r in found]


def claims_by_month(folder: str) -> list[dict]:
    """Each claim in each calendar month from its accident on, with what was paid."""
    factor = {r["date_month"]: Decimal(str(r["inflation_factor"])) for r in rows(folder, "raw_calendar")}
    paid: dict[tuple, Decimal] = defaultdict(Decimal)
    for p in rows(folder, "raw_payments"):
        if p["payment_date"] and p["payment_amount"] is not None:
            month = p["payment_date"].replace(day=1)
            inflated = Decimal(str(p["payment_amount"])) * factor.get(month, 0)
            paid[p["claim_id"], month] += inflated.quantize(Decimal("0.01"), ROUND_HALF_UP)
    out = []
    for claim in rows(folder, "raw_claims"):
        accident, total = claim["accident_date"].replace(day=1), Decimal(0)
        for month in sorted(m for m in factor if m >= accident):
            total += paid[claim["claim_id"], month]
            age = 12 * (month.year - accident.year) + month.month - accident.month
            out.append({"claim": claim["claim_id"], "accident": accident, "month": month, "age": age,
                        "in_month": paid[claim["claim_id"], month], "to_date": total})
    return out


def claim_monthly_paid(folder: str) -> list[tuple]:
    return [(r["claim"], r["accident"].year, r["accident"], r["month"], float(r["in_month"]), float(r["to_date"]))
            for r in claims_by_month(folder)]


def paid_triangle(folder: str) -> list[tuple]:
    cells: dict[tuple, list] = defaultdict(list)
    for r in claims_by_month(folder):
        cells[r["accident"].year, r["age"]].append(r["to_date"])
    return [(*cell, float(sum(paid)), len(paid)) for cell, paid in cells.items()]


def incurred_triangle(folder: str) -> list[tuple]:
    reserves = defaultdict(list)
    for s in rows(folder, "raw_reserve_snapshot"):
        parts = (s["case_reserve_amount"], s["expense_reserve_amount"])
        reserves[s["claim_id"], s["valuation_date"].year, s["valuation_date"].month].append(
            0 if None in parts else sum(Decimal(str(x)) for x in parts))
    cells: dict[tuple, list] = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in claims_by_month(folder):
        if r["month"].month == 12:
            cell = cells[r["accident"].year, r["month"].year]
            for reserve in reserves[r["claim"], r["month"].year, 12] or [0]:
                cell[0] += r["to_date"]
                cell[1] += reserve
    return [(year, at, at - year + 1, float(paid), float(held), float(paid + held))
            for (year, at), (paid, held) in cells.items()]


TRIANGLES = {"claim_monthly_paid": claim_monthly_paid, "paid_triangle": paid_triangle,
             "incurred_triangle": incurred_triangle}

"""Reserve run-off, loss runs and the inventory of open claims, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from actuarium import schemas
from actuarium.operators import claims_review, lifecycle
from tests.worked_example import CLAIMS, PAYMENTS, RESERVES, D


def test_runoff_ignores_what_comes_after_the_cutoff(spark):
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (CLAIMS * 2, schemas.RAW_CLAIMS), (PAYMENTS * 2, schemas.RAW_PAYMENTS), (RESERVES * 2, schemas.RAW_RESERVE_SNAPSHOT))]
    got = [tuple(r) for r in claims_review.case_reserve_runoff(*frames, cutoff="2022-07-01").collect()]
    # A's reserve was 70 by then; it had been paid 100, B 40.
    assert got == [(2021, 2021, 90.0, 140.0, 110.0, 160.0)]


def log(spark, rows):
    rows = [(f"T{i:05}", claim, kind, at, "h", "auto rule", None) for i, (claim, kind, at) in enumerate(rows)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows + rows[:5], schemas.RAW_TRANSACTIONS)


def inventory(spark, events, claims, months):
    calendar = spark.createDataFrame([(m,) for m in months], "date_month date")
    known = spark.createDataFrame(claims, "claim_id string, loss_type string")
    return lifecycle.open_claim_inventory(log(spark, events), known, calendar)


def test_claims_open_once_and_close_once(spark):
    at = dt.datetime
    events = [("a", "received", at(2020, 12, 5)), ("a", "opened", at(2020, 12, 9)), ("a", " Closed\t", at(2021, 2, 1)),
              ("a", "closed", at(2021, 2, 2)), ("a", "reopened", at(2021, 2, 3)), ("a", "note", at(2021, 2, 4)),
              ("b", "closed", at(2021, 1, 1)), ("b", "opened", at(2021, 3, 1)), ("b", "closed", at(2021, 3, 1)),
              ("c", "closed", at(2021, 1, 1))]
    got = inventory(spark, events, [("a", "Glass "), ("b", None), ("c", "theft")], [D(2021, m, 1) for m in (1, 2, 3)])
    assert sorted((r.loss_type or "", r.month.month, *tuple(r)[2:]) for r in got.collect()) == [
        ("", 1, 0, 0, 0, 0), ("", 2, 0, 0, 0, 0), ("", 3, 0, 1, 1, 0),
        ("glass", 1, 1, 0, 0, 1), ("glass", 2, 1, 1, 1, 1), ("glass", 3, 1, 0, 0, 1)]


def test_inventory_equals_a_walk_through_every_log(spark):
    rng = random.Random(8)
    kinds = ["received", "opened", "closed", "closed", "reopened", "approved"]
    events = [(f"c{rng.randint(1, 6)}", rng.choice(kinds), dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randint(0, 9000))) for _ in range(400)]
    open_now, moves = {}, []
    for claim, kind, when in sorted(((c, k, w) for c, k, w in events), key=lambda e: e[2]):
        opens = kind in ("received", "opened", "reopened")
        if opens != open_now.get(claim, False) and (opens or kind == "closed"):
            open_now[claim] = opens
            moves.append((when, 1 if opens else -1))
    months = [D(2021 + m // 12, m % 12 + 1, 1) for m in range(14)]
    want = []
    for first, after in zip(months, months[1:] + [D(2022, 3, 1)]):
        inside = [step for when, step in moves if first <= when.date() < after]
        start = sum(step for when, step in moves if when.date() < first)
        want.append((None, first, start, inside.count(1), inside.count(-1), start + sum(inside)))
    assert sorted((tuple(r) for r in inventory(spark, events, [("z", "glass")], months).collect()), key=lambda r: r[1]) == want

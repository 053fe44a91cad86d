"""A three-year portfolio small enough to work out by hand.

Four claims on three policies, with payments and reserves chosen to exercise
inflation, a payment before the accident month, a payment past the calendar, a
recovery, a reserve outside December and a December without a snapshot.
"""

from __future__ import annotations

import datetime as dt

D = dt.date


def calendar_rows(last=D(2023, 12, 1), skip=()):
    rows = []
    for year in (2021, 2022, 2023):
        for month in range(1, 13):
            d = D(year, month, 1)
            if d <= last and d not in skip:
                rows.append((d, 0, 0, 0, 1.10 if year == 2023 else 1.0, 0))
    return rows


POLICIES = [
    ("P1", D(2021, 1, 15), 1, 1200.0, "North", D(2022, 1, 15)),
    ("P2", D(2022, 1, 1), 2, 2400.0, "South", D(2023, 1, 1)),
    ("P3", D(2023, 1, 10), 3, 1200.0, "North", D(2024, 1, 10)),
]

CLAIMS = [
    ("A", "P1", D(2021, 3, 10), D(2021, 3, 11), "collision", 40),
    ("B", "P1", D(2021, 11, 20), D(2021, 11, 21), "collision", 40),
    ("C", "P2", D(2022, 6, 5), D(2022, 6, 6), "collision", 40),
    ("D", "P3", D(2023, 2, 14), D(2023, 2, 15), "collision", 40),
]

PAYMENTS = [
    ("A1", "A", D(2021, 5, 10), 100.0), ("A2", "A", D(2022, 2, 10), 100.0),
    ("A3", "A", D(2023, 4, 10), 100.0),
    ("B0", "B", D(2021, 10, 1), 999.0), ("B1", "B", D(2022, 1, 20), 50.0),
    ("B2", "B", D(2022, 3, 20), -10.0),
    ("C1", "C", D(2022, 8, 5), 200.0), ("C2", "C", D(2023, 3, 5), 100.0),
    ("D1", "D", D(2023, 6, 14), 100.0), ("D2", "D", D(2024, 1, 14), 500.0),
]

RESERVES = [
    ("A", D(2021, 12, 10), 50.0, 5.0), ("A", D(2022, 6, 10), 70.0, 7.0),
    ("A", D(2022, 12, 10), 55.0, 5.0), ("A", D(2023, 12, 10), 9.0, 1.0),
    ("B", D(2021, 12, 20), 40.0, 5.0),
    ("C", D(2022, 12, 5), 180.0, 20.0), ("C", D(2023, 12, 5), 150.0, 20.0),
    ("D", D(2023, 12, 14), 170.0, 20.0),
]

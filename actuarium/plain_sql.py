"""Plain SQL statements of what the jobs return, for cross-checking.

Each statement is written in the direct claim-level form (claim x month spine,
self-joins for link ratios), independent of the Spark plans, and runs on any
SQL engine with DuckDB's dialect over views named after the raw tables. The
files sit beside the code that computes the job: ``operators/<module>_sql/``,
``plans/sql/`` and ``streaming/sql/``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Folders of statements: beside the operator modules, the plans and the streams.
_FOLDERS = ("operators/*_sql", "plans/sql", "streaming/sql")


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for pattern in _FOLDERS:
        for folder in sorted(_HERE.glob(pattern)):
            for f in sorted(folder.glob("*.sql")):
                out[f.stem] = f.read_text()
    return out


PLAIN_SQL: dict[str, str] = _load()

# Tables a statement may read, registered as views under these names.
TABLES = (
    "raw_policy", "raw_exposure", "raw_claims", "raw_payments", "raw_payments_incoming",
    "raw_reserve_snapshot", "raw_transactions", "raw_calendar", "claim_estimate",
    "loading_periods", "settlement_pattern",
)

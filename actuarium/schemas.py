"""Declared schemas of the raw reserving sources.

Every column is nullable so that data-quality checks can see bad rows; types are
declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DB, I, L, TS = (
    T.StringType(),
    T.DateType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_POLICY = _schema(
    ("policy_number", S),
    ("inception_date", D),
    ("policy_holder_id", L),
    ("premium_amount", DB),
    ("region", S),
    ("expiration_date", D),
)

RAW_EXPOSURE = _schema(
    ("policy_number", S),
    ("inception_date", D),
    ("premium_amount", DB),
    ("expiration_date", D),
    ("date_month", D),
    ("earned_exposure", DB),
    ("earned_premium", DB),
)

RAW_CLAIMS = _schema(
    ("claim_id", S),
    ("policy_number", S),
    ("accident_date", D),
    ("reported_date", D),
    ("loss_type", S),
    ("claimant_age", I),
)

RAW_PAYMENTS = _schema(
    ("payment_id", S),
    ("claim_id", S),
    ("payment_date", D),
    ("payment_amount", DB),
)

RAW_RESERVE_SNAPSHOT = _schema(
    ("claim_id", S),
    ("valuation_date", D),
    ("case_reserve_amount", DB),
    ("expense_reserve_amount", DB),
)

RAW_TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("claim_id", S),
    ("event_type", S),
    ("event_timestamp", TS),
    ("handler_id", S),
    ("auto_or_manual", S),
    ("comment", S),
)

RAW_CALENDAR = _schema(
    ("date_month", D),
    ("is_covid_wave", I),
    ("is_covid_lockdown", I),
    ("is_weather_event", I),
    ("inflation_factor", DB),
    ("travel_boom", I),
)

CLAIM_ESTIMATE = _schema(
    ("claim_id", S),
    ("estimate_date", D),
    ("expected_loss", DB),
)

LOADING_PERIODS = _schema(
    ("loading_kind", S),
    ("first_month", D),
    ("last_month", D),
    ("factor", DB),
)

SETTLEMENT_PATTERN = _schema(
    ("loss_type", S),
    ("month_offset", I),
    ("share", DB),
)

# Name of each source as stored, with its declared schema.
SOURCES: dict[str, T.StructType] = {
    "raw_policy": RAW_POLICY,
    "raw_exposure": RAW_EXPOSURE,
    "raw_claims": RAW_CLAIMS,
    "raw_payments": RAW_PAYMENTS,
    "raw_payments_incoming": RAW_PAYMENTS,
    "raw_reserve_snapshot": RAW_RESERVE_SNAPSHOT,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_calendar": RAW_CALENDAR,
    "claim_estimate": CLAIM_ESTIMATE,
    "loading_periods": LOADING_PERIODS,
    "settlement_pattern": SETTLEMENT_PATTERN,
}

# The seven raw insurance sources loaded and checked by the reserving jobs.
CORE_SOURCES = (
    "raw_policy",
    "raw_exposure",
    "raw_claims",
    "raw_payments",
    "raw_reserve_snapshot",
    "raw_transactions",
    "raw_calendar",
)

"""Staging: type each raw table, keeping every row exactly as delivered.

No filter, no de-duplication, no trimming and no defaulting happens here; repeated
and malformed rows are left for the data-quality checks to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuarium.functions.keys import md5_key


def stage_policy(raw: DataFrame) -> DataFrame:
    """Typed policies plus ``policy_key``, the MD5 of the policy number."""
    return raw.select(
        F.col("policy_number").cast("string"),
        F.col("inception_date").cast("date"),
        F.col("policy_holder_id").cast("bigint"),
        F.col("premium_amount").cast("double"),
        F.col("region").cast("string"),
        F.col("expiration_date").cast("date"),
        md5_key("policy_number").alias("policy_key"),
    )


def stage_claims(raw: DataFrame) -> DataFrame:
    """Typed claims plus ``claim_key``, the MD5 of the claim id."""
    return raw.select(
        F.col("claim_id").cast("string"),
        F.col("policy_number").cast("string"),
        F.col("accident_date").cast("date"),
        F.col("reported_date").cast("date"),
        F.col("loss_type").cast("string"),
        F.col("claimant_age").cast("int"),
        md5_key("claim_id").alias("claim_key"),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    """Typed payments; recoveries (negative amounts), zeros and nulls stay."""
    return raw.select(
        F.col("payment_id").cast("string"),
        F.col("claim_id").cast("string"),
        F.col("payment_date").cast("date"),
        F.col("payment_amount").cast("double"),
    )


def stage_reserves(raw: DataFrame) -> DataFrame:
    """Typed monthly reserve snapshots."""
    return raw.select(
        F.col("claim_id").cast("string"),
        F.col("valuation_date").cast("date"),
        F.col("case_reserve_amount").cast("double"),
        F.col("expense_reserve_amount").cast("double"),
    )


def stage_exposure(raw: DataFrame) -> DataFrame:
    """Typed monthly exposure; reversals and unknown policies stay."""
    return raw.select(
        F.col("policy_number").cast("string"),
        F.col("inception_date").cast("date"),
        F.col("premium_amount").cast("double"),
        F.col("expiration_date").cast("date"),
        F.col("date_month").cast("date"),
        F.col("earned_exposure").cast("double"),
        F.col("earned_premium").cast("double"),
    )


def _flag(name: str):
    c = F.col(name)
    return (F.when(c == 1, F.lit(True))
            .when(c == 0, F.lit(False))
            .otherwise(c.cast("boolean"))).alias(name)


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Typed calendar: 0/1 flags become booleans; the index is ``macro_inflation_factor``."""
    return raw.select(
        F.col("date_month").cast("date"),
        _flag("is_covid_wave"),
        _flag("is_covid_lockdown"),
        _flag("is_weather_event"),
        F.col("inflation_factor").cast("double").alias("macro_inflation_factor"),
        _flag("travel_boom"),
    )


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Typed lifecycle log; the event time is a timestamp without time zone."""
    return raw.select(
        F.col("transaction_id").cast("string"),
        F.col("claim_id").cast("string"),
        F.col("event_type").cast("string"),
        F.col("event_timestamp").cast("timestamp_ntz"),
        F.col("handler_id").cast("string"),
        F.col("auto_or_manual").cast("string"),
        F.col("comment").cast("string"),
    )

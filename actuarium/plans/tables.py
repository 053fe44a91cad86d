"""Access to the raw tables of one portfolio folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from actuarium.sources.raw import read_source


class Tables:
    """Raw tables under ``base_dir``, each read once and checked against its declared schema.

    Attribute names are the stored table names without the ``raw_`` prefix.
    """

    def __init__(self, spark: SparkSession, base_dir: str, validate: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.validate = validate

    def read(self, table: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, table, validate=self.validate)

    @cached_property
    def policy(self) -> DataFrame:
        return self.read("raw_policy")

    @cached_property
    def exposure(self) -> DataFrame:
        return self.read("raw_exposure")

    @cached_property
    def claims(self) -> DataFrame:
        return self.read("raw_claims")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("raw_payments")

    @cached_property
    def payments_incoming(self) -> DataFrame:
        return self.read("raw_payments_incoming")

    @cached_property
    def reserves(self) -> DataFrame:
        return self.read("raw_reserve_snapshot")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("raw_transactions")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read("raw_calendar")

    @cached_property
    def estimates(self) -> DataFrame:
        return self.read("claim_estimate")

    @cached_property
    def loading_periods(self) -> DataFrame:
        return self.read("loading_periods")

    @cached_property
    def settlement_pattern(self) -> DataFrame:
        return self.read("settlement_pattern")

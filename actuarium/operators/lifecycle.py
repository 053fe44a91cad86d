"""Claim lifecycle log: milestones, events and handler workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actuarium.functions.dates import month_start
from actuarium.functions.keys import md5_key

# Lifecycle event types, in lifecycle order.
EVENT_TYPES = ("received", "opened", "investigation", "approved", "closed", "reopened")
# Value of auto_or_manual, after trimming and lower-casing, that marks an automated event.
AUTO_RULE = "auto rule"


def clean_text(col: str | Column) -> Column:
    """Lower-cased text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def kept_events(transactions: DataFrame) -> DataFrame:
    """Distinct transactions of a known lifecycle type with a claim, type cleaned."""
    return (transactions
            .select("transaction_id", "claim_id", clean_text("event_type").alias("event_type"), "event_timestamp")
            .where(F.col("event_type").isin(*EVENT_TYPES) & F.col("claim_id").isNotNull())
            .distinct())


def claim_lifecycle_milestones(transactions: DataFrame) -> DataFrame:
    """One row per claim: earliest time of each milestone, latest closing time, and
    the number of kept events."""
    def first(t: str) -> Column:
        return F.min(F.when(F.col("event_type") == t, F.col("event_timestamp"))).alias(f"{t}_at")

    return (kept_events(transactions).groupBy("claim_id")
            .agg(first("received"), first("opened"), first("investigation"),
                 first("approved"),
                 F.max(F.when(F.col("event_type") == "closed", F.col("event_timestamp")))
                 .alias("closed_at"),
                 first("reopened"),
                 F.count(F.lit(1)).alias("n_events")))


def lifecycle_events(milestones: DataFrame) -> DataFrame:
    """One event row per claim and non-null milestone, keyed by the MD5 of
    claim id and event type."""
    stack = ", ".join(f"'{t}', {t}_at" for t in EVENT_TYPES)
    return (milestones.selectExpr(
                "claim_id", f"stack({len(EVENT_TYPES)}, {stack}) as (event_type, event_timestamp)")
            .where(F.col("event_timestamp").isNotNull())
            .select(md5_key(F.concat_ws("-", "claim_id", "event_type")).alias("transaction_id"),
                    "claim_id", "event_type", "event_timestamp"))


def handler_monthly_activity(transactions: DataFrame) -> DataFrame:
    """Events, distinct claims and the automated share per handler and month.

    Handlers are heavily skewed (one automated handler can hold a large share of
    all events); the grouped counts are combined map-side before the shuffle.
    """
    auto = F.when(clean_text("auto_or_manual") == AUTO_RULE, 1.0).otherwise(0.0)
    return (transactions
            .select("transaction_id", "claim_id", "handler_id", month_start("event_timestamp").alias("event_month"),
                    auto.alias("auto"))
            .distinct().groupBy("handler_id", "event_month")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("claim_id").alias("n_claims"),
                 F.avg("auto").alias("auto_share")))


# Event types after which a claim is open; a closed event closes it, others change nothing.
OPENING = ("received", "opened", "reopened")


def claim_movements(transactions: DataFrame) -> DataFrame:
    """(claim_id, month, n_opened, n_closed): how often a claim opened and closed in a month.

    A claim's events take effect in order of their time, then of their transaction id: one
    that opens counts only while the claim is not open, one that closes only while it is.
    Every month is settled by itself, apart from its first event, which depends on how the
    month before it ended. So one claim's log is never gathered in one place.
    """
    kind = clean_text("event_type")
    events = (transactions.where(F.col("claim_id").isNotNull() & F.col("event_timestamp").isNotNull())
              .select("transaction_id", "claim_id", "event_timestamp", month_start("event_timestamp").alias("month"),
                      F.when(kind.isin(*OPENING), True).when(kind == "closed", False).alias("opens"))
              .where(F.col("opens").isNotNull()).distinct())
    within = Window.partitionBy("claim_id", "month").orderBy("event_timestamp", "transaction_id")
    changes = events.withColumn("before", F.lag("opens").over(within)).withColumn("after", F.lead("opens").over(within))
    months = changes.groupBy("claim_id", "month").agg(
        F.max(F.when(F.col("before").isNull(), F.col("opens"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("opens"))).alias("last"),
        F.count_if(F.col("opens") & ~F.col("before")).alias("n_opened"), F.count_if(~F.col("opens") & F.col("before")).alias("n_closed"))
    entered = F.coalesce(F.lag("last").over(Window.partitionBy("claim_id").orderBy("month")), F.lit(False))
    return (months.withColumn("entered", entered)
            .select("claim_id", "month",
                    (F.col("n_opened") + (F.col("first") & ~F.col("entered")).cast("int")).alias("n_opened"),
                    (F.col("n_closed") + (~F.col("first") & F.col("entered")).cast("int")).alias("n_closed")))


def open_claim_inventory(transactions: DataFrame, claims: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open claims by loss type and calendar month: at the start, opened, closed, at the end.

    Quiet months are included, and claims opened before the calendar begins are open at its
    start. Loss types are compared without outer white space and case; unknown claims
    and missing types form the null type. A type of which no claim ever opened has no rows.
    """
    types = claims.select("claim_id", clean_text("loss_type").alias("loss_type")).dropDuplicates(["claim_id"])
    moved = (claim_movements(transactions).join(types, "claim_id", "left").groupBy("loss_type", "month")
             .agg(F.sum("n_opened").alias("n_opened"), F.sum("n_closed").alias("n_closed")))
    opened = moved.groupBy("loss_type").agg(F.sum("n_opened").alias("n")).where("n > 0")
    months = calendar.agg(F.collect_set("date_month")).scalar()
    quiet = opened.select("loss_type", F.explode(months).alias("month"), F.lit(0).alias("n_opened"), F.lit(0).alias("n_closed"),
                          F.lit(True).alias("listed"))
    so_far = Window.partitionBy("loss_type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (moved.unionByName(quiet, allowMissingColumns=True).groupBy("loss_type", "month")
            .agg(F.sum("n_opened").alias("n_opened"), F.sum("n_closed").alias("n_closed"), F.max("listed").alias("listed"))
            .withColumn("open_at_end", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far)).where("listed")
            .select("loss_type", "month", (F.col("open_at_end") - F.col("n_opened") + F.col("n_closed")).alias("open_at_start"),
                    "n_opened", "n_closed", "open_at_end"))

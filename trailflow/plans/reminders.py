"""Reminders for customers who began a credit application and left it unfinished."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.plans.navigation import CREDIT_TARGET, hits
from trailflow.plans.notify import ALERT_TOPIC
from trailflow.runtime import cut_lineage
from trailflow.schemas import OUTBOX
from trailflow.sources.tables import read_raw, write_parquet

CREDIT_START = "Apply for Credit 1"
REMINDER = "You have started a credit application. Continue where you left off."


def shows(screen: str) -> Column:
    """Whether a hit is on ``screen``, in any spelling that differs in case or outer spaces only."""
    return F.lower(F.trim("screen_name")) == F.lower(F.trim(F.lit(screen)))


def abandoned_applications(
    hits: DataFrame, holders: DataFrame, outbox: DataFrame, as_of: dt.datetime, within: dt.timedelta,
    start: str = CREDIT_START, target: str = CREDIT_TARGET, topic: str = ALERT_TOPIC,
) -> DataFrame:
    """Who began an application ``within`` the time before ``as_of`` and hasn't finished it since.

    Only hits that had happened and were loaded by ``as_of`` count. Customers without consent are left
    out, and so are those with a message on ``topic`` since they began. All three tables are summed up by
    customer before they meet, so a customer with very many hits costs one row.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    known = hits.where((F.col("hit_ts") < now) & (F.col("loaded_at") < now) & (shows(start) | shows(target)))
    begun = known.groupBy("customer_id").agg(
        F.max(F.when(shows(start), F.col("hit_ts"))).alias("started_at"),
        F.max(F.when(shows(target), F.col("hit_ts"))).alias("finished_at"),
    )
    open_ones = begun.where(
        (F.col("started_at") >= now - F.lit(within))
        & (F.col("finished_at").isNull() | (F.col("finished_at") < F.col("started_at")))
    )
    sent = outbox.where((F.col("topic") == topic) & (F.col("message") != "") & (F.col("created_at") <= now))
    sent = sent.groupBy("customer_id").agg(F.max("created_at").alias("reminded_at"))
    consenting = holders.where("marketing_opt_in").select(F.col("holder_id").alias("customer_id"), "preferred_channel")
    return (
        open_ones.join(consenting, "customer_id")
        .join(sent, "customer_id", "left")
        .where("reminded_at is null or reminded_at < started_at")
        .select("customer_id", "started_at", "preferred_channel")
    )


def queue_reminders(
    spark: SparkSession,
    root: str,
    outbox_path: str,
    as_of: dt.datetime = dt.datetime(2026, 11, 15),
    within: dt.timedelta = dt.timedelta(days=7),
    topic: str = ALERT_TOPIC,
) -> DataFrame:
    """Add a reminder to the outbox at ``outbox_path`` for each abandoned application; return these.

    The messages are what keeps a second run from reminding anyone again.
    """
    outbox = spark.read.schema(OUTBOX).parquet(outbox_path)
    holders = read_raw(spark, root, "account_holders")
    due = abandoned_applications(hits(spark, root), holders, outbox, as_of, within, topic=topic)
    due = cut_lineage(due, "reminders")
    last = outbox.agg(F.max("msg_id")).first()[0] or 0
    messages = due.select(
        (F.monotonically_increasing_id() + F.lit(last + 1)).alias("msg_id"),
        F.lit(topic).alias("topic"),
        "customer_id",
        F.lit(REMINDER).alias("message"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )
    write_parquet(messages, outbox_path, ())
    return due


ABANDONED_APPLICATIONS_SQL = """
WITH known AS (
  SELECT customer_id, hit_ts, lower(trim(screen_name, ' ')) AS screen FROM nav_hits
  WHERE hit_ts < TIMESTAMP '2026-11-15' AND loaded_at < TIMESTAMP '2026-11-15'
), begun AS (
  SELECT customer_id, max(hit_ts) AS started_at FROM known
  WHERE screen = 'apply for credit 1' GROUP BY customer_id
)
SELECT DISTINCT customer_id, started_at, preferred_channel
FROM begun b JOIN account_holders ON holder_id = customer_id AND marketing_opt_in
WHERE started_at >= TIMESTAMP '2026-11-08'
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.customer_id = b.customer_id
                  AND screen = 'apply for credit 3' AND hit_ts >= started_at)
  AND NOT EXISTS (SELECT 1 FROM outbox o WHERE o.customer_id = b.customer_id
                  AND topic = 'credit-offer-events' AND message <> ''
                  AND created_at BETWEEN started_at AND TIMESTAMP '2026-11-15')
"""

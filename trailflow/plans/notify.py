"""Notification jobs: publish outbox messages to topics or a queue, and send conversion alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.operators import navigation as nav
from trailflow.plans.navigation import CREDIT_TARGET, session_paths_sql
from trailflow.runtime import fresh_path
from trailflow.sources.messaging import Client, folder_clients, publish
from trailflow.sources.tables import month_value, read_raw

ALERT_TOPIC = "credit-offer-events"


def outbox_decisions(outbox: DataFrame) -> DataFrame:
    """One row per message id with ``status`` sent, or rejected for a NULL or empty message."""
    unique = outbox.dropDuplicates(["msg_id"])
    usable = F.col("message").isNotNull() & (F.col("message") != "")
    return unique.withColumn("status", F.when(usable, "sent").otherwise("rejected"))


def publish_outbox(
    spark: SparkSession, root: str, client_factory: Callable[[], Client]
) -> DataFrame:
    """Publish accepted outbox messages to their topics; report ``msg_id, topic, status``."""
    decided = outbox_decisions(read_raw(spark, root, "outbox"))
    publish(decided.where(F.col("status") == "sent"), client_factory)
    return decided.select("msg_id", "topic", "status")


def send_outbox_to_queue(
    spark: SparkSession, root: str, queue: str, client_factory: Callable[[], Client]
) -> DataFrame:
    """Send each accepted outbox message once to ``queue``; report ``msg_id, status``."""
    decided = outbox_decisions(read_raw(spark, root, "outbox"))
    publish(
        decided.where(F.col("status") == "sent"),
        client_factory,
        destination=None,
        fixed_destination=queue,
    )
    return decided.select("msg_id", "status")


def conversion_alerts(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], Client],
    month: str = "202610",
    topic: str = ALERT_TOPIC,
) -> DataFrame:
    """One alert per session that reached the credit application within five hops in ``month``."""
    ym = month_value(month)
    hits = read_raw(spark, root, "nav_hits").where(F.col("ym") == ym)
    alerts = (
        nav.session_paths(hits, CREDIT_TARGET, 5)
        .groupBy("customer_id", "session")
        .agg(F.min("path_length").alias("path_length"))
        .withColumn(
            "message",
            F.format_string(
                "Customer %d reached the credit application in session %s after %d steps",
                F.col("customer_id"),
                F.col("session"),
                F.col("path_length"),
            ),
        )
        .withColumn("alert_id", F.concat_ws(":", F.col("customer_id").cast("string"), "session"))
    )
    publish(alerts, client_factory, message_id="alert_id", destination=None, fixed_destination=topic)
    return alerts.select("customer_id", "session", "path_length", F.lit("sent").alias("status"))


def publish_outbox_to_new_folder(spark: SparkSession, root: str) -> DataFrame:
    """``publish_outbox`` delivering into a fresh folder under the work folder."""
    return publish_outbox(spark, root, folder_clients(fresh_path(spark, "topics")))


def send_outbox_to_new_queue(spark: SparkSession, root: str) -> DataFrame:
    """``send_outbox_to_queue`` delivering exactly once into a fresh queue folder."""
    target = fresh_path(spark, "queues")
    return send_outbox_to_queue(spark, root, "outbox", folder_clients(target, replace_on_retry=True))


def conversion_alerts_to_new_folder(spark: SparkSession, root: str) -> DataFrame:
    """``conversion_alerts`` delivering into a fresh folder under the work folder."""
    return conversion_alerts(spark, root, folder_clients(fresh_path(spark, "alerts")))


# The same results stated in portable SQL over the raw tables (checked by the tests).

OUTBOX_TOPIC_PUBLISH_SQL = """
SELECT msg_id, topic,
       CASE WHEN message IS NULL OR message = '' THEN 'rejected' ELSE 'sent' END AS status
FROM (SELECT DISTINCT * FROM outbox)
"""

OUTBOX_QUEUE_SEND_SQL = """
SELECT msg_id, CASE WHEN message IS NULL OR message = '' THEN 'rejected' ELSE 'sent' END AS status
FROM (SELECT DISTINCT * FROM outbox)
"""

CONVERSION_ALERTS_PUBLISH_SQL = f"""
SELECT customer_id, session, min(path_length) AS path_length, 'sent' AS status
FROM ({session_paths_sql(month="202610")}) GROUP BY customer_id, session
"""

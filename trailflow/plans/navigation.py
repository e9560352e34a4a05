"""Navigation jobs over the raw ``nav_hits`` table: cleaning, graph edges and session paths.

Each job takes the Spark session and the folder holding the raw tables, and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in portable SQL over the raw tables
(registered as views under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailflow.operators import navigation as nav
from trailflow.runtime import cut_lineage
from trailflow.sources.tables import read_raw

#: Target screens used by the navigation jobs.
CREDIT_TARGET = "Apply for Credit 3"
PURCHASE_TARGET = "PurchaseConfirmationPage"
INVESTMENTS_TARGET = "InvestmentsPage"


def hits(spark: SparkSession, root: str) -> DataFrame:
    """The raw screen hits."""
    return read_raw(spark, root, "nav_hits")


def deduplicated_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every hit id once."""
    return nav.dedupe_hits(hits(spark, root))


def quarantined_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits the session jobs cannot use, with the first failing check as ``reason``."""
    return nav.split_quarantine(hits(spark, root))[1]


def late_hit_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per (load partition, event month): hits and hits loaded more than a day after the event."""
    h = nav.dedupe_hits(hits(spark, root).select("hit_id", "ym", "hit_ts", "loaded_at"))
    late = F.col("loaded_at") > F.col("hit_ts") + F.expr("INTERVAL 24 HOURS")
    return (
        h.withColumn("event_month", F.date_format("hit_ts", "yyyyMM"))
        .groupBy("ym", "event_month")
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
        )
    )


def late_hit_recompute_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per load month: hits loaded more than a day late, the sessions they touch (which the
    incremental session jobs must recompute) and the event months they reach."""
    h = nav.dedupe_hits(
        hits(spark, root).select("hit_id", "customer_id", "session", "ym", "hit_ts", "loaded_at")
    )
    late = h.where(F.col("loaded_at") > F.col("hit_ts") + F.expr("INTERVAL 24 HOURS"))
    return late.groupBy("ym").agg(
        F.count(F.lit(1)).alias("n_late_hits"),
        F.count_distinct("customer_id", "session").alias("n_sessions"),
        F.count_distinct(F.date_format("hit_ts", "yyyyMM")).alias("n_event_months"),
    )


def screen_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct screens as graph vertices."""
    return nav.screen_vertices(hits(spark, root))


def journey_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (screen, journey) vertices; a screen in two journeys gives two."""
    return nav.journey_vertices(hits(spark, root))


def customer_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Customer-graph edges: each hit to the customer's next hit, across sessions."""
    return nav.customer_transitions(hits(spark, root))


def session_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Session-graph edges: each hit to the next hit of its session, with its step."""
    return nav.session_transitions(hits(spark, root))


def screen_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Within-session transition counts and probabilities per screen pair."""
    return nav.transition_matrix(nav.session_transitions(hits(spark, root)))


def credit_session_paths(spark: SparkSession, root: str, max_hops: int = 5) -> DataFrame:
    """Session paths of up to five hops from a session's first hit to the credit application."""
    return nav.session_paths(hits(spark, root), CREDIT_TARGET, max_hops)


def credit_path_entry_edges(
    spark: SparkSession, root: str, hops: int = 2, position: int | None = 0
) -> DataFrame:
    """Edges at ``position`` of the credit session paths with exactly ``hops`` hops."""
    return nav.path_edges(credit_session_paths(spark, root), hops, position)


def credit_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each session path to the credit application occurs.

    Counted in two aggregations (per path and customer, then per path) rather than with
    distinct aggregates, so every step combines map-side.
    """
    per_customer = (
        credit_session_paths(spark, root)
        .groupBy("path", "customer_id")
        .agg(
            F.first("path_length").alias("path_length"),
            F.count(F.lit(1)).alias("n_paths"),
            F.count_distinct("session").alias("n_sessions"),
        )
    )
    return per_customer.groupBy("path").agg(
        F.first("path_length").alias("path_length"),
        F.sum("n_paths").alias("n_paths"),
        F.sum("n_sessions").alias("n_sessions"),
        F.count(F.lit(1)).alias("n_customers"),
    )


def credit_path_length_distribution(
    spark: SparkSession, root: str, max_hops: int = 5
) -> DataFrame:
    """Credit session paths and sessions per hop count, zero rows included."""
    lengths = spark.range(1, max_hops + 1).select(F.col("id").cast("int").alias("path_length"))
    counts = (
        credit_session_paths(spark, root, max_hops)
        .groupBy("path_length", "customer_id", "session")
        .agg(F.count(F.lit(1)).alias("n_paths"))
        .groupBy("path_length")
        .agg(F.sum("n_paths").alias("n_paths"), F.count(F.lit(1)).alias("n_sessions"))
    )
    return lengths.join(F.broadcast(counts), "path_length", "left").select(
        "path_length",
        F.coalesce("n_paths", F.lit(0)).cast("bigint").alias("n_paths"),
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
    )


def conversion_rate_by_entry_screen(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions, by the screen they start on, that reach the credit application."""
    h = hits(spark, root).where(F.col("session").isNotNull() & (F.col("hitnumber") == 1))
    entries = (
        h.groupBy("customer_id", "session")
        .agg(F.min(F.struct("hit_id", "screen_name")).alias("_entry"))
        .where(F.col("_entry.screen_name").isNotNull())
        .select("customer_id", "session", F.col("_entry.screen_name").alias("entry_screen"))
    )
    converted = (
        credit_session_paths(spark, root)
        .select("customer_id", "session")
        .distinct()
        .withColumn("_converted", F.lit(1))
    )
    return (
        entries.join(converted, ["customer_id", "session"], "left")
        .groupBy("entry_screen")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.count("_converted").alias("n_converted"),
        )
        .withColumn("rate", (F.col("n_converted") / F.col("n_sessions")).cast("double"))
    )


def credit_paths_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Credit session paths counted per customer segment; unknown customers get segment NULL."""
    holders = read_raw(spark, root, "account_holders").select(
        F.col("holder_id").alias("customer_id"), "segment"
    )
    per_customer = (
        credit_session_paths(spark, root)
        .groupBy("path", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_paths"))
    )
    return (
        per_customer.join(holders, "customer_id", "left")
        .groupBy("segment", "path")
        .agg(F.sum("n_paths").alias("n_paths"), F.count(F.lit(1)).alias("n_customers"))
    )


def credit_session_funnel(spark: SparkSession, root: str, max_hops: int = 5) -> DataFrame:
    """Per hop: sessions still on a clean path from their first hit, and first arrivals at the
    credit application at that hop."""
    return nav.session_funnel(hits(spark, root), CREDIT_TARGET, max_hops)


def hot_customer_share(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with most hits, with their sessions and share of all hits.

    Shared logins (a kiosk) and bots show up here before they distort journey reports. Counts
    are partial aggregates per customer; only the total and the top ``k`` rows leave Spark.
    """
    unique = nav.dedupe_hits(hits(spark, root).select("hit_id", "customer_id", "session"))
    per_customer = unique.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_hits"), F.count_distinct("session").alias("n_sessions")
    )
    per_customer = cut_lineage(per_customer, "customer-hits")
    total = per_customer.agg(F.sum("n_hits")).first()[0] or 0
    ordered = [F.col("n_hits").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*ordered).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"),
        "customer_id",
        "n_hits",
        "n_sessions",
        (F.col("n_hits") / F.lit(max(total, 1))).cast("double").alias("hit_share"),
    )


# The same results stated in portable SQL over the raw tables (checked by the tests).

_DEDUP_HITS = "(SELECT DISTINCT * FROM nav_hits)"

def session_paths_sql(
    target: str = CREDIT_TARGET,
    max_hops: int = 5,
    month: str | None = None,
    by_month: bool = False,
) -> str:
    """Session paths in portable SQL, for one ``ym`` month or separately per month."""
    in_month = f" AND ym = '{month}'" if month else ""
    part = "ym, customer_id, session" if by_month else "customer_id, session"
    ym = ", ym" if by_month else ""
    return f"""
WITH h AS (
  SELECT DISTINCT hit_id, customer_id, session, hitnumber, screen_name{ym} FROM nav_hits
  WHERE session IS NOT NULL AND hitnumber IS NOT NULL AND hitnumber >= 1{in_month}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY hitnumber, hit_id) AS pos
  FROM h
), w AS (
  SELECT *,
    sum(CASE WHEN hitnumber <> pos THEN 1 ELSE 0 END) OVER (PARTITION BY {part}
        ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS misnumbered,
    sum(CASE WHEN screen_name IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY {part}
        ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nulls,
    list(screen_name) OVER (PARTITION BY {part}
        ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS path
  FROM r
)
SELECT customer_id, session, path, CAST(pos - 1 AS INTEGER) AS path_length{ym}
FROM w
WHERE screen_name = '{target}' AND pos BETWEEN 2 AND {max_hops + 1}
  AND coalesce(misnumbered, 0) = 0 AND nulls = 0
"""


SESSION_PATHS_SQL = session_paths_sql()

SESSION_PATH_COUNTS_SQL = f"""
WITH p AS ({SESSION_PATHS_SQL})
SELECT path, min(path_length) AS path_length, count(*) AS n_paths,
       count(DISTINCT (customer_id, session)) AS n_sessions,
       count(DISTINCT customer_id) AS n_customers
FROM p GROUP BY path
"""

SESSION_PATH_LENGTH_DISTRIBUTION_SQL = f"""
WITH p AS ({SESSION_PATHS_SQL}),
l AS (SELECT CAST(range AS INTEGER) AS path_length FROM range(1, 6))
SELECT l.path_length, count(p.path_length) AS n_paths,
       count(DISTINCT CASE WHEN p.path_length IS NOT NULL THEN (p.customer_id, p.session) END)
         AS n_sessions
FROM l LEFT JOIN p ON p.path_length = l.path_length
GROUP BY l.path_length
"""

SESSION_PATH_ENTRY_EDGES_SQL = f"""
WITH p AS ({SESSION_PATHS_SQL})
SELECT customer_id, session, CAST(0 AS INTEGER) AS position, path[1] AS src, path[2] AS dst,
       CAST(1 AS BIGINT) AS step
FROM p WHERE path_length = 2
"""

CONVERSION_RATE_BY_ENTRY_SCREEN_SQL = f"""
WITH p AS ({SESSION_PATHS_SQL}),
e AS (
  SELECT customer_id, session, arg_min(screen_name, hit_id) AS entry_screen
  FROM {_DEDUP_HITS} WHERE session IS NOT NULL AND hitnumber = 1
  GROUP BY customer_id, session
),
c AS (SELECT DISTINCT customer_id, session FROM p)
SELECT e.entry_screen, count(*) AS n_sessions, count(c.session) AS n_converted,
       CAST(count(c.session) AS DOUBLE) / count(*) AS rate
FROM e LEFT JOIN c ON e.customer_id = c.customer_id AND e.session = c.session
WHERE e.entry_screen IS NOT NULL
GROUP BY e.entry_screen
"""

CONVERSION_PATHS_BY_SEGMENT_SQL = f"""
WITH p AS ({SESSION_PATHS_SQL})
SELECT a.segment, p.path, count(*) AS n_paths, count(DISTINCT p.customer_id) AS n_customers
FROM p LEFT JOIN account_holders a ON a.holder_id = p.customer_id
GROUP BY a.segment, p.path
"""

CUSTOMER_TRANSITIONS_SQL = f"""
SELECT user, src, dst FROM (
  SELECT customer_id AS user, screen_name AS src,
         lead(screen_name) OVER (PARTITION BY customer_id ORDER BY hitsnumber, hit_id) AS dst
  FROM {_DEDUP_HITS}
) WHERE dst IS NOT NULL
"""

SESSION_TRANSITIONS_SQL = f"""
SELECT customer_id, src, dst, session, step FROM (
  SELECT customer_id, screen_name AS src, session, hitnumber AS step,
         lead(screen_name) OVER (PARTITION BY customer_id, session
                                 ORDER BY hitnumber NULLS FIRST, hit_id) AS dst
  FROM {_DEDUP_HITS}
) WHERE dst IS NOT NULL
"""

SCREEN_TRANSITION_MATRIX_SQL = f"""
WITH e AS ({SESSION_TRANSITIONS_SQL}),
c AS (SELECT src, dst, count(*) AS n FROM e WHERE src IS NOT NULL AND session IS NOT NULL
      GROUP BY src, dst)
SELECT src, dst, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY src) AS p FROM c
"""

SCREEN_VERTICES_SQL = "SELECT DISTINCT screen_name AS id FROM nav_hits"

JOURNEY_VERTICES_SQL = """
SELECT DISTINCT screen_name AS id, screen_name, jornada FROM nav_hits
"""

HITS_DEDUPLICATE_SQL = f"SELECT * FROM {_DEDUP_HITS}"

HITS_QUARANTINE_SQL = """
SELECT *, CASE WHEN session IS NULL THEN 'null session'
               WHEN hitnumber IS NULL THEN 'null hitnumber'
               WHEN screen_name IS NULL THEN 'null screen'
               ELSE 'negative hitnumber' END AS reason
FROM nav_hits
WHERE session IS NULL OR hitnumber IS NULL OR screen_name IS NULL OR hitnumber < 0
"""

LATE_HIT_PARTITIONS_SQL = f"""
SELECT ym, strftime(hit_ts, '%Y%m') AS event_month, count(*) AS n_hits,
       CAST(sum(CASE WHEN loaded_at > hit_ts + INTERVAL 24 HOURS THEN 1 ELSE 0 END) AS BIGINT)
         AS n_late
FROM {_DEDUP_HITS} GROUP BY ym, event_month
"""

HOT_CUSTOMER_SHARE_SQL = f"""
WITH u AS {_DEDUP_HITS},
c AS (
  SELECT customer_id, count(*) AS n_hits, count(DISTINCT session) AS n_sessions FROM u
  GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY n_hits DESC, customer_id) AS INTEGER) AS rank,
       customer_id, n_hits, n_sessions,
       CAST(n_hits AS DOUBLE) / (SELECT count(*) FROM u) AS hit_share
FROM c ORDER BY n_hits DESC, customer_id LIMIT 20
"""

CREDIT_SESSION_FUNNEL_SQL = """
WITH h AS (
  SELECT DISTINCT hit_id, customer_id, session, hitnumber, screen_name FROM nav_hits
  WHERE session IS NOT NULL AND hitnumber IS NOT NULL AND hitnumber >= 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, session ORDER BY hitnumber, hit_id) AS pos
  FROM h
), w AS (
  SELECT *,
    sum(CASE WHEN hitnumber <> pos THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id, session
        ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS misnumbered,
    sum(CASE WHEN screen_name IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id, session
        ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nulls
  FROM r
), s AS (
  SELECT customer_id, session, max(pos) AS last_pos,
         min(CASE WHEN screen_name = 'Apply for Credit 3' THEN pos END) AS hit_pos
  FROM w WHERE pos BETWEEN 2 AND 6 AND coalesce(misnumbered, 0) = 0 AND nulls = 0
  GROUP BY customer_id, session
), k AS (SELECT CAST(range AS INTEGER) AS path_length FROM range(1, 6))
SELECT k.path_length,
       count(s.session) AS n_sessions,
       CAST(coalesce(sum(CASE WHEN s.hit_pos - 1 = k.path_length THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS n_converted
FROM k LEFT JOIN s ON k.path_length <= coalesce(s.hit_pos, s.last_pos) - 1
GROUP BY k.path_length
"""

LATE_HIT_RECOMPUTE_COST_SQL = f"""
WITH late AS (
  SELECT * FROM {_DEDUP_HITS} WHERE loaded_at > hit_ts + INTERVAL 24 HOURS
)
SELECT ym, CAST(count(*) AS BIGINT) AS n_late_hits,
       count(DISTINCT CASE WHEN session IS NOT NULL THEN (customer_id, session) END) AS n_sessions,
       CAST(count(DISTINCT strftime(hit_ts, '%Y%m')) AS BIGINT) AS n_event_months
FROM late GROUP BY ym
"""

"""How customers move through the app in time: dwell times, visits and answers to messages.

Each job takes the Spark session and the folder of the raw tables. The ``*_SQL`` constants state
the same results in SQL; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailflow.functions.times import micros_between, plausible_time, time_slot
from trailflow.operators import navigation as nav
from trailflow.operators import sequences
from trailflow.operators.ordering import next_in_sequence, numeric_block
from trailflow.operators.quantiles import exact_quantiles
from trailflow.plans.navigation import CREDIT_TARGET, hits
from trailflow.runtime import broadcast_if_small, cut_lineage, fresh_path
from trailflow.sources.tables import read_as_is, read_raw, write_parquet

#: Hits loaded later than this after their own time come from a device with a wrong clock.
MAX_DELAY = dt.timedelta(days=30)


def screen_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Per screen, the median and 90th percentile of the seconds until the session's next hit.

    Shows on which screens applicants stall. Hits with an implausible time keep their place in the
    session, but neither start nor end a dwell; dwells below zero don't count.
    """
    time = plausible_time(F.col("hit_ts"), F.col("loaded_at"), MAX_DELAY).alias("time")
    rows = hits(spark, root).where(F.col("session").isNotNull())
    linked = next_in_sequence(
        rows.select("customer_id", "session", "hitnumber", "hit_id", "screen_name", time),
        keys=["customer_id", "session"],
        order=["hitnumber", "hit_id"],
        block=numeric_block("hitnumber", nav.BLOCK_SIZE),
        carry=["time"],
        distinct_on="hit_id",
    )
    dwells = linked.select(
        "screen_name", micros_between(F.col("time"), F.col("next.time")).alias("dwell")
    ).where("screen_name is not null and dwell >= 0")
    shares = {"median": 0.5, "p90": 0.9}
    found = exact_quantiles(dwells, "screen_name", "dwell", shares, width=1_000_000)
    return found.select(
        "screen_name",
        F.col("n").alias("n_dwells"),
        (F.col("median") / 1e6).alias("median_seconds"),
        (F.col("p90") / 1e6).alias("p90_seconds"),
    )


def frequent_screen_sequences(spark: SparkSession, root: str, one_in: int = 20) -> DataFrame:
    """Screens that one in ``one_in`` sessions show in this order, others between them allowed.

    These are the ways through the app that people really take.
    """
    return sequences.frequent_sequences(sequences.session_sequences(hits(spark, root)), one_in)


def shared_session_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customers whose hits share session tokens, which were leaked or used again."""
    return sequences.shared_session_groups(hits(spark, root))


def customer_visits(
    spark: SparkSession,
    root: str,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    target: str = CREDIT_TARGET,
) -> DataFrame:
    """Each customer's hits as visits, which end when nothing happens for longer than ``gap``.

    New logins and lost session tokens don't split a visit. Hits within one slot as wide as the gap
    always belong together, so hits are first summed up by slot, and only slots are put in order:
    a customer has a bounded number of them, however many hits there are.
    """
    time = plausible_time(F.col("hit_ts"), F.col("loaded_at"), MAX_DELAY)
    rows = nav.dedupe_hits(
        hits(spark, root).select(
            "hit_id", "customer_id", "session", "screen_name", time.alias("time")
        )
    ).where("time is not null and customer_id is not null")
    rows = rows.withColumn("slot", time_slot(F.col("time"), gap))
    reached = F.coalesce(F.col("screen_name") == target, F.lit(False))
    slots = rows.groupBy("customer_id", "slot").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max(reached).alias("reached"),
    )
    order = Window.partitionBy("customer_id").orderBy("slot")
    continued = F.col("first") - F.lag("last").over(order) <= F.lit(gap)
    slots = slots.withColumn(
        "start", F.when(~F.coalesce(continued, F.lit(False)), F.col("first"))
    ).withColumn("started_at", F.max("start").over(order))
    slots = cut_lineage(slots.drop("start"), "visit-slots")
    visits = slots.groupBy("customer_id", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("n").alias("n_hits"),
        F.max("reached").alias("converted"),
    )
    sessions = (
        rows.where(F.col("session").isNotNull())
        .select("customer_id", "slot", "session")
        .distinct()
        .join(slots.select("customer_id", "slot", "started_at"), ["customer_id", "slot"])
        .groupBy("customer_id", "started_at")
        .agg(F.count_distinct("session").alias("n_sessions"))
    )
    return visits.join(sessions, ["customer_id", "started_at"], "left").select(
        "customer_id",
        "started_at",
        "ended_at",
        "n_hits",
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        "converted",
    )


def notification_response_rate(
    spark: SparkSession,
    root: str,
    target: str = CREDIT_TARGET,
    within: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Per topic, the share of messages whose recipient then reached ``target`` in time.

    A message's time limit covers the rest of its own slot, if slots are as wide as the limit, and
    the start of the next one. So the first and last arrival of each slot decide, and messages never
    meet a customer's single hits.
    """
    messages = (
        read_raw(spark, root, "outbox")
        .where("customer_id is not null and message != ''")
        .dropDuplicates(["msg_id"])
        .select("customer_id", "topic", F.col("created_at").alias("sent"))
        .withColumn("slot", time_slot(F.col("sent"), within))
    )
    arrivals = (
        hits(spark, root)
        .where((F.col("screen_name") == target) & F.col("hit_ts").isNotNull())
        .groupBy("customer_id", time_slot(F.col("hit_ts"), within).alias("slot"))
        .agg(F.min("hit_ts").alias("first"), F.max("hit_ts").alias("last"))
    )
    same = arrivals.select("customer_id", "slot", "last")
    following = arrivals.select("customer_id", (F.col("slot") - 1).alias("slot"), "first")
    answered = (F.col("last") > F.col("sent")) | (F.col("first") <= F.col("sent") + F.lit(within))
    return (
        messages.join(same, ["customer_id", "slot"], "left")
        .join(following, ["customer_id", "slot"], "left")
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.coalesce(answered, F.lit(False))).alias("n_answered"),
        )
        .withColumn("answer_rate", F.col("n_answered") / F.col("n_messages"))
    )


def screen_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a screen's name with its hits and the usual spelling of that screen.

    Names that differ only in case or outer spaces are one screen. Its most frequent spelling is
    the usual one, the first in binary order if equally frequent.
    """
    named = hits(spark, root).where(F.col("screen_name").isNotNull())
    counts = (
        nav.dedupe_hits(named.select("hit_id", "screen_name"))
        .groupBy("screen_name")
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )
    same = Window.partitionBy(F.lower(F.trim("screen_name")))
    usual = F.first("screen_name").over(same.orderBy(F.desc("n_hits"), "screen_name"))
    return counts.select("screen_name", usual.alias("usual_name"), "n_hits")


def unusual_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How rare each session's moves between screens are, to find bots and taken-over accounts.

    Odd spellings of a screen's name don't make a move rare.
    """
    spellings = cut_lineage(screen_spellings(spark, root), "screen-spellings")
    names = broadcast_if_small(spellings.select("screen_name", "usual_name"))
    named = hits(spark, root).select("hit_id", "customer_id", "session", "hitnumber", "screen_name")
    named = named.join(names, "screen_name", "left").withColumn("screen_name", F.col("usual_name"))
    return sequences.session_surprise(nav.session_transitions(named))


def conform_screen_names(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write all hits with the usual spelling of their screen to ``output``.

    Path jobs that read them miss no screen for its spelling. Returns ``screen_spellings``.
    """
    spellings = cut_lineage(screen_spellings(spark, root), "screen-spellings")
    raw = read_as_is(spark, root, "nav_hits")
    names = broadcast_if_small(spellings.select("screen_name", "usual_name"))
    conformed = raw.join(names, "screen_name", "left").withColumn("screen_name", F.col("usual_name"))
    write_parquet(conformed.select(*raw.columns), output, (), "error")
    return spellings


def conform_screen_names_in_new_folder(spark: SparkSession, root: str) -> DataFrame:
    """``conform_screen_names`` writing to a fresh folder under the work folder."""
    return conform_screen_names(spark, root, fresh_path(spark, "hits-conformed"))


SCREEN_DWELL_TIMES_SQL = """
WITH h AS (
  SELECT DISTINCT hit_id, customer_id, session, hitnumber, screen_name,
         CASE WHEN hit_ts BETWEEN loaded_at - INTERVAL 30 DAY AND loaded_at THEN hit_ts END AS ts
  FROM nav_hits WHERE session IS NOT NULL
), n AS (
  SELECT screen_name, ts, lead(ts) OVER (
    PARTITION BY customer_id, session ORDER BY hitnumber NULLS FIRST, hit_id) AS next_ts
  FROM h
), d AS (
  SELECT screen_name, epoch_us(next_ts) - epoch_us(ts) AS dwell
  FROM n WHERE next_ts >= ts AND screen_name IS NOT NULL
)
SELECT screen_name, count(*) AS n_dwells, quantile_cont(dwell, 0.5) / 1e6 AS median_seconds,
       quantile_cont(dwell, 0.9) / 1e6 AS p90_seconds
FROM d GROUP BY screen_name
"""

CUSTOMER_VISITS_SQL = """
WITH h AS (
  SELECT DISTINCT hit_id, customer_id, session, screen_name, hit_ts FROM nav_hits
  WHERE hit_ts BETWEEN loaded_at - INTERVAL 30 DAY AND loaded_at
), g AS (
  SELECT *, CASE WHEN epoch_us(hit_ts) - lag(epoch_us(hit_ts)) OVER (
    PARTITION BY customer_id ORDER BY hit_ts, hit_id) <= 1800000000 THEN 0 ELSE 1 END AS starts
  FROM h
), v AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY hit_ts, hit_id) AS visit FROM g
)
SELECT customer_id, min(hit_ts) AS started_at, max(hit_ts) AS ended_at, count(*) AS n_hits,
       count(DISTINCT session) AS n_sessions,
       bool_or(coalesce(screen_name = 'Apply for Credit 3', false)) AS converted
FROM v GROUP BY customer_id, visit
"""

NOTIFICATION_RESPONSE_RATE_SQL = """
WITH m AS (
  SELECT DISTINCT msg_id, topic, customer_id, created_at FROM outbox
  WHERE customer_id IS NOT NULL AND message <> ''
), a AS (
  SELECT topic, EXISTS (
    SELECT 1 FROM nav_hits h
    WHERE h.customer_id = m.customer_id AND h.screen_name = 'Apply for Credit 3'
      AND h.hit_ts > m.created_at AND h.hit_ts <= m.created_at + INTERVAL 168 HOUR) AS answered
  FROM m
)
SELECT topic, count(*) AS n_messages, count(*) FILTER (answered) AS n_answered,
       count(*) FILTER (answered) / count(*) AS answer_rate
FROM a GROUP BY topic
"""

SCREEN_SPELLINGS_SQL = """
WITH c AS (
  SELECT screen_name, count(DISTINCT hit_id) AS n_hits FROM nav_hits
  WHERE screen_name IS NOT NULL GROUP BY screen_name
)
SELECT screen_name, first_value(screen_name) OVER (
         PARTITION BY lower(trim(screen_name, ' ')) ORDER BY n_hits DESC, screen_name) AS usual_name,
       n_hits
FROM c
"""

#: Groups by repeated joins from each customer to the smallest one reachable.
SHARED_SESSION_GROUPS_SQL = """
WITH RECURSIVE owners AS (SELECT DISTINCT customer_id, session FROM nav_hits WHERE session IS NOT NULL),
shared AS (SELECT * FROM owners WHERE session IN
             (SELECT session FROM owners GROUP BY session HAVING count(*) > 1)),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM shared a JOIN shared b USING (session)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
grouped AS (SELECT a, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a)
SELECT customer_id, group_id, group_size, count(*) AS n_shared_sessions
FROM shared JOIN grouped ON customer_id = a GROUP BY ALL
"""

UNUSUAL_SESSIONS_SQL = f"""
WITH names AS ({SCREEN_SPELLINGS_SQL}), h AS (
  SELECT DISTINCT hit_id, customer_id, session, hitnumber, usual_name AS screen
  FROM nav_hits LEFT JOIN names USING (screen_name) WHERE session IS NOT NULL
), m AS (
  SELECT customer_id, session, screen AS src, lead(screen) OVER (
    PARTITION BY customer_id, session ORDER BY hitnumber NULLS FIRST, hit_id) AS dst
  FROM h
), p AS (
  SELECT customer_id, session,
         count(*) OVER (PARTITION BY src, dst) / count(*) OVER (PARTITION BY src) AS p
  FROM m WHERE src IS NOT NULL AND dst IS NOT NULL
)
SELECT customer_id, session, count(*) AS n_moves, avg(abs(ln(p))) AS surprise, min(p) AS rarest_p
FROM p GROUP BY customer_id, session
"""

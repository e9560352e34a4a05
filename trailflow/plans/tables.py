"""Shaping and checking jobs over the raw customer master and screen-hit tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.operators import checks, shaping
from trailflow.operators import navigation as nav
from trailflow.runtime import fresh_path
from trailflow.sources.tables import read_as_is, read_raw, write_parquet

HIT_COLUMNS_EXPECTED = ("hit_id", "customer_id", "session", "hitnumber", "screen_name", "jornada")
USER_COLUMNS = ("user_id", "user_name", "age", "gender")


def holders(spark: SparkSession, root: str) -> DataFrame:
    """The raw customer master."""
    return read_raw(spark, root, "account_holders")


def select_holder_columns(
    spark: SparkSession, root: str, columns: Sequence[str] = ("holder_id", "full_name")
) -> DataFrame:
    """The customer master with only the listed columns, in list order."""
    return shaping.project(holders(spark, root), columns)


def rename_holder_columns(
    spark: SparkSession,
    root: str,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """The customer master renamed entry by entry from an ordered mapping."""
    mapping = mapping or {
        "holder_id": "uid",
        "uid": "user_id",
        "full_name": "user_name",
        "nickname": "alias",
    }
    return shaping.rename(holders(spark, root), mapping)


def copy_holder_columns(
    spark: SparkSession, root: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """The customer master with columns added or replaced as copies of others."""
    mapping = mapping or {"contact": "email", "email": "phone", "backup": "contact"}
    return shaping.copy_columns(holders(spark, root), mapping)


def default_holder_columns(
    spark: SparkSession, root: str, mapping: Mapping[str, object] | None = None
) -> DataFrame:
    """The customer master with constant-valued columns set or added."""
    mapping = mapping or {"id": 0, "gender": "unknown"}
    return shaping.with_constants(holders(spark, root), mapping)


def null_out_unreachable_preferences(
    spark: SparkSession,
    root: str,
    check: Sequence[str] = ("email", "phone"),
    targets: Sequence[str] = ("marketing_opt_in", "preferred_channel"),
) -> DataFrame:
    """Clear contact preferences of holders with neither email nor phone."""
    return shaping.null_out(holders(spark, root), check, targets)


def stack_holder_contacts(
    spark: SparkSession, root: str, columns: Sequence[str] = ("email", "phone")
) -> DataFrame:
    """Email and phone stacked into one column, NULLs and duplicates kept."""
    return shaping.stack(holders(spark, root), columns, "StackedColumn")


def conform_holders(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The customer master as ``user_id, user_name, age, gender`` with unknown genders filled.

    The column set is validated before anything is written; a mismatch raises and writes
    nothing. With ``output`` the result is written there as Parquet and read back.
    """
    df = shaping.rename(holders(spark, root), {"holder_id": "user_id", "full_name": "user_name"})
    df = df.withColumn("gender", F.coalesce(F.col("gender"), F.lit("unknown")))
    if not checks.columns_match(df, USER_COLUMNS, exact=False):
        raise ValueError(f"conformed columns {df.columns} lack some of {list(USER_COLUMNS)}")
    df = shaping.project(df, USER_COLUMNS)
    if output is None:
        return df
    write_parquet(df, output, partition_by=(), mode="error")
    return spark.read.parquet(output)


def validate_hit_columns(
    spark: SparkSession,
    root: str,
    expected: Sequence[str] = HIT_COLUMNS_EXPECTED,
    exact: bool = True,
) -> DataFrame:
    """Status of each expected and actual column name of the hit table."""
    return checks.check_columns(read_as_is(spark, root, "nav_hits"), expected, exact)


def project_graph_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Hits shaped as the graph jobs shape them: aliases, vertex and edge structs, a struct field."""
    h = read_raw(spark, root, "nav_hits")
    v = F.struct(F.col("screen_name").alias("id"), F.col("jornada").alias("jornada"))
    e = F.struct(
        F.col("screen_name").alias("src"),
        F.col("hitnumber").alias("step"),
        F.col("session").alias("session"),
    )
    return shaping.project_exprs(
        h,
        {"hit_id": "hit_id", "id": "screen_name", "v": v, "v_id": v.getField("id"), "e": e},
    )


def credit_journey_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits with a session, in the credit journey, whose session and customer counters agree."""
    return shaping.where_all(
        read_raw(spark, root, "nav_hits"),
        [
            shaping.predicate("not_null", "session"),
            shaping.predicate("equals", "jornada", "credit"),
            shaping.predicate("same_as", "hitnumber", "hitsnumber"),
        ],
    )


def customer_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Screen hits and outbox messages appended into one timeline by column name."""
    hits = read_raw(spark, root, "nav_hits").select(
        "customer_id", F.col("hit_ts").alias("ts"), "screen_name"
    )
    outbox = read_raw(spark, root, "outbox").select(
        "customer_id", F.col("created_at").alias("ts"), "topic"
    )
    return shaping.union_all([hits, outbox])


def split_hits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Route every raw hit to the clean or the quarantine table.

    With ``output``, clean rows are written unchanged to its folder ``clean`` and the others,
    with their reason, to ``quarantine``. Returns the quarantined rows with their reason.
    """
    tagged = read_as_is(spark, root, "nav_hits").withColumn("reason", nav.quarantine_reason())
    rejected = tagged.where(F.col("reason").isNotNull())
    if output is None:
        return rejected
    write_parquet(rejected, f"{output}/quarantine", (), "error")
    write_parquet(
        tagged.where(F.col("reason").isNull()).drop("reason"), f"{output}/clean", (), "error"
    )
    return spark.read.parquet(f"{output}/quarantine")


def split_hits_into_tables(spark: SparkSession, root: str) -> DataFrame:
    """``split_hits`` writing both tables to a fresh folder under the work folder."""
    return split_hits(spark, root, fresh_path(spark, "hits-split"))


def write_conformed_holders(spark: SparkSession, root: str) -> DataFrame:
    """``conform_holders`` writing the result to a fresh folder under the work folder."""
    return conform_holders(spark, root, fresh_path(spark, "users"))


def clean_hits(spark: SparkSession, output: str) -> DataFrame:
    """The clean table written by ``split_hits``."""
    return spark.read.parquet(f"{output}/clean")


# The same results stated in portable SQL over the raw tables (checked by the tests).

SELECT_COLUMNS_SQL = "SELECT holder_id, full_name FROM account_holders"

RENAME_COLUMNS_SQL = """
SELECT holder_id AS user_id, full_name AS user_name, age, gender, email, phone, marketing_opt_in,
       preferred_channel, segment, signup_date, updated_at FROM account_holders
"""

COPY_COLUMNS_SQL = """
SELECT holder_id, full_name, age, gender, phone AS email, phone, marketing_opt_in,
       preferred_channel, segment, signup_date, updated_at, email AS contact, email AS backup
FROM account_holders
"""

DEFAULT_COLUMNS_SQL = """
SELECT holder_id, full_name, age, 'unknown' AS gender, email, phone, marketing_opt_in,
       preferred_channel, segment, signup_date, updated_at, CAST(0 AS BIGINT) AS id
FROM account_holders
"""

NULL_OUT_COLUMNS_SQL = """
SELECT holder_id, full_name, age, gender, email, phone,
       CASE WHEN email IS NULL AND phone IS NULL THEN NULL ELSE marketing_opt_in END
         AS marketing_opt_in,
       CASE WHEN email IS NULL AND phone IS NULL THEN NULL ELSE preferred_channel END
         AS preferred_channel,
       segment, signup_date, updated_at
FROM account_holders
"""

STACK_COLUMNS_SQL = """
SELECT email AS StackedColumn FROM account_holders
UNION ALL SELECT phone FROM account_holders
"""

HOLDERS_CONFORM_SQL = """
SELECT holder_id AS user_id, full_name AS user_name, age, coalesce(gender, 'unknown') AS gender
FROM account_holders
"""

EXPRESSION_PROJECTION_SQL = """
SELECT hit_id, screen_name AS id, {'id': screen_name, 'jornada': jornada} AS v,
       screen_name AS v_id, {'src': screen_name, 'step': hitnumber, 'session': session} AS e
FROM nav_hits
"""

FILTER_ROWS_SQL = """
SELECT * FROM nav_hits
WHERE session IS NOT NULL AND jornada = 'credit' AND hitnumber = hitsnumber
"""

CUSTOMER_TOUCHPOINTS_SQL = """
SELECT customer_id, hit_ts AS ts, screen_name, CAST(NULL AS VARCHAR) AS topic FROM nav_hits
UNION ALL
SELECT customer_id, created_at AS ts, CAST(NULL AS VARCHAR) AS screen_name, topic FROM outbox
"""

VALIDATE_COLUMNS_SQL = """
WITH e AS (SELECT unnest(['hit_id', 'customer_id', 'session', 'hitnumber', 'screen_name',
                          'jornada']) AS name),
a AS (SELECT column_name AS name FROM (DESCRIBE SELECT * FROM nav_hits)),
r AS (
  SELECT coalesce(e.name, a.name) AS name,
         CASE WHEN e.name IS NOT NULL AND a.name IS NOT NULL THEN 'ok'
              WHEN e.name IS NOT NULL THEN 'missing' ELSE 'extra' END AS status
  FROM e FULL JOIN a ON e.name = a.name
)
SELECT name AS "column", status, bool_and(status = 'ok') OVER () AS passed FROM r
"""

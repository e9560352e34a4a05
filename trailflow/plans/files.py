"""File landing jobs: download requested URLs into buckets, expand zip uploads, load CSV hits.

Stored objects live under a store root as ``<bucket>/<key>`` (downloads) or ``<target_key>``
(expanded archives). Reports of what happened to every request, member and line are returned as
DataFrames; unreadable inputs go to quarantine folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.functions.paths import escapes_root, is_web_url, last_path_segment
from trailflow.operators import archives
from trailflow.runtime import fresh_path
from trailflow.sources.objects import fetch_from_table, fetched_responses, write_objects
from trailflow.sources.tables import read_raw, write_parquet

UNZIP_PREFIX = "unzipped/"
#: Tasks that fetch URLs or read archive directories side by side.
FETCH_TASKS = 64
HIT_EXPORT_FIELDS = ("customer_id", "session", "hitnumber", "screen_name")


def remote_responses(
    spark: SparkSession, root: str, fetch: Callable[[str], tuple] | None = None
) -> DataFrame:
    """``url, status, body`` for the download requests, from ``fetch`` or the table ``remote_files``.

    ``fetch(url) -> (status, body, error)`` is called once for every different URL, on the executors;
    ``sources.objects.http_fetch`` asks the live hosts.
    """
    if fetch is None:
        return read_raw(spark, root, "remote_files").select("url", "status", "body")
    requests = read_raw(spark, root, "fetch_requests")
    return fetched_responses(requests, fetch, FETCH_TASKS)


def fetched_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every download request with the response its URL gets (remote_files stands in for the web)."""
    return fetch_from_table(read_raw(spark, root, "fetch_requests"), remote_responses(spark, root))


def download_report(fetched: DataFrame) -> DataFrame:
    """Decide which responses are stored and why the others are not.

    ``fetched`` has ``status`` and the length of the ``body``, not its bytes. ``key`` is the object
    key, or the URL's last path segment. A response is stored when its status is 200, its key stays
    inside the bucket, and no request with a smaller id is stored under the same bucket and key; the
    first claimant per key is found with an aggregate.
    """
    keyed = fetched.withColumn(
        "key", F.coalesce(F.col("object_key"), last_path_segment(F.col("url")))
    )
    candidate = (F.col("status") == 200) & ~escapes_root(F.col("key"))
    keyed = keyed.withColumn("_candidate", F.coalesce(candidate, F.lit(False)))
    first = (
        keyed.where("_candidate")
        .groupBy("bucket", "key")
        .agg(F.min("request_id").alias("_first"))
    )
    out = keyed.join(first, ["bucket", "key"], "left")
    stored = F.col("_candidate") & (F.col("request_id") == F.col("_first"))
    error = (
        F.when(~is_web_url(F.col("url")), F.lit("not an http or https url"))
        .when(F.col("status").isNull(), F.lit("unreachable"))
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(escapes_root(F.col("key")), F.lit("key leaves the bucket"))
        .when(~stored, F.concat(F.lit("key already stored by request "), F.col("_first").cast("string")))
    )
    return out.select(
        "request_id",
        "bucket",
        "key",
        "status",
        F.coalesce(stored, F.lit(False)).alias("stored"),
        F.when(stored, F.col("body")).cast("bigint").alias("n_bytes"),
        error.alias("error"),
        "url",
    )


def download_to_buckets(
    spark: SparkSession,
    root: str,
    store_root: str,
    fetch: Callable[[str], tuple] | None = None,
) -> DataFrame:
    """Download every request, store successful bodies unchanged, report every request.

    What is stored is decided on status and length; the bodies then go through one join.
    """
    responses = remote_responses(spark, root, fetch)
    lengths = responses.withColumn("body", F.length("body"))
    fetched = fetch_from_table(read_raw(spark, root, "fetch_requests"), lengths)
    outcome = f"{store_root.rstrip('/')}_report"
    write_parquet(download_report(fetched), outcome, partition_by=(), mode="error")
    report = spark.read.parquet(outcome)
    stored = report.where("stored").select("url", F.concat_ws("/", "bucket", "key").alias("object"))
    bodies = stored.join(responses.select("url", "body"), "url").select("object", "body")
    # At most one stored request per bucket and key, by construction of the report.
    write_objects(bodies, store_root, key="object", content="body", check_unique=False)
    return report.drop("url")


def remote_exports(
    spark: SparkSession,
    root: str,
    store_root: str,
    quarantine: str,
    fetch: Callable[[str], tuple] | None = None,
) -> DataFrame:
    """Download all requests, store them, and load the hit exports in the zip archives among them.

    Returns a typed row for each line of their CSV members, with the object's ``bucket`` and ``key``,
    ``member_index`` and ``line_no``. Lines that don't parse go to ``quarantine`` with the same. What
    became of each request is in the folder named as the store with ``_report`` added.
    """
    report = download_to_buckets(spark, root, store_root, fetch)
    stored = report.where("stored").select(F.concat_ws("/", "bucket", "key").alias("object"), "bucket", "key")
    entries = archives.stored_entries(stored.repartition(FETCH_TASKS, "object"), store_root)
    lines = archives.stored_lines(entries, store_root, ".csv").join(stored, "object")
    keys = ["bucket", "key", "member_index"]
    return typed_hits(archives.parsed_lines(lines, keys, HIT_EXPORT_FIELDS), keys, quarantine)


def remote_exports_in_new_store(spark: SparkSession, root: str) -> DataFrame:
    """``remote_exports`` with its store and quarantine in a fresh folder under the work folder."""
    base = fresh_path(spark, "remote-exports")
    return remote_exports(spark, root, f"{base}/store", f"{base}/quarantine")


def download_to_new_store(spark: SparkSession, root: str) -> DataFrame:
    """``download_to_buckets`` into a fresh store under the work folder."""
    return download_to_buckets(spark, root, fresh_path(spark, "buckets"))


def unzip_archives(
    spark: SparkSession,
    root: str,
    store_root: str,
    quarantine: str,
    prefix: str = UNZIP_PREFIX,
) -> DataFrame:
    """Expand every readable archive under ``prefix``; quarantine unreadable ones.

    Returns one row per member: ``archive_id, member_index, member_name, target_key, n_bytes,
    sha256, written``; written members are stored byte for byte under their target key.
    """
    arch = read_raw(spark, root, "archives")
    # Archives are parsed once; the member report, the objects and the quarantine reuse it.
    entries = archives.zip_entries(arch, ["archive_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        expanded = archives.expand_to_prefix(entries, prefix, ["archive_id", "member_index"])
        # Only the last member per target key is written, so keys are unique.
        write_objects(
            expanded.where("written").select("target_key", "member"),
            store_root,
            "target_key",
            "member",
            check_unique=False,
        )
        bad = archives.unreadable(entries, ["archive_id"]).join(
            arch.select("archive_id", "path"), "archive_id"
        )
        write_parquet(bad, quarantine, partition_by=(), mode="error")
        report = f"{quarantine.rstrip('/')}_members"
        write_parquet(
            expanded.select(
                "archive_id", "member_index", "member_name", "target_key", "n_bytes", "sha256",
                "written",
            ),
            report,
            partition_by=(),
            mode="error",
        )
    finally:
        entries.unpersist()
    return spark.read.parquet(report)


def unzip_to_new_store(spark: SparkSession, root: str) -> DataFrame:
    """``unzip_archives`` into a fresh store and quarantine under the work folder."""
    base = fresh_path(spark, "unzip")
    return unzip_archives(spark, root, f"{base}/store", f"{base}/quarantine")


def archive_hit_rows(
    spark: SparkSession, root: str, quarantine: str | None = None
) -> DataFrame:
    """Typed hit rows from CSV members of readable archives; bad lines go to ``quarantine``."""
    entries = archives.zip_entries(read_raw(spark, root, "archives"), ["archive_id"])
    csv = archives.members(entries).where(F.col("member_name").endswith(".csv"))
    keys = ["archive_id", "member_index"]
    return typed_hits(archives.csv_lines(csv, keys, HIT_EXPORT_FIELDS), keys, quarantine)


def typed_hits(
    lines: tuple[DataFrame, DataFrame], keys: list[str], quarantine: str | None
) -> DataFrame:
    """Hit rows of parsed lines; other lines, and those whose numbers aren't, go to ``quarantine``."""
    good, short = lines
    typed = good.withColumn("_customer", archives.integer_text("customer_id")).withColumn(
        "_number", archives.integer_text("hitnumber")
    )
    ok = F.col("_customer").isNotNull() & F.col("_number").isNotNull()
    if quarantine is not None:
        bad = short.unionByName(typed.where(~ok).select(*keys, "line_no", "line"))
        write_parquet(bad, quarantine, partition_by=(), mode="error")
    return typed.where(ok).select(
        *keys,
        "line_no",
        F.col("_customer").alias("customer_id"),
        "session",
        F.col("_number").alias("hitnumber"),
        "screen_name",
    )


def archive_hits_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``archive_hit_rows`` with its quarantine in a fresh folder under the work folder."""
    return archive_hit_rows(spark, root, fresh_path(spark, "archive-hits-quarantine"))


def downloaded_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of every downloaded body (status 200) that is a readable zip, per request."""
    fetched = fetched_requests(spark, root).where(F.col("status") == 200)
    entries = archives.zip_entries(fetched, ["request_id"], content="body", with_bytes=False)
    return archives.members(entries).select(
        "request_id", "member_index", "member_name", "n_bytes", "sha256"
    )


# The download report stated in portable SQL over the raw tables (checked by the tests).

URL_DOWNLOAD_REPORT_SQL = """
WITH r AS (
  SELECT f.request_id, f.bucket, f.url,
         coalesce(f.object_key, regexp_extract(split_part(trim(f.url), '?', 1), '([^/]*)$', 1))
           AS key,
         rf.status, rf.body
  FROM fetch_requests f LEFT JOIN remote_files rf
    ON rf.url = f.url AND regexp_matches(trim(f.url), '^https?://')
), c AS (
  SELECT *, starts_with(key, '/') OR list_contains(string_split(key, '/'), '..') AS escapes,
         coalesce(status = 200 AND NOT (starts_with(key, '/')
                  OR list_contains(string_split(key, '/'), '..')), false) AS cand
  FROM r
), m AS (SELECT bucket, key, min(request_id) AS first FROM c WHERE cand GROUP BY bucket, key)
SELECT c.request_id, c.bucket, c.key, c.status,
       coalesce(c.cand AND c.request_id = m.first, false) AS stored,
       CASE WHEN c.cand AND c.request_id = m.first THEN CAST(octet_length(c.body) AS BIGINT) END
         AS n_bytes,
       CASE WHEN NOT regexp_matches(trim(c.url), '^https?://') THEN 'not an http or https url'
            WHEN c.status IS NULL THEN 'unreachable'
            WHEN c.status <> 200 THEN 'status ' || CAST(c.status AS VARCHAR)
            WHEN c.escapes THEN 'key leaves the bucket'
            WHEN c.request_id <> m.first THEN 'key already stored by request '
                 || CAST(m.first AS VARCHAR)
       END AS error
FROM c LEFT JOIN m ON c.bucket = m.bucket AND c.key = m.key
"""

"""Declared schemas of the raw tables, so streams and file reads never infer types."""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

NAV_HITS = (
    "hit_id bigint, customer_id bigint, session string, hitnumber bigint, hitsnumber bigint, "
    "screen_name string, jornada string, hit_ts timestamp_ntz, loaded_at timestamp_ntz, "
    "ym string, device string, attrs string"
)

ACCOUNT_HOLDERS = (
    "holder_id bigint, full_name string, age bigint, gender string, email string, phone string, "
    "marketing_opt_in boolean, preferred_channel string, segment string, signup_date date, "
    "updated_at timestamp_ntz"
)

COST_ITEMS = (
    "line_id bigint, usage_date date, service string, account_id string, usage_type string, "
    "amount decimal(18,6), currency string, billing_period string"
)

COST_REPORTS = (
    "report_id bigint, period_start date, period_end date, granularity string, "
    "fetched_at timestamp_ntz, payload string"
)

FETCH_REQUESTS = (
    "request_id bigint, url string, object_key string, bucket string, requested_at timestamp_ntz"
)

REMOTE_FILES = "url string, status int, content_type string, body binary"

ARCHIVES = "archive_id bigint, path string, content binary, uploaded_at timestamp_ntz"

OUTBOX = (
    "msg_id bigint, topic string, customer_id bigint, message string, created_at timestamp_ntz"
)

TABLES = {
    "nav_hits": NAV_HITS,
    "account_holders": ACCOUNT_HOLDERS,
    "cost_items": COST_ITEMS,
    "cost_reports": COST_REPORTS,
    "fetch_requests": FETCH_REQUESTS,
    "remote_files": REMOTE_FILES,
    "archives": ARCHIVES,
    "outbox": OUTBOX,
}


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list, without needing a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0].strip("`"))
            start = i + 1
    return names


def struct(ddl: str) -> StructType:
    """The ``StructType`` for a DDL column list."""
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed

"""Column expressions for object keys and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_web_url(url: Column) -> Column:
    """Whether the URL, after trimming spaces, starts with ``http://`` or ``https://``."""
    return F.trim(url).rlike("^https?://")


def last_path_segment(url: Column) -> Column:
    """The trimmed URL's last path segment, without its query string."""
    without_query = F.split(F.trim(url), r"\?", 2).getItem(0)
    return F.regexp_extract(without_query, r"([^/]*)$", 1)


def escapes_root(key: Column) -> Column:
    """Whether a key is absolute or has a ``..`` segment, so it would leave its root folder."""
    return key.startswith("/") | F.array_contains(F.split(key, "/"), "..")


def prefixed_key(prefix: str, name: Column) -> Column:
    """``prefix`` and ``name`` joined with no separator added."""
    return F.concat(F.lit(prefix), name)

"""Object sources and sinks: fetching URLs and storing bytes under keys.

Fetching runs on executors. ``fetch_from_table`` answers requests from a table of responses
keyed by exact URL, as a join; ``fetch_with`` calls a fetch function (such as ``http_fetch``) per
URL inside Arrow batches. ``write_objects`` stores each row's bytes under its key, one
filesystem handle per partition, through ``pyarrow.fs`` so local folders, HDFS and object stores
work alike. Writes are idempotent by key, so a retried task rewrites the same objects.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.functions.paths import escapes_root, is_web_url
from trailflow.runtime import cut_lineage, ship_package

FETCHED = "status int, body binary, error string"


def fetch_from_table(requests: DataFrame, responses: DataFrame, url: str = "url") -> DataFrame:
    """Attach ``status`` and ``body`` from ``responses`` (``url, status, body``) to each request.

    Only http(s) URLs are fetched, by their exact text; an absent URL is unreachable and gets
    NULL status, as does a URL that is not fetched.
    """
    served = responses.select(
        F.col("url").alias("_served_url"), F.col("status").alias("status"), F.col("body").alias("body")
    )
    cond = is_web_url(requests[url]) & (requests[url] == served["_served_url"])
    return requests.join(served, cond, "left").drop("_served_url")


def fetched_responses(
    requests: DataFrame, fetch: Callable[[str], tuple], tasks: int, url: str = "url"
) -> DataFrame:
    """``url, status, body`` of every different http(s) URL, fetched once by ``tasks`` tasks.

    The answers are written to the shared work folder, so nothing is fetched again when they are
    read several times or an executor is lost afterwards.
    """
    urls = requests.where(is_web_url(F.col(url))).select(F.col(url).alias("url")).distinct()
    return cut_lineage(fetch_with(urls.repartition(tasks), fetch).drop("error"), "responses")


def http_fetch(url: str, timeout: float = 30.0) -> tuple:
    """Fetch one URL over HTTP(S): ``(status, body, error)``; failures become error rows."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url.strip(), timeout=timeout) as resp:
            return resp.status, resp.read(), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, None
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_with(
    requests: DataFrame, fetch: Callable[[str], tuple], url: str = "url"
) -> DataFrame:
    """Call ``fetch(url) -> (status, body, error)`` for every http(s) request on the executors.

    Rows keep their columns and gain ``status, body, error``. Spread requests over partitions
    first (``repartition``) to fetch in parallel.
    """
    ship_package(requests.sparkSession)
    schema = f"{requests.schema.simpleString()[len('struct<'):-1]}, {FETCHED}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = []
            for u in pdf[url]:
                text = u.strip() if isinstance(u, str) else None
                if text and (text.startswith("http://") or text.startswith("https://")):
                    results.append(fetch(u))
                else:
                    results.append((None, None, None))
            out = pdf.copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            yield out

    return requests.mapInPandas(run, schema)


def filesystem(root: str):
    """The ``pyarrow`` filesystem that holds ``root``, and its path there."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(root)


def write_objects(
    df: DataFrame,
    root: str,
    key: str = "key",
    content: str = "content",
    check_unique: bool = True,
) -> None:
    """Store each row's bytes unchanged at ``root/<key>``; NULL content is stored as empty.

    Keys must be relative and stay inside ``root``: a key-only check runs first (cheap when
    ``df`` is persisted, as the landing jobs do) and nothing is written if it fails. With
    ``check_unique`` an aggregate also rejects repeated keys; callers whose keys are unique by
    construction skip it. Tasks stream their rows, so no partition is held in memory.
    """
    ship_package(df.sparkSession)
    keys = df.select(key)
    if not keys.where(F.col(key).isNull() | escapes_root(F.col(key))).isEmpty():
        raise ValueError("object keys must be relative and stay inside the root folder")
    if check_unique and not keys.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        raise ValueError("each object key may be written once")

    def store(rows) -> None:
        fs, base = filesystem(root)
        made = set()
        for row in rows:
            path = posixpath.join(base, row[key])
            parent = posixpath.dirname(path)
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            with fs.open_output_stream(path) as out:
                out.write(bytes(row[content] or b""))

    df.select(key, content).foreachPartition(store)


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects under a local or mounted ``root`` as ``key, length, content``.

    Spark's ``binaryFile`` source does not list zero-byte files, so empty objects are absent.
    """
    base = root.rstrip("/")
    plain = re.sub(r"^file:/*", "/", base)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    local = F.regexp_replace(F.col("path"), r"^file:", "")
    return files.select(
        F.substring(local, len(plain) + 2, 1 << 20).alias("key"),
        "length",
        "content",
    )

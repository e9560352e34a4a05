"""Session paths kept current while screen hits stream in, from keyed state alone.

A path needs only the first few hits of its session. Spark's state store keeps those for every session,
so a batch reads its own hits and the state of their sessions, and no hits that landed earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow import schemas
from trailflow.streaming.files import batch_folder, file_stream, run_batches

CHANGES_DDL = "customer_id bigint, session string, paths array<array<string>>"


def paths_to(target: str, hits: Column, max_hops: int) -> Column:
    """Screens up to each arrival at ``target``, for a session's sorted hits (number, id, screen).

    As in ``navigation.session_paths``, all hits before an arrival must be numbered 1, 2, 3...
    without a gap, and all must show a screen.
    """
    numbers, screens = hits["hitnumber"], hits["screen_name"]
    found = []
    for position in range(2, max_hops + 2):
        path = F.slice(screens, 1, position)
        before = F.array(*[F.lit(n).cast("bigint") for n in range(1, position)])
        arrived = (F.get(screens, F.lit(position - 1)) == target) & (F.size(F.array_compact(path)) == position)
        found.append(F.when(arrived & (F.slice(numbers, 1, position - 1) == before), path))
    return F.array_compact(F.array(*found))


def maintain_session_paths(
    spark: SparkSession,
    source: str,
    changes: str,
    checkpoint: str,
    target: str,
    max_hops: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the hit files that arrived in ``source``; returns all current paths to ``target``.

    A path leads over hits numbered 1, 2, 3... and one more. So a session's state is its different
    hits with numbers up to the longest path's, the next hit after them, and whether it ever showed
    the target: other sessions never had a path that could change.

    Each batch writes the paths of the sessions it touched to a folder of its own under ``changes``. A
    batch that is repeated after a stop starts from the same state and replaces its folder.
    """
    hit = F.struct("hitnumber", "hit_id", "screen_name")
    early = F.col("hitnumber") <= max_hops + 1
    sessions = (
        file_stream(spark, source, schemas.NAV_HITS, max_files_per_trigger)
        .where("session is not null and hitnumber >= 1")
        .groupBy("customer_id", "session")
        .agg(
            F.collect_set(F.when(early, hit)).alias("first"),
            F.min(F.when(~early, hit)).alias("next"),
            F.max(F.coalesce(F.col("screen_name") == target, F.lit(False))).alias("reached"),
        )
    )
    hits = F.concat(F.sort_array("first"), F.array_compact(F.array("next")))
    changed = (
        sessions.where("reached")
        .select("customer_id", "session", hits.alias("hits"))
        .select("customer_id", "session", paths_to(target, F.col("hits"), max_hops).alias("paths"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(changes, batch_id))

    run_batches(changed, write, checkpoint, "update")
    return current_paths(spark, changes)


def current_paths(spark: SparkSession, changes: str) -> DataFrame:
    """``customer_id, session, path, path_length`` by the last change of each session."""
    log = spark.read.schema(f"{CHANGES_DDL}, batch bigint").parquet(changes)
    latest = log.groupBy("customer_id", "session").agg(F.max_by("paths", "batch").alias("paths"))
    return latest.select("customer_id", "session", F.explode("paths").alias("path")).select(
        "*", (F.size("path") - 1).alias("path_length")
    )

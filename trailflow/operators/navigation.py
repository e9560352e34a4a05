"""Navigation graph operators over screen hits: cleaning, vertices, transitions, session paths.

Screen hits carry a customer, an optional app session, a hit counter within the session
(``hitnumber``), the customer's running counter (``hitsnumber``) and the screen shown. Replayed
hits repeat a ``hit_id`` with identical values and are counted once everywhere.

Column names are parameters with the raw table's names as defaults.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailflow.operators.ordering import next_in_sequence, numeric_block
from trailflow.runtime import broadcast_if_small, cut_lineage

#: Rows per block when splitting one customer's or session's hits across tasks.
BLOCK_SIZE = 1 << 16
#: Parts into which a customer's hits without a session are split when they exceed a block.
SPLITS = 256


def dedupe_hits(hits: DataFrame, hit_id: str = "hit_id") -> DataFrame:
    """One row per ``hit_id``; replayed copies are identical, so any copy may be kept."""
    return hits.dropDuplicates([hit_id])


def quarantine_checks() -> list[tuple[str, Column]]:
    """Checks a hit must pass to be usable by the session jobs, in the order they are reported."""
    return [
        ("null session", F.col("session").isNull()),
        ("null hitnumber", F.col("hitnumber").isNull()),
        ("null screen", F.col("screen_name").isNull()),
        ("negative hitnumber", F.col("hitnumber") < 0),
    ]


def quarantine_reason(checks: list[tuple[str, Column]] | None = None) -> Column:
    """The first failing check's name, or NULL for a usable hit."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks or quarantine_checks()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def split_quarantine(hits: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split hits into (clean rows unchanged, quarantined rows plus ``reason``)."""
    tagged = hits.withColumn(reason, quarantine_reason())
    clean = tagged.where(F.col(reason).isNull()).drop(reason)
    bad = tagged.where(F.col(reason).isNotNull())
    return clean, bad


def screen_vertices(hits: DataFrame, screen: str = "screen_name") -> DataFrame:
    """Distinct screens as graph vertices ``id``; NULL is one vertex, values compare exactly."""
    return hits.select(F.col(screen).alias("id")).distinct()


def journey_vertices(
    hits: DataFrame, screen: str = "screen_name", journey: str = "jornada"
) -> DataFrame:
    """Distinct (screen, journey) vertices ``id, screen_name, jornada``; an id may repeat."""
    return hits.select(screen, journey).distinct().select(
        F.col(screen).alias("id"), F.col(screen).alias("screen_name"), F.col(journey).alias("jornada")
    )


def customer_transitions(
    hits: DataFrame,
    customer: str = "customer_id",
    order: str = "hitsnumber",
    hit_id: str = "hit_id",
    screen: str = "screen_name",
) -> DataFrame:
    """Edges ``user, src, dst`` between each hit and the customer's next hit, sessions ignored.

    Hits are ordered by ``order`` then ``hit_id``; replayed hits count once. A hit whose
    successor has a NULL screen (or that has no successor) gives no edge; ``src`` may be NULL.
    """
    linked = next_in_sequence(
        hits.select(customer, order, hit_id, screen),
        keys=[customer],
        order=[order, hit_id],
        block=numeric_block(order, BLOCK_SIZE),
        carry=[screen],
        distinct_on=hit_id,
    )
    return linked.where(F.col(f"next.{screen}").isNotNull()).select(
        F.col(customer).alias("user"),
        F.col(screen).alias("src"),
        F.col(f"next.{screen}").alias("dst"),
    )


def lost_hit_blocks(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame | None:
    """``rows`` of ``keys, order...`` with their ``_part`` in the groups that are too large for a task.

    Split points are quantiles of the group's own order, so its parts are about equal. All other rows
    have part 0. Returns None if no group is that large, as is usual.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK_SIZE)
    large = cut_lineage(sizes.drop("_n"), "large-groups")
    if large.isEmpty():
        return None
    # One number that sorts as the pair does: ids have up to 19 digits.
    number, hit_id = (F.col(name).cast("decimal(19,0)") for name in order)
    place = number * F.lit(Decimal(10**19)) + hit_id
    # NULL numbers come before all others. The value stays a valid decimal when rounded.
    place = F.coalesce(place.cast("decimal(38,0)"), F.lit(Decimal(-95 * 10**36)))
    inside = [rows[key].eqNullSafe(large[key]) for key in keys]
    shares = [k / SPLITS for k in range(1, SPLITS)]
    held = rows.join(broadcast_if_small(large), inside, "left_semi")
    splits = held.groupBy(*keys).agg(F.percentile_approx(place, shares, F.lit(SPLITS * 10)).alias("_splits"))
    splits = broadcast_if_small(cut_lineage(splits, "split-points"))
    same = [rows[key].eqNullSafe(splits[key]) for key in keys]
    part = F.coalesce(F.size(F.filter("_splits", lambda split: split <= place)), F.lit(0))
    found = rows.join(splits.select(*keys, "_splits"), same, "left").withColumn("_part", part)
    return found.select(*[rows[name] for name in rows.columns], "_part")


def session_transitions(
    hits: DataFrame,
    customer: str = "customer_id",
    session: str = "session",
    number: str = "hitnumber",
    hit_id: str = "hit_id",
    screen: str = "screen_name",
) -> DataFrame:
    """Edges ``customer_id, src, dst, session, step`` within each (customer, session).

    A NULL session is one group per customer. Hits are ordered by ``number`` (NULL first) then
    ``hit_id``; ``step`` is the source hit's own number, so gaps and repeats show through.

    Only hits that lost their session can make up a large group whose numbers repeat. Customers with
    very many of them are looked for first, in a small job of its own, and split at quantiles.
    """
    rows = hits.select(customer, session, number, hit_id, screen)
    block = numeric_block(number, BLOCK_SIZE)
    lost = F.col(session).isNull()
    split = lost_hit_blocks(rows.where(lost), [customer], [number, hit_id])
    if split is None:
        rows = rows.withColumn("_part", F.when(lost, 0).otherwise(block))
    else:
        known = rows.where(~lost).withColumn("_part", block)
        rows = known.unionByName(split.withColumn("_part", F.col("_part").cast("bigint")))
    linked = next_in_sequence(
        rows,
        keys=[customer, session],
        order=[number, hit_id],
        block=F.col("_part").cast("bigint"),
        carry=[screen],
        distinct_on=hit_id,
    )
    return linked.where(F.col(f"next.{screen}").isNotNull()).select(
        F.col(customer).alias("customer_id"),
        F.col(screen).alias("src"),
        F.col(f"next.{screen}").alias("dst"),
        F.col(session).alias("session"),
        F.col(number).alias("step"),
    )


def session_prefixes(
    hits: DataFrame,
    max_hops: int = 5,
    customer: str = "customer_id",
    session: str = "session",
    number: str = "hitnumber",
    hit_id: str = "hit_id",
    screen: str = "screen_name",
    groups: tuple[str, ...] = (),
) -> DataFrame:
    """The first ``max_hops + 1`` positions of every session, with what a path needs to know.

    Hits without a session or number, or numbered below 1, are ignored; replayed hits count
    once. Within (groups, customer, session), ordered by number then hit_id, each kept hit
    gets ``position`` (1-based), ``clean`` (positions before it are numbered exactly
    1..position-1 and no screen up to it is NULL) and ``path`` (the screens up to it).

    Only the first ``max_hops + 1`` positions can matter. The position limit is planned as a
    window group limit that also runs before the shuffle, so however long a session is, each
    task sends at most that many positions of it.
    """
    keys = [*groups, customer, session]
    prefix = hits.where(
        F.col(session).isNotNull() & F.col(number).isNotNull() & (F.col(number) >= 1)
    ).select(*keys, number, hit_id, screen)
    w = Window.partitionBy(*keys).orderBy(F.col(number), F.col(hit_id))
    # Replayed copies share a dense rank, so the rank is the hit's position.
    ranked = prefix.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= max_hops + 1)
    repeated = F.lag(F.col(hit_id)).over(w) == F.col(hit_id)
    ranked = (
        ranked.withColumn("_copy", F.coalesce(repeated, F.lit(False)))
        .where(~F.col("_copy"))
        .drop("_copy")
    )
    upto = w.rowsBetween(-max_hops, Window.currentRow)
    before = w.rowsBetween(-max_hops, -1)
    misnumbered = F.sum(F.when(F.col(number) != F.col("_r"), 1).otherwise(0)).over(before)
    nulls = F.sum(F.col(screen).isNull().cast("int")).over(upto)
    return ranked.select(
        *groups,
        F.col(customer).alias("customer_id"),
        F.col(session).alias("session"),
        F.col("_r").cast("int").alias("position"),
        F.col(screen).alias("screen_name"),
        ((F.coalesce(misnumbered, F.lit(0)) == 0) & (nulls == 0)).alias("clean"),
        F.collect_list(screen).over(upto).alias("path"),
    )


def session_paths(
    hits: DataFrame,
    target: str,
    max_hops: int = 5,
    customer: str = "customer_id",
    session: str = "session",
    number: str = "hitnumber",
    hit_id: str = "hit_id",
    screen: str = "screen_name",
    groups: tuple[str, ...] = (),
) -> DataFrame:
    """Paths of 1..``max_hops`` hops from a session's first hit to ``target``.

    A hit at position ``r`` (2 <= r <= max_hops + 1) showing ``target`` gives a row when its
    prefix is clean (see ``session_prefixes``): positions 1..r-1 numbered exactly 1..r-1 and no
    NULL screen up to ``r``. Every arrival gives a row.

    Returns ``customer_id, session, path array<string>, path_length int``, after any extra
    ``groups`` columns, which split sessions further (for example by month partition).
    """
    steps = session_prefixes(hits, max_hops, customer, session, number, hit_id, screen, groups)
    return steps.where(
        (F.col("screen_name") == F.lit(target)) & (F.col("position") >= 2) & F.col("clean")
    ).select(
        *groups,
        "customer_id",
        "session",
        "path",
        (F.col("position") - 1).cast("int").alias("path_length"),
    )


def session_funnel(hits: DataFrame, target: str, max_hops: int = 5) -> DataFrame:
    """Per hop count k: sessions still on a clean path after k hops, and first arrivals at k.

    ``n_sessions``: sessions whose first k + 1 positions are clean and which have not reached
    ``target`` at an earlier hop; ``n_converted``: those whose first arrival at ``target`` is
    hop k. One row per k in 1..max_hops, zeros included.
    """
    steps = session_prefixes(hits, max_hops)
    per_session = (
        steps.where(F.col("clean") & (F.col("position") >= 2))
        .groupBy("customer_id", "session")
        .agg(
            F.max("position").alias("_last"),
            F.min(F.when(F.col("screen_name") == F.lit(target), F.col("position"))).alias("_hit"),
        )
    )
    # Hops a session is still in the funnel for: 1 .. (first arrival, else last clean position) - 1.
    reach = F.coalesce(F.col("_hit"), F.col("_last")) - 1
    hops = per_session.select(
        F.explode(F.sequence(F.lit(1), reach)).alias("path_length"),
        (F.col("_hit") - 1).alias("_converted_at"),
    )
    counts = hops.groupBy("path_length").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum(F.when(F.col("_converted_at") == F.col("path_length"), 1).otherwise(0)).alias(
            "n_converted"
        ),
    )
    lengths = hits.sparkSession.range(1, max_hops + 1).select(
        F.col("id").cast("int").alias("path_length")
    )
    return lengths.join(F.broadcast(counts), "path_length", "left").select(
        "path_length",
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        F.coalesce("n_converted", F.lit(0)).cast("bigint").alias("n_converted"),
    )


def path_edges(paths: DataFrame, hops: int, position: int | None = 0) -> DataFrame:
    """Edges of the paths of exactly ``hops`` hops: ``customer_id, session, position, src, dst, step``.

    ``position`` selects one edge (0 is the entry edge); ``None`` returns every position.
    """
    positions = list(range(hops)) if position is None else [position]
    if any(p < 0 or p >= hops for p in positions):
        raise ValueError(f"position must lie in 0..{hops - 1}")
    chosen = paths.where(F.col("path_length") == hops).select(
        "customer_id",
        "session",
        "path",
        F.explode(F.array(*[F.lit(p) for p in positions])).alias("position"),
    )
    return chosen.select(
        "customer_id",
        "session",
        F.col("position").cast("int").alias("position"),
        F.element_at("path", F.col("position") + 1).alias("src"),
        F.element_at("path", F.col("position") + 2).alias("dst"),
        (F.col("position") + 1).cast("bigint").alias("step"),
    )


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Counts ``n`` and probabilities ``p`` of (src, dst) within-session edges.

    Only edges with a non-NULL ``src`` and ``session`` count; ``p`` sums to 1 over each src.
    The per-pair counts are aggregated map-side first, so a hot pair never concentrates raw rows.
    """
    counts = (
        edges.where(F.col("src").isNotNull() & F.col("session").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out_of_src = F.sum("n").over(Window.partitionBy("src"))
    return counts.select("src", "dst", "n", (F.col("n") / out_of_src).cast("double").alias("p"))

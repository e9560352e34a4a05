"""Patterns in how sessions move through screens, and customers whose sessions overlap."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailflow.operators.balanced import join_counted
from trailflow.operators.components import connected_components
from trailflow.runtime import broadcast_if_small, cut_lineage

#: PrefixSpan compares a support in floating point. It is asked for slightly less, and the exact
#: share decides.
SUPPORT_SLACK = 1e-9


def session_sequences(hits: DataFrame) -> DataFrame:
    """``customer_id, session, screens``: each session's screens in the order of its hits.

    Replayed hits count once; hits without a session or screen are left out. The order is
    ``hitnumber``, NULL first, then ``hit_id``.
    """
    usable = hits.where(F.col("session").isNotNull() & F.col("screen_name").isNotNull())
    # Copies of a hit are equal, so a set holds each once.
    steps = F.array_sort(F.collect_set(F.struct(F.coalesce("hitnumber", F.lit(-(2**63))), "hit_id", "screen_name")))
    return usable.groupBy("customer_id", "session").agg(
        F.transform(steps, lambda step: step["screen_name"]).alias("screens")
    )


def frequent_sequences(sequences: DataFrame, one_in: int = 20) -> DataFrame:
    """Screens that at least one in ``one_in`` of the rows show in this order: ``screens``,
    ``n_sessions``, ``share``.

    Other screens may lie between them, and a row counts once however often it has the sequence.
    Sequences of any length are found, by prefix projection: each frequent sequence is extended by
    what is frequent in the rest of the rows that have it.
    """
    rows = cut_lineage(
        sequences.select(F.transform("screens", lambda s: F.array(s)).alias("sequence")), "sequences"
    )
    total = rows.count()
    search = PrefixSpan(
        minSupport=max(1 / one_in - SUPPORT_SLACK, 0.0), maxPatternLength=2**31 - 1, sequenceCol="sequence"
    )
    found = search.findFrequentSequentialPatterns(rows)
    return found.where(F.col("freq") * one_in >= total).select(
        F.flatten("sequence").alias("screens"),
        F.col("freq").alias("n_sessions"),
        (F.col("freq") / F.lit(float(total))).alias("share"),
    )


def shared_session_groups(hits: DataFrame) -> DataFrame:
    """Customers who share session tokens, directly or through others.

    Columns ``customer_id``, ``group_id`` (the smallest customer of the group), ``group_size`` and
    ``n_shared_sessions`` (tokens of this customer that another one has too). Customers who share
    none have no row. Each customer is linked with the first one that has the token, so a token
    with very many customers costs a row for each, not for each pair.
    """
    owners = hits.where(F.col("session").isNotNull()).select("customer_id", "session").distinct()
    owners = cut_lineage(owners, "session-owners")
    tokens = owners.groupBy("session").agg(
        F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n_owners")
    )
    shared = cut_lineage(tokens.where("n_owners > 1"), "shared-tokens")
    links = cut_lineage(join_counted(owners, shared, "session", "n_owners"), "token-links")
    groups = connected_components(links, "customer_id", "first")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    placed = join_counted(groups, cut_lineage(sizes, "group-sizes"), "component", "group_size")
    counts = links.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_shared_sessions"))
    return counts.join(placed, F.col("customer_id") == F.col("node")).select(
        "customer_id", F.col("component").alias("group_id"), "group_size", "n_shared_sessions"
    )


def session_surprise(edges: DataFrame) -> DataFrame:
    """How rare the moves of each session are among all moves from the same screens.

    ``edges`` are within-session transitions; those without a session or source screen don't count.
    ``surprise`` is the mean of -ln p over the session's ``n_moves`` moves, where p is the share of a
    move among all from its screen, and ``rarest_p`` the smallest p.
    """
    moves = edges.where("src is not null and session is not null")
    moves = moves.groupBy("customer_id", "session", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    moves = cut_lineage(moves, "session-moves")
    pairs = moves.groupBy("src", "dst").agg(F.sum("n").alias("n_pair"))
    share = F.col("n_pair") / F.sum("n_pair").over(Window.partitionBy("src"))
    shares = broadcast_if_small(cut_lineage(pairs.select("src", "dst", share.alias("p")), "move-shares"))
    return (
        moves.join(shares, ["src", "dst"])
        .groupBy("customer_id", "session")
        .agg(
            F.sum("n").alias("n_moves"),
            (F.sum(F.col("n") * F.abs(F.ln("p"))) / F.sum("n")).alias("surprise"),
            F.min("p").alias("rarest_p"),
        )
    )

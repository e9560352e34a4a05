"""Per-session results from streamed hits: late hits, replays and rows without a key."""

from __future__ import annotations

from collections import Counter

from tests.test_streaming_paths import arrive, made_up_hits
from trailflow.operators import navigation as nav
from trailflow.streaming import hits as stream


def edges_of(rows):
    """Transitions within sessions by plain Python; hits without a customer or session give none."""
    sessions = {}
    for hit_id, customer, session, number, screen in set(rows):
        if customer is not None and session is not None:
            place = (number is not None, number or 0, hit_id)
            sessions.setdefault((customer, session), []).append((place, screen))
    found = Counter()
    for hits in sessions.values():
        screens = [screen for _, screen in sorted(hits, key=lambda hit: hit[0])]
        found.update((a, b) for a, b in zip(screens, screens[1:]) if a is not None and b is not None)
    return found


def test_late_hits_correct_counts_and_sessions_are_read_once(spark, scratch_dir):
    rows = made_up_hits(7)
    rows += [(len(rows) + k, None, "a", k, "Home") for k in range(1, 4)]
    places = [f"{scratch_dir}/{name}" for name in ("source", "landed", "snapshots", "checkpoint")]
    kept = []

    def compute(hits):
        kept.append(hits.storageLevel.useMemory)
        return stream.session_edge_results(hits)

    for part in (rows[::3], rows[1::3], [(10_000, 1, None, 1, "Home")], rows[2::3]):
        arrive(spark, part, places[0])
        stream.maintain_session_results(spark, *places, compute, stream.EDGES_DDL)
    current = stream.latest_session_results(spark, places[2], stream.EDGES_DDL)
    counts = stream.transition_counts(current)
    assert {(r.src, r.dst): r.n for r in counts.collect()} == edges_of(rows)
    # Steps within a batch share the hits that were read for it; snapshots are read once as well.
    assert kept == [True] * 3
    assert current._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_session_that_loses_its_results_has_none(spark, scratch_dir):
    places = [f"{scratch_dir}/{name}" for name in ("source", "landed", "snapshots", "checkpoint")]

    def single_hits(hits):
        edges = nav.session_transitions(hits).select("customer_id", "session")
        return hits.join(edges, ["customer_id", "session"], "left_anti").selectExpr(
            "customer_id", "session", "screen_name as src", "screen_name as dst", "1L as n"
        )

    for part in ([(1, 1, "a", 1, "Home"), (2, 2, "b", 1, "Help")], [(3, 1, "a", 2, "Loans")]):
        arrive(spark, part, places[0])
        stream.maintain_session_results(spark, *places, single_hits, stream.EDGES_DDL)
    current = stream.latest_session_results(spark, places[2], stream.EDGES_DDL)
    assert [tuple(r) for r in current.collect()] == [(2, "b", "Help", "Help", 1)]

"""Property tests: operators against plain single-machine definitions on random small inputs."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from trailflow.operators import navigation as nav
from trailflow.operators import shaping

HITS = "hit_id bigint, customer_id bigint, session string, hitnumber bigint, hitsnumber bigint, screen_name string"

hit_rows = st.lists(
    st.tuples(
        st.integers(1, 60),
        st.integers(1, 3),
        st.sampled_from(["s1", "s2", None]),
        st.one_of(st.none(), st.integers(-1, 9)),
        st.integers(0, 40),
        st.sampled_from(["A", "B", "C", None]),
    ),
    max_size=50,
)


def _unique_by_id(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], r)
    return [by_id[r[0]] for r in rows]


def _plain_customer_edges(rows):
    seen, per = set(), collections.defaultdict(list)
    for hid, cust, _sess, _num, order, screen in rows:
        if hid not in seen:
            seen.add(hid)
            per[cust].append((order, hid, screen))
    out = []
    for cust, hits in per.items():
        hits.sort()
        for a, b in zip(hits, hits[1:]):
            if b[2] is not None:
                out.append((cust, a[2], b[2]))
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None)
@given(hit_rows)
def test_block_split_transitions_equal_plain_ones(spark, rows):
    data = _unique_by_id(rows)
    df = spark.createDataFrame(data, HITS)
    previous = nav.BLOCK_SIZE
    nav.BLOCK_SIZE = 4
    try:
        got = sorted((tuple(r) for r in nav.customer_transitions(df).collect()), key=repr)
    finally:
        nav.BLOCK_SIZE = previous
    assert got == _plain_customer_edges(data)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["x", "y"])), st.one_of(st.none(), st.sampled_from(["x", "z"]))), max_size=20))
def test_stack_preserves_the_multiset(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = collections.Counter(r.StackedColumn for r in shaping.stack(df, ["a", "b"]).collect())
    assert got == collections.Counter([a for a, _ in rows] + [b for _, b in rows])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.integers(0, 3))] * 4), max_size=20))
def test_null_out_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint, d bigint")
    once = shaping.null_out(df, ["a", "b"], ["c", "d"])
    twice = shaping.null_out(once, ["a", "b"], ["c", "d"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    for a, b, c, d in once.collect():
        if a is None and b is None:
            assert c is None and d is None


def _plain_session_edges(rows):
    seen, per = set(), collections.defaultdict(list)
    for hid, cust, sess, num, _order, screen in rows:
        if hid not in seen:
            seen.add(hid)
            # NULL numbers sort first, then by hit id
            per[(cust, sess)].append(((num is not None, num if num is not None else 0), hid, screen, num))
    out = []
    for (cust, sess), hits in per.items():
        hits.sort()
        for a, b in zip(hits, hits[1:]):
            if b[2] is not None:
                out.append((cust, a[2], b[2], sess, a[3]))
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None)
@given(hit_rows)
def test_block_split_session_transitions_equal_plain_ones(spark, rows):
    data = _unique_by_id(rows)
    df = spark.createDataFrame(data, HITS)
    previous = nav.BLOCK_SIZE
    nav.BLOCK_SIZE = 2
    try:
        got = sorted((tuple(r) for r in nav.session_transitions(df).collect()), key=repr)
    finally:
        nav.BLOCK_SIZE = previous
    assert got == _plain_session_edges(data)

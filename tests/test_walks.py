from __future__ import annotations

import itertools
from decimal import Decimal

import numpy as np
import pytest

from trailflow.operators import graph

EDGES = [("A", "B"), ("A", "B"), ("B", "T"), ("B", "T"), ("B", "T"), ("T", "T"), ("C", "A"), ("B", "B")]


def _brute_walks(edges, target, max_hops):
    n = {}
    for e in edges:
        n[e] = n.get(e, 0) + 1
    screens = sorted({s for e in edges for s in e})
    out = {}
    for k in range(1, max_hops + 1):
        for seq in itertools.product(screens, repeat=k):
            full = seq + (target,)
            prod = 1
            for a, b in zip(full, full[1:]):
                prod *= n.get((a, b), 0)
            if prod:
                out[seq] = prod
    return out


def test_reach_probability_matches_linear_solve(spark):
    rows = [("S", "A", 0.5), ("S", "B", 0.5), ("A", "T", 0.3), ("A", "S", 0.7), ("B", "B", 1.0), ("T", "S", 1.0), ("D", "T", 1.0)]
    matrix = spark.createDataFrame(rows, "src string, dst string, p double")
    got = {r.screen: r.prob for r in graph.reach_probability(matrix, "T").collect()}
    # S and A can reach T; B is a closed loop that never does
    q = np.array([[0.0, 0.5], [0.7, 0.0]])
    r = np.array([0.0, 0.3])
    s, a = np.linalg.solve(np.eye(2) - q, r)
    assert got["T"] == 1.0 and got["B"] == 0.0 and got["D"] == pytest.approx(1.0)
    assert abs(got["S"] - s) < 1e-9 and abs(got["A"] - a) < 1e-9
    hops = {r.screen: r.hops for r in graph.hops_to_target(matrix, "T").collect()}
    assert hops == {"T": 0, "A": 1, "D": 1, "S": 2, "B": None}

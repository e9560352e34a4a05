"""Cost spikes and sessions with rare moves."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from trailflow.operators import sequences


def test_rare_moves_surprise(spark):
    """Made-up moves: three of four lead from A to B; C has a single way on."""
    moves = [(1, "s", "A", "B"), (1, "s", "A", "B"), (2, "s", "A", "B"), (2, "s", "A", "C"), (3, "t", "C", "D")]
    moves += [(4, None, "A", "B"), (5, "u", None, "B")]
    edges = spark.createDataFrame(moves, "customer_id long, session string, src string, dst string")
    found = {r.customer_id: (r.n_moves, r.surprise, r.rarest_p) for r in sequences.session_surprise(edges).collect()}
    often, rare = -math.log(0.75), -math.log(0.25)
    assert found.keys() == {1, 2, 3}
    assert found[3] == (1, 0.0, 1.0)
    assert math.isclose(found[1][1], often)
    assert found[2][2] == 0.25 and math.isclose(found[2][1], (often + rare) / 2)

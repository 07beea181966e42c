"""Ratings against an exact solution of the same least squares."""

from __future__ import annotations

import numpy as np
import pytest

from teebox.plans.ratings import player_ratings_from

SCHEMA = "site string, dg_id bigint, event_id bigint, year bigint, total_pts double"


def test_ratings_match_an_exact_solution(spark):
    """Strong and weak players at separate events, linked by a few who play both."""
    random = np.random.default_rng(4)
    rows = [("draftkings", p, e, 2024, float(random.normal(60 + 2 * e + (5 if p < 10 else -5), 10)))
            for e in range(8) for p in range(20) if (p < 10) == (e < 4) or p % 9 == 0]
    others = [("fanduel", 1, 0, 2024, 999.0), ("draftkings", 1, 7, 2024, None)]
    found = {r["dg_id"]: r for r in player_ratings_from(spark.createDataFrame(rows + others, SCHEMA)).collect()}

    a = np.zeros((len(rows) + 20, 28))
    for i, (_, p, e, _, _) in enumerate(rows):
        a[i, p] = a[i, 20 + e] = 1
    a[len(rows):, :20] = np.eye(20)
    y = np.array([r[4] for r in rows])
    exact = np.linalg.lstsq(a, np.append(y, np.zeros(20)), rcond=None)[0]
    assert len(found) == 20
    for p in range(20):
        own = y[[r[1] == p for r in rows]]
        assert found[p]["events"] == len(own) and found[p]["mean_pts"] == pytest.approx(own.mean())
        assert found[p]["rating"] == pytest.approx(exact[p] + exact[20:].mean(), abs=1e-6)


def test_no_results(spark):
    assert player_ratings_from(spark.createDataFrame([], SCHEMA)).collect() == []

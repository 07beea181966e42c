"""The best lineups of a slate against all combinations, and the upload files."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pytest

from teebox.plans import lineups
from teebox.plans.slates import best_lineup_value_from


def by_all_combinations(golfers, count, cap, size):
    fits = [c for c in combinations(golfers, size) if sum(g[1] for g in c) <= cap]
    return sorted((round(sum(g[2] for g in c), 6) for c in fits), reverse=True)[:count]


@pytest.mark.parametrize("step", [100, 1])
@pytest.mark.parametrize("cap", [1000, 27000, 50000, 90000])
def test_lineups_are_the_best_of_all(step, cap):
    golfers = [(i, 5000 + (i * 37 % 23) * 300 // step * step + (i if step == 1 else 0), 30 + (i * 53 % 17) * 2.5) for i in range(14)]
    slate = pd.DataFrame(golfers, columns=["player_id", "salary", "fpts"])
    found = lineups.best_lineups(slate, 20, cap)
    assert [round(total, 6) for total, _, _ in found] == by_all_combinations(golfers, 20, cap, 6)
    cost = {g[0]: g[1] for g in golfers}
    assert len({tuple(ids) for _, _, ids in found}) == len(found)
    assert all(paid == sum(cost[i] for i in ids) <= cap and ids == sorted(set(ids)) for _, paid, ids in found)


def test_one_file_per_slate(spark, sf_small):
    from teebox.sources.stages import latest_run
    from teebox.sources.tables import read_table

    entries = lineups.lineup_entries_build(spark, sf_small).collect()
    best = best_lineup_value_from(*[read_table(spark, sf_small, t) for t in ("slate_salaries", "slate_projections")]).collect()
    firsts = {r["folder"]: r["total_fpts"] for r in entries if r["entry_index"] == 1}
    assert firsts == pytest.approx({r["folder"]: r["best_fpts"] for r in best if r["best_fpts"] is not None})
    run = latest_run(spark, sf_small, "lineup_uploads", ["table"])
    saved = spark.read.option("header", True).option("inferSchema", True).csv(f"{run}/table")
    assert saved.columns == ["entry_index", "g1", "g2", "g3", "g4", "g5", "g6", "folder"]
    assert len(saved.inputFiles()) == len(firsts)
    key = lambda r: (r["folder"], r["entry_index"], r["g1"], r["g6"])
    assert sorted(map(key, saved.collect())) == sorted(map(key, entries))

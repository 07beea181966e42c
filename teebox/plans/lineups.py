"""Upload files: each slate's best lineups under the salary cap."""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.plans.slates import ROSTER_SIZE, SALARY_CAP, SLOTS, lineup_candidates_from
from teebox.sources.stages import save_run
from teebox.sources.tables import SLATE_PROJECTIONS, SLATE_SALARIES, read_table

# The search runs in Python workers; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES = 20
#: Salaries are counted in steps of at least this part of the cap when lineups are bounded.
STEPS = 1000


def _bounds(salaries: np.ndarray, points: np.ndarray, cap: int, size: int) -> tuple[np.ndarray, int]:
    """``best[i, k, s]``: the most points that ``k`` of the golfers from ``i`` on bring with ``s`` steps of salary left.

    Salaries are rounded down to whole steps, so this is never too low.
    """
    step = max(int(np.gcd.reduce(np.append(salaries, cap))), -(-cap // STEPS), 1)
    left = cap // step
    best = np.full((len(points) + 1, size + 1, left + 1), -np.inf)
    best[-1, 0] = 0.0
    for i in range(len(points) - 1, -1, -1):
        cost = salaries[i] // step
        best[i] = best[i + 1]
        best[i, 1:, cost:] = np.maximum(best[i, 1:, cost:], best[i + 1, :-1, : left + 1 - cost] + points[i])
    return best, step


def best_lineups(slate: pd.DataFrame, count: int = ENTRIES, cap: int = SALARY_CAP, size: int = ROSTER_SIZE) -> list[tuple[float, int, list[int]]]:
    """Total points, total salary and golfers of the ``count`` best lineups, best first.

    Golfers are taken or left one after the other.  The choice with the highest
    bound always goes on first, so lineups are completed in order of their points.
    """
    slate = slate[(slate["salary"] >= 0) & (slate["salary"] <= cap)].sort_values(["fpts", "player_id"], ascending=False)
    ids, salaries, points = (slate[c].to_numpy() for c in ("player_id", "salary", "fpts"))
    best, step = _bounds(salaries.astype(np.int64), points.astype(float), cap, size)
    found, turn = [], 0
    ready = [(-best[0, size, cap // step], 0, 0, 0.0, 0, ())] if np.isfinite(best[0, size, cap // step]) else []
    while ready and len(found) < count:
        _, _, i, total, paid, taken = heapq.heappop(ready)
        if len(taken) == size:
            found.append((total, paid, sorted(int(ids[t]) for t in taken)))
            continue
        for take in (True, False):
            now = (total + float(points[i]), paid + int(salaries[i]), (*taken, i)) if take else (total, paid, taken)
            if now[1] <= cap:
                bound = now[0] + best[i + 1, size - len(now[2]), (cap - now[1]) // step]
                if np.isfinite(bound):
                    turn += 1
                    heapq.heappush(ready, (-bound, turn, i + 1, *now))
    return sorted(found, key=lambda lineup: -lineup[0])


def lineup_entries_from(salaries: DataFrame, projections: DataFrame, count: int = ENTRIES) -> DataFrame:
    """One row per lineup of each slate's ``count`` best, numbered from 1.

    A slate is solved in one task; it has one event's field of golfers.
    """
    def solve(slate: pd.DataFrame) -> pd.DataFrame:
        rows = [(slate["folder"].iloc[0], i, *golfers, paid, total)
                for i, (total, paid, golfers) in enumerate(best_lineups(slate, count), 1)]
        return pd.DataFrame(rows, columns=["folder", "entry_index", *SLOTS, "total_salary", "total_fpts"])

    schema = f"folder string, entry_index int, {', '.join(f'{s} bigint' for s in SLOTS)}, total_salary bigint, total_fpts double"
    return lineup_candidates_from(salaries, projections).groupBy("folder").applyInPandas(solve, schema)


def lineup_entries_build(spark: SparkSession, root: str) -> DataFrame:
    """Write one upload file per slate (entry number and golfers) and return the lineups with their totals."""
    entries = lineup_entries_from(read_table(spark, root, SLATE_SALARIES), read_table(spark, root, SLATE_PROJECTIONS))
    entries = save_run(spark, root, "lineup_entries", {"table": entries})["table"]
    files = entries.repartition("folder").sortWithinPartitions("folder", "entry_index").select("folder", "entry_index", *SLOTS)
    save_run(spark, root, "lineup_uploads", {"table": files}, ("folder",), "csv")
    return entries

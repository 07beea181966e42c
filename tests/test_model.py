"""The points and ownership models beat the training mean on held-out events and see no outcome of an event."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from teebox.plans import features, model
from teebox.plans.catalog import event_catalog_from
from teebox.sources.tables import EVENT_LIST, read_table


@pytest.mark.parametrize("job, label", [(model.points_model, "draftkings_total_pts"),
                                        (model.ownership_model, "draftkings_ownership")])
def test_error_is_below_that_of_the_training_mean(spark, sf_mid, job, label):
    unpruned = features.predictions_outer_join_from(*features.feature_inputs(spark, sf_mid))
    chrono = features.chronological_order_from(event_catalog_from(read_table(spark, sf_mid, EVENT_LIST)))
    split = features.chrono_split_from(unpruned, chrono)
    mean = unpruned.join(split, ["dg_id", "event_id", "year"]).where("split = 'training'").agg(F.avg(label)).first()[0]
    rows = job(spark, sf_mid).collect()
    assert rows and all(math.isfinite(r["pred_y"]) for r in rows)
    error = math.sqrt(sum((r["pred_y"] - r["test_y"]) ** 2 for r in rows) / len(rows))
    baseline = math.sqrt(sum((mean - r["test_y"]) ** 2 for r in rows) / len(rows))
    assert error <= 0.95 * baseline, (error, baseline)


def test_outcomes_are_never_features(spark, sf_small):
    unpruned = features.predictions_outer_join_from(*features.feature_inputs(spark, sf_small))
    split = unpruned.select("dg_id", "event_id", "year", F.lit("training").alias("split"))
    _, names = model.model_frame(unpruned, split, "draftkings_total_pts")
    assert not [n for n in names if any(word in n for word in ("pts", "points", "fin", "ownership"))]


def test_wide_rows_are_not_dealt_out_again(spark, sf_small):
    """The split is joined to the model's own columns."""
    unpruned = features.predictions_outer_join_from(*features.feature_inputs(spark, sf_small), parts=3)
    split = unpruned.select("dg_id", "event_id", "year", F.lit("training").alias("split"))
    frame, _ = model.model_frame(unpruned, split, "draftkings_total_pts")
    plan = frame._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = next(i for i, line in enumerate(plan) if "Join Inner" in line)
    assert "win_open_mean" in plan[joined + 1]

"""DraftKings points and ownership models on the feature table (MLlib).

Rows are feature-table rows with the label present, split by completion
date so that models train only on earlier tournaments.  Features are
pre-event values only: per-market means of the books' opening and closing
probabilities, the model's five finish probabilities and the DraftKings
salary.  Points, finish text and ownership of the event itself are never
features.  Missing features are imputed with means taken over the training
rows alone; a ridge regression is fitted on the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.plans.catalog import BOOKS, MARKETS, event_catalog_from
from teebox.plans.features import (
    KEYS, chrono_split_from, chronological_order_from, feature_inputs, parts_for, player_keys, predictions_outer_join_from,
)
from teebox.sources.stages import ensure_checkpoint_dir
from teebox.sources.tables import EVENT_LIST, read_table

PROBABILITY_FEATURES = ("win", "top_5", "top_10", "top_20", "make_cut")
SALARY_FEATURE = "draftkings_salary"
# Weight of the penalty on standardised coefficients.
RIDGE = 1.0


def market_consensus(features: DataFrame) -> list[F.Column]:
    """Per market, the mean over books of the opening and closing probabilities."""
    cols = []
    for m in MARKETS:
        for snap in ("open", "close"):
            values = F.array(*[F.col(f"{b}_{m}_{snap}_odds") for b in BOOKS])
            present = F.filter(values, lambda x: x.isNotNull() & ~F.isnan(x))
            mean = F.when(F.size(present) > 0,
                          F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present))
            cols.append(mean.alias(f"{m}_{snap}_mean"))
    return cols


def model_frame(features: DataFrame, split: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    names = [f"{m}_{s}_mean" for m in MARKETS for s in ("open", "close")] + [*PROBABILITY_FEATURES, SALARY_FEATURE]
    rows = features.where(F.col(label).isNotNull()).select(
        *KEYS, F.col(label).cast("double").alias("label"),
        *market_consensus(features),
        *[F.col(c).cast("double").alias(c) for c in PROBABILITY_FEATURES],
        F.col(SALARY_FEATURE).cast("double").alias(SALARY_FEATURE),
    )
    # The split is joined to these few columns, so that no wide row is shuffled.
    return rows.join(split, list(KEYS), "inner").select(*KEYS, "split", "label", *names), names


def training_means(train: DataFrame, feature_cols: list[str]) -> dict[str, float]:
    """Mean of each column over the training rows (0 for a column with none)."""
    row = train.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in feature_cols]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in feature_cols}


def fit_and_predict(frame: DataFrame, feature_cols: list[str], ridge: float = RIDGE) -> DataFrame:
    """Impute with training means and fit a ridge regression on training rows;
    predict the validation rows.  Without training rows every prediction is 0."""
    means = training_means(frame.where(F.col("split") == "training"), feature_cols)
    filled = frame.select(
        *KEYS, "split", "label",
        *[F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(means[c])).alias(c) for c in feature_cols])
    train = filled.where(F.col("split") == "training")
    test = filled.where(F.col("split") == "validation")
    if train.isEmpty():
        return test.select(*KEYS, F.lit(0.0).alias("pred_y"), F.col("label").alias("test_y"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=ridge, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(*KEYS, F.col("prediction").alias("pred_y"), F.col("label").alias("test_y"))


def _model_job(spark: SparkSession, root: str, label: str) -> DataFrame:
    catalog = event_catalog_from(read_table(spark, root, EVENT_LIST))
    longs = feature_inputs(spark, root)
    features = predictions_outer_join_from(*longs, parts=parts_for(*longs))
    split = chrono_split_from(player_keys(*longs), chronological_order_from(catalog))
    frame, cols = model_frame(features, split, label)
    ensure_checkpoint_dir(spark)
    frame = frame.checkpoint(eager=True)
    return fit_and_predict(frame, cols)


def points_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict DraftKings points of held-out events from pre-event features."""
    return _model_job(spark, root, "draftkings_total_pts")


def ownership_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict DraftKings ownership of held-out events from pre-event features."""
    return _model_job(spark, root, "draftkings_ownership")

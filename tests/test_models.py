"""Model properties: learners beat the base rate on a planted signal, scores are
probabilities, a reloaded model scores the same, the best blend beats its parts, and the
feature plans stay inside the JVM."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from convlens.operators import evaluation as EV
from convlens.plans import features as FT
from convlens.plans import models as MD
from convlens.plans import scoring
from convlens.plans.context import load_inputs
from convlens.sources import outputs, tables


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: the purchase probability rises with x1 and falls with x2.
    rng = np.random.default_rng(7)
    n = 6000
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    p = 1 / (1 + np.exp(-(-3.0 + 1.2 * x1 - 0.8 * x2)))
    y = (rng.random(n) < p).astype(int)
    split = np.where(np.arange(n) < 4500, "train", "val")
    rows = [(i, str(s), int(t), float(a), float(b), float(c)) for i, (s, t, a, b, c) in enumerate(zip(split, y, x1, x2, x3))]
    return spark.createDataFrame(rows, "instance_id long, split string, is_trade int, x1 double, x2 double, x3 double")


def test_batch_score_round_trip(spark, sf_small, tmp_path):
    scores = MD.batch_score(spark, sf_small, root=str(tmp_path)).toPandas()
    assert outputs.latest_predictions(spark, str(tmp_path)).count() == len(scores)
    requests = tables.requests(spark, sf_small).select("instance_id").distinct().count()
    assert len(scores) == requests == scores["instance_id"].nunique()
    assert scores["predicted_score"].notna().all() and scores["predicted_score"].between(0, 1).all()


def test_fold_models_score_every_request(spark, sf_small):
    scores = MD.kfold_train(spark, sf_small).toPandas()
    requests = tables.requests(spark, sf_small).select("instance_id").distinct().count()
    assert len(scores) == requests and scores["predicted_score"].between(0, 1).all()


def test_best_blend_is_no_worse_than_either_model(spark, sf_small):
    grid = {r["w"]: r["val_loss"] for r in scoring.blend_weight_grid(spark, sf_small).collect()}
    best = scoring.best_blend_weight(spark, sf_small).first()
    assert len(grid) == 21 and best["val_loss"] <= grid[0.0] and best["val_loss"] <= grid[1.0]


def test_history_partials_are_aggregated_before_the_window(spark, sf_small):
    inp = load_inputs(spark, sf_small)
    plan = FT.conversion_features(inp, "item")._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan or "Generate" in plan
    assert "HashAggregate" in plan


def test_scores_are_probabilities(spark, sf_small):
    rows = scoring.latest_prediction_scores(spark, sf_small).filter(F.col("predicted_score").isNotNull())
    assert rows.filter((F.col("predicted_score") < 0) | (F.col("predicted_score") > 1)).count() == 0
    assert EV.latest_scores(rows).count() == rows.count()

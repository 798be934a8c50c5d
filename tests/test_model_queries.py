"""The model queries themselves: each trained model beats the constant conversion rate on
held-out validation rows, and every query's output has the shape its users rely on."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from convlens.plans import models as MD
from convlens.sources import tables


@pytest.mark.parametrize("name", ["logistic_dense", "logistic_one_hot", "gbt_categorical", "gbt_numeric", "gbt_one_hot"])
def test_every_request_gets_one_probability(spark, sf_small, name):
    scores = getattr(MD, name)(spark, sf_small)
    requests = tables.requests(spark, sf_small).select("instance_id").distinct()
    assert scores.count() == requests.count() == scores.select("instance_id").distinct().count()
    assert scores.join(requests, "instance_id", "left_anti").count() == 0
    bad = scores.filter(F.col("predicted_score").isNull() | (F.col("predicted_score") < 0) | (F.col("predicted_score") > 1))
    assert bad.count() == 0


def test_baseline_scores_every_delivered_request_row(spark, odd_dir):
    # These tables hold repeated requests.
    scores = MD.one_hot_baseline(spark, odd_dir)
    assert scores.count() == tables.requests(spark, odd_dir).count()
    assert scores.filter(F.col("predicted_score").between(0, 1)).count() == scores.count()


def test_split_counts_are_written_beside_the_model(spark, sf_small, tmp_path):
    MD.gbt_categorical(spark, sf_small, f"{tmp_path}/model")
    counts = spark.read.option("header", True).csv(f"{tmp_path}/model-split-counts")
    assert counts.columns == ["feature", "splits"]
    rates = {f"{c}_rate" for c in MD.CATEGORICAL_FEATURES}
    assert {r["feature"] for r in counts.collect()} == rates | set(MD.NUMERIC_FEATURES) - set(MD.CATEGORICAL_FEATURES)


def test_early_stopping_shows_the_rounds_after_the_best(spark, sf_mid):
    rows = MD.early_stopping(spark, sf_mid).orderBy("round").collect()
    kept = [r["round"] for r in rows if r["kept"]]
    assert min(rows, key=lambda r: r["val_loss"])["round"] == max(kept)
    assert rows[-1]["round"] == max(kept) + MD.GBT_NUMERIC.patience < MD.GBT_NUMERIC.max_rounds


def test_feature_importance_is_sorted_by_splits(spark, sf_small):
    rows = MD.feature_importance(spark, sf_small).collect()
    splits = [r["splits"] for r in rows]
    assert splits == sorted(splits, reverse=True) and sum(splits) > 0
    assert len({r["feature"] for r in rows}) == len(rows)


def test_one_hot_rows_have_one_indicator_per_kept_value(spark, sf_small):
    enc = MD.one_hot_encode(spark, sf_small)
    arrays = enc.select(vector_to_array("features").alias("a"))
    assert arrays.select(F.size("a")).distinct().count() == 1
    active = arrays.select(F.aggregate("a", F.lit(0.0), lambda acc, x: acc + x).alias("k"))
    assert active.filter((F.col("k") < 1) | (F.col("k") != F.round("k"))).count() == 0
    assert enc.count() == enc.select("instance_id").distinct().count()

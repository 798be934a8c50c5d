"""Jobs over the scores that model runs wrote: the latest score per impression and model,
losses, blends, ensembles, diagnostics and drill-downs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.operators import evaluation as EV
from convlens.operators.ordering import global_ordinal
from convlens.operators.cleaning import split_by_time
from convlens.plans.context import clean_impressions, clean_requests
from convlens.schema import TRAIN_START, VAL_END, VAL_START
from convlens.session import work_dir
from convlens.sources import tables
from convlens.sources.outputs import mean_score, publish_predictions, write_report, written
from convlens.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SINGLE_MODELS = ["gbt_categorical", "gbt_numeric", "logistic"]
# Blend of the two tree models: a is weighted w, b is weighted 1 - w.
BLEND_A = "gbt_numeric"
BLEND_B = "gbt_categorical"
FIXED_WEIGHT = 0.6
KFOLD_MODEL = "gbt_kfold"
KFOLDS = 5
CORRELATION_FEATURES = [
    "item_price_level",
    "item_sales_level",
    "item_collected_level",
    "item_pv_level",
    "shop_review_num_level",
    "shop_review_positive_rate",
    "shop_star_level",
    "shop_score_service",
    "shop_score_delivery",
    "shop_score_description",
    "context_page_id",
]


def time_split() -> dict:
    return {"train": (TRAIN_START, VAL_START), "val": (VAL_START, VAL_END)}


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.latest_scores(tables.prediction_scores(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(instance_id, is_trade, context_timestamp, split) of clean labelled impressions."""
    rows = clean_impressions(spark, data_dir).filter(F.col("is_trade").isNotNull())
    return rows.select("instance_id", "is_trade", "context_timestamp", split_by_time("context_timestamp", time_split()).alias("split"))


def merge_latest_scores(spark: SparkSession, root: str, new_scores: DataFrame) -> DataFrame:
    """Merge new scores into the latest-scores table under `root` and return it: per
    impression, model and fold the latest run wins. The version before stays as a backup."""
    table = VersionedTable(spark, root)
    current = table.read()
    rows = new_scores if current is None else current.unionByName(new_scores)
    return spark.read.parquet(table.commit(EV.latest_scores(rows)))


def latest_prediction_scores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The latest run's score per impression, model and fold, merged into the table under `root`."""
    new = tables.prediction_scores(spark, data_dir).select("instance_id", "model", "fold", "predicted_score", "run_at")
    return merge_latest_scores(spark, root or work_dir(spark, "latest_scores"), new)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of each model's latest scores against the recorded purchases."""
    pairs = latest(spark, data_dir).join(labels(spark, data_dir).select("instance_id", "is_trade"), "instance_id")
    return EV.log_loss(pairs, by=["model", "fold"]).select("model", "fold", "n", "log_loss")


def mean_predicted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latest score per model and fold."""
    rows = latest(spark, data_dir)
    return rows.groupBy("model", "fold").agg(F.count("predicted_score").alias("n"), F.avg("predicted_score").alias("mean_score"))


def _known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = clean_impressions(spark, data_dir).select("instance_id", "is_trade")
    req = clean_requests(spark, data_dir).select("instance_id", F.lit(None).cast("int").alias("is_trade"))
    return imp.unionByName(req)


def align_scores(spark: SparkSession, data_dir: str, unmatched_path: str | None = None) -> DataFrame:
    """Labels and the latest scores of the three single models side by side. Scored ids that
    match no impression or request are written to `unmatched_path`."""
    rows = latest(spark, data_dir)
    scored = rows.select("instance_id").distinct()
    known = _known_ids(spark, data_dir)
    path = unmatched_path or work_dir(spark, "unmatched_scores")
    log.info("%s scored ids match no impression or request; see %s", written(scored.join(known, "instance_id", "left_anti"), path).count(), path)
    wide = EV.pivot_models(rows, SINGLE_MODELS)
    return scored.join(known, "instance_id").join(wide, "instance_id", "left").select("instance_id", "is_trade", *SINGLE_MODELS)


def worst_predictions(spark: SparkSession, data_dir: str, model: str = "gbt_categorical", path: str | None = None) -> DataFrame:
    """Validation impressions ordered by how far the model's latest score misses the outcome,
    also written to `path` as a CSV report in that order."""
    scores = latest(spark, data_dir).filter((F.col("model") == model) & F.col("fold").isNull() & F.col("predicted_score").isNotNull())
    val = labels(spark, data_dir).filter(F.col("split") == "val")
    rows = val.join(scores.select("instance_id", "predicted_score"), "instance_id").select(
        "instance_id", "is_trade", "predicted_score", F.abs(F.col("is_trade") - F.col("predicted_score")).alias("diff")
    )
    ranked = global_ordinal(rows, [F.col("diff").desc(), F.col("instance_id").asc()])
    report = ranked.select("ordinal", "instance_id", "is_trade", "predicted_score", "diff")
    path = path or work_dir(spark, "worst_predictions")
    write_report(report, path, ["ordinal"])
    return spark.read.schema(report.schema).option("header", True).csv(path)


def blend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled clean rows with both tree models' latest scores: (split, is_trade, a, b)."""
    wide = EV.pivot_models(latest(spark, data_dir), [BLEND_A, BLEND_B])
    rows = labels(spark, data_dir).join(wide, "instance_id")
    return rows.filter(F.col(BLEND_A).isNotNull() & F.col(BLEND_B).isNotNull())


def blend_weight_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation log loss of w * gbt_numeric + (1 - w) * gbt_categorical."""
    return EV.blend_grid(blend_pairs(spark, data_dir), BLEND_A, BLEND_B, {"train": "train_loss", "val": "val_loss"})


def best_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend weight with the lowest validation loss."""
    return EV.best_weight(blend_weight_grid(spark, data_dir))


def _request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.requests(spark, data_dir).select("instance_id").distinct()
    wide = EV.pivot_models(latest(spark, data_dir), [BLEND_A, BLEND_B])
    return requests.join(wide, "instance_id", "left")


def weighted_blend(spark: SparkSession, data_dir: str, w: float = FIXED_WEIGHT, root: str | None = None) -> DataFrame:
    """Blended score w * gbt_numeric + (1 - w) * gbt_categorical of every request having both,
    published under `root`. Logs the mean score and how many requests were left out."""
    rows = _request_scores(spark, data_dir).select("instance_id", EV.blend(F.col(BLEND_A), F.col(BLEND_B), w).alias("predicted_score"))
    path = publish_predictions(rows.where(F.col("predicted_score").isNotNull()), root or work_dir(spark, "weighted_blend"))
    out = spark.read.parquet(path)
    requests = tables.requests(spark, data_dir).agg(F.count_distinct("instance_id")).first()[0]
    log.info("%s: mean score %s, %s requests left out", path, mean_score(out), requests - out.count())
    return out


def average_ensemble(spark: SparkSession, data_dir: str, model: str = KFOLD_MODEL, folds: int = KFOLDS) -> DataFrame:
    """Mean of the fold models' latest scores for ids scored by every fold."""
    rows = latest(spark, data_dir).filter(
        (F.col("model") == model) & F.col("fold").between(0, folds - 1) & F.col("predicted_score").isNotNull()
    )
    agg = rows.groupBy("instance_id").agg(F.count(F.lit(1)).alias("_k"), F.avg("predicted_score").alias("predicted_score"))
    return agg.filter(F.col("_k") == folds).select("instance_id", "predicted_score")


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of raw numeric attributes with purchase, per time split."""
    rows = clean_impressions(spark, data_dir).filter(F.col("is_trade").isNotNull())
    rows = rows.withColumn("split", split_by_time("context_timestamp", time_split())).filter(F.col("split").isNotNull())
    return EV.label_correlation(rows, CORRELATION_FEATURES)


def feature_histogram(spark: SparkSession, data_dir: str, value: str = "shop_score_service") -> DataFrame:
    """Ten-bin distribution of a feature in train, validation and test."""
    lab = clean_impressions(spark, data_dir).filter(F.col("is_trade").isNotNull())
    lab = lab.select(split_by_time("context_timestamp", time_split()).alias("split"), value).filter(F.col("split").isNotNull())
    test = clean_requests(spark, data_dir).select(F.lit("test").alias("split"), value)
    return EV.histogram(lab.unionByName(test), value)


def _anchor_user(clean: DataFrame, instance_id: int | None) -> DataFrame:
    """(user_id) of the drill-down's anchor impression: `instance_id`, or by default the clean
    impression with the smallest id. At most one row."""
    if instance_id is None:
        anchor_id = clean.agg(F.min("instance_id").alias("instance_id"))
        anchor = clean.join(anchor_id, "instance_id")
    else:
        anchor = clean.filter(F.col("instance_id") == F.lit(instance_id))
    return anchor.filter(F.col("user_id").isNotNull()).select("user_id")


def user_timeline(spark: SparkSession, data_dir: str, instance_id: int | None = None) -> DataFrame:
    """Every clean impression of the user behind one instance, in time order."""
    clean = clean_impressions(spark, data_dir)
    rows = clean.join(F.broadcast(_anchor_user(clean, instance_id)), "user_id", "left_semi")
    ranked = global_ordinal(rows, [F.col("context_timestamp").asc(), F.col("instance_id").asc()])
    return ranked.select("ordinal", "instance_id", "context_timestamp", "item_id", "item_brand_id", "item_price_level", "shop_id", "is_trade")


def user_profile_distinct(spark: SparkSession, data_dir: str, instance_id: int | None = None) -> DataFrame:
    """Distinct demographic profiles recorded for the user behind one instance."""
    clean = clean_impressions(spark, data_dir)
    rows = clean.join(F.broadcast(_anchor_user(clean, instance_id)), "user_id", "left_semi")
    return rows.select("user_id", "user_gender_id", "user_age_level", "user_occupation_id").distinct()


def logistic_tree_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of the stored logistic and tree scores per request, with the mean's
    validation log loss in every row. Requests that lack one of the scores are left out."""
    pair = EV.pivot_models(latest(spark, data_dir), ["logistic", "gbt_categorical"])
    mean = (F.col("logistic") + F.col("gbt_categorical")) / 2
    means = pair.select("instance_id", mean.alias("predicted_score")).where("predicted_score IS NOT NULL")
    val = labels(spark, data_dir).where("split = 'val' AND is_trade IN (0, 1)").join(means, "instance_id")
    # A single row.
    loss = val.agg(F.avg(EV.row_log_loss(F.col("is_trade"), F.col("predicted_score"))).alias("val_loss"))
    requests = tables.requests(spark, data_dir).select("instance_id").distinct()
    return means.join(requests, "instance_id").join(F.broadcast(loss), how="cross").select("instance_id", "predicted_score", "val_loss")

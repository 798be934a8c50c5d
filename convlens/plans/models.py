"""Conversion model jobs: inputs, logistic and boosted-tree models, folds and scoring.

Train rows are the clean labelled impressions from the training start to the validation
start, validation rows those up to the validation end, and every clean request is scored.
Each job returns one purchase probability per request and logs its losses.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.functions import matching as M
from convlens.operators import cleaning as CL
from convlens.operators import encoding as EN
from convlens.operators import learners as L
from convlens.plans.context import clean_impressions, clean_requests, with_derived_keys
from convlens.plans.preparation import fold_of, raw_union, rolling_split
from convlens.schema import TRAIN_START, VAL_END, VAL_START
from convlens.session import work_dir
from convlens.sources.outputs import publish_predictions, write_report, written

log = logging.getLogger(__name__)

# Raw numeric attributes (level codes rebased), the hour, and the query-item match features.
NUMERIC_FEATURES = [
    "item_price_level",
    "item_sales_level",
    "item_collected_level",
    "item_pv_level",
    "user_gender_id",
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "context_page_id",
    "shop_review_num_level",
    "shop_review_positive_rate",
    "shop_star_level",
    "shop_score_service",
    "shop_score_delivery",
    "shop_score_description",
    "hour",
    "item_match_level",
    "prop_match_num",
    "prop_match_rate",
    "item_caterank_in_predict",
]
CATEGORICAL_FEATURES = ["user_gender_id", "user_occupation_id", "item_city_id", "predict_major_cate", "item_major_cate", "item_second_cate"]

# Boosting presets of the two blended models, the one-hot model and the fold models.
GBT_CATEGORICAL = L.BoostingPreset(learning_rate=0.017, row_sample=0.7, column_sample="0.35")
GBT_NUMERIC = L.BoostingPreset(learning_rate=0.02, row_sample=0.5, column_sample="0.7")
GBT_ONE_HOT = L.BoostingPreset(learning_rate=0.01, patience=50, trees_per_step=50, column_sample="0.35")
GBT_KFOLD = L.BoostingPreset(learning_rate=0.02, max_rounds=120, row_sample=0.7, column_sample="0.5")
# One-hot values in fewer training rows than this share count as rare in the tree model.
RARE_SHARE = 0.01


def with_model_features(rows: DataFrame) -> DataFrame:
    """Clean log rows with rebased level codes, hour, category keys and query-item match features."""
    rows = with_derived_keys(rows.transform(CL.rebase))
    num, rate = M.property_match("item_category_list", "item_property_list", "predict_category_property")
    return rows.withColumns(
        {
            "item_match_level": M.match_level("item_category_list", "item_property_list", "predict_category_property"),
            "prop_match_num": num,
            "prop_match_rate": rate,
            "item_caterank_in_predict": M.category_rank("item_category_list", "predict_category_property"),
        }
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with split (train, val, test), label, rebased attributes, hour, match
    features and the raw categorical keys."""
    rows = rolling_split(clean_impressions(spark, data_dir), clean_requests(spark, data_dir))
    return with_model_features(rows).select("instance_id", "split", "is_trade", *dict.fromkeys(NUMERIC_FEATURES + CATEGORICAL_FEATURES))


def _splits(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (df.filter(F.col("split") == "train"), df.filter(F.col("split") == "val"), df.filter(F.col("split") == "test"))


def _scores(model: PipelineModel, test: DataFrame) -> DataFrame:
    return L.probability(model, test).select("instance_id", "predicted_score")


def _report(name: str, model: PipelineModel, train: DataFrame, val: DataFrame, report: L.FitReport | None = None) -> L.FitReport:
    report = report or L.FitReport()
    losses = L.split_losses(L.probability(model, train.unionByName(val)))
    report.train_loss, report.val_loss = losses.get("train"), losses.get("val")
    log.info("%s: train log loss %s, validation log loss %s, rounds %s", name, report.train_loss, report.val_loss, report.best_round)
    return report


# Logistic regression on standardised numeric attributes. Missing values are 0 before
# standardising, which puts a missing shop score (scores lie near 1) many deviations below the
# mean; the missing flags let the model take that back.


def train_logistic_dense(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, L.FitReport, DataFrame]:
    rows = written(model_inputs(spark, data_dir), work_dir(spark, "model_inputs"))
    train, val, test = _splits(rows)
    flags = L.missing_flags_stage(NUMERIC_FEATURES)
    # A flag that never changes in training standardises to 0 and so has no effect.
    inputs = NUMERIC_FEATURES + [f"{c}_missing" for c in NUMERIC_FEATURES]
    params = EN.fit_standardizer(flags.transform(train), inputs)
    model = L.fit_logistic(train, [flags, L.standardizer_stage(params), L.assembler([f"z_{c}" for c in inputs])])
    return model, _report("logistic_dense", model, train, val), test


def logistic_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on standardised numeric attributes; scores every request."""
    model, _, test = train_logistic_dense(spark, data_dir)
    return _scores(model, test)


# Boosted trees on numeric attributes, with or without categorical inputs.


def fit_trees(rows: DataFrame, numeric: list[str], categorical: list[str], preset: L.BoostingPreset) -> tuple[PipelineModel, L.FitReport, list[str]]:
    """Boosted trees on raw rows with a split column; returns the model, its report and the names of
    its inputs. Categorical attributes enter as conversion rates learnt by the model's own stages."""
    train, val, _ = _splits(rows)
    names = [*(c for c in numeric if c not in categorical), *(f"{c}_rate" for c in categorical)]
    inputs = [L.fill_stage(names), L.assembler(names)]
    if not categorical:
        return *L.fit_boosted(train, val, inputs, preset), names
    rates, rated = L.fit_category_rates(train, categorical)
    model, report = L.fit_boosted(rated, PipelineModel(stages=rates).transform(val), inputs, preset)
    return PipelineModel(stages=[*rates, *model.stages]), report, names


def train_gbt(spark: SparkSession, data_dir: str, preset: L.BoostingPreset, categorical: bool) -> tuple[PipelineModel, L.FitReport, DataFrame, list[str]]:
    rows = written(model_inputs(spark, data_dir), work_dir(spark, "model_inputs"))
    model, report, names = fit_trees(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES if categorical else [], preset)
    train, val, test = _splits(rows)
    return model, _report("gbt_categorical" if categorical else "gbt_numeric", model, train, val, report), test, names


def _save(model: PipelineModel, spark: SparkSession, name: str, path: str | None) -> str:
    path = path or work_dir(spark, f"models/{name}")
    model.write().save(path)
    return path


def gbt_categorical(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Boosted trees (depth 6, rate 0.017) with categorical user and category inputs. The model
    is saved with its chosen round, its split counts as a CSV report beside it."""
    model, _, test, names = train_gbt(spark, data_dir, GBT_CATEGORICAL, categorical=True)
    path = _save(model, spark, "gbt_categorical", model_path)
    write_report(L.split_counts(spark, model, path, names), f"{path}-split-counts", [F.desc("splits"), "feature"])
    return _scores(model, test)


def gbt_numeric(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Boosted trees with all inputs numeric, row sample 0.5 and column sample 0.7."""
    model, _, test, _ = train_gbt(spark, data_dir, GBT_NUMERIC, categorical=False)
    _save(model, spark, "gbt_numeric", model_path)
    return _scores(model, test)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, splits) of the categorical boosted-tree model, most used first."""
    model, _, _, names = train_gbt(spark, data_dir, GBT_CATEGORICAL, categorical=True)
    path = _save(model, spark, "feature_importance", None)
    return L.split_counts(spark, model, path, names)


def early_stopping(spark: SparkSession, data_dir: str, preset: L.BoostingPreset = GBT_NUMERIC) -> DataFrame:
    """(round, val_loss, kept): validation log loss after each step of boosting, those after the
    best round included, and the rounds that the model keeps."""
    rows = written(model_inputs(spark, data_dir), work_dir(spark, "model_inputs"))
    _, report, _ = fit_trees(rows, NUMERIC_FEATURES, [], preset)
    data = [(r, float(loss), r <= report.best_round) for r, loss in report.round_losses]
    return spark.createDataFrame(data, "round int, val_loss double, kept boolean")


# Models on one-hot encoded attributes.

ONE_HOT_EXCLUDE = {"row_id", "instance_id", "is_trade", "context_timestamp", "log_file", "line_no", "split", "slot"}


def one_hot_rows(rows: DataFrame, drop_lists: bool = False) -> DataFrame:
    """Rows with a `tokens` column: one `column=value` token per attribute, plus the first
    three item categories, properties and predicted categories as attributes of their own.
    `rows` has a unique `row_id`."""
    from convlens.functions import categories as C

    extra = {}
    for i in range(3):
        extra[f"category_{i}"] = C.list_element_or_pad("item_category_list", i)
        extra[f"property_{i}"] = C.list_element_or_pad("item_property_list", i)
        extra[f"predict_category_{i}"] = C.predicted_category_or_pad("predict_category_property", i)
    rows = rows.withColumns(extra)
    skip = set(ONE_HOT_EXCLUDE)
    if drop_lists:
        skip |= {"item_category_list", "item_property_list", "context_id"}
    cols = [c for c in rows.columns if c not in skip]
    return rows.select("row_id", "instance_id", "split", "is_trade", EN.attribute_tokens(cols))


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with a `row_id`, written once. Their own columns take far less room than their tokens."""
    return written(rows.withColumn("row_id", F.monotonically_increasing_id()), work_dir(rows.sparkSession, "one_hot_rows"))


def _one_hot_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_rows(_numbered(rolling_split(clean_impressions(spark, data_dir), clean_requests(spark, data_dir))))


def train_logistic_one_hot(rows: DataFrame) -> tuple[PipelineModel, L.FitReport, DataFrame]:
    """The fitted model, its report and the encoded rows. The model holds one weight per value
    seen in training."""
    encoded = EN.one_hot_vectors(rows, EN.one_hot_positions(rows.filter(F.col("split") == "train")))
    train, val, _ = _splits(encoded)
    model = L.fit_logistic(train, [])
    return model, _report("logistic_one_hot", model, train, val), encoded


def logistic_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on one-hot attributes; values unseen in training encode to nothing."""
    model, _, rows = train_logistic_one_hot(_one_hot_inputs(spark, data_dir))
    return _scores(model, _splits(rows)[2])


def train_gbt_one_hot(rows: DataFrame) -> tuple[PipelineModel, L.FitReport, DataFrame]:
    """The fitted model, its report and the encoded rows."""
    positions = EN.one_hot_positions(rows.filter(F.col("split") == "train"), RARE_SHARE)
    encoded = EN.one_hot_vectors(rows, positions, pool_rare=True)
    train, val, _ = _splits(encoded)
    model, report = L.fit_boosted(train, val, [], GBT_ONE_HOT)
    return model, _report("gbt_one_hot", model, train, val, report), encoded


def gbt_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on one-hot attributes, the rare values of each attribute pooled."""
    model, _, rows = train_gbt_one_hot(_one_hot_inputs(spark, data_dir))
    return _scores(model, _splits(rows)[2])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """(instance_id, split, features): every remaining attribute, ids and scores included,
    one-hot encoded into one sparse vector per clean row."""
    rows = _one_hot_inputs(spark, data_dir)
    return EN.one_hot_vectors(rows, EN.one_hot_positions(rows)).select("instance_id", "split", "features")


# Cross-validated boosted trees.


def kfold_train(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0, model_root: str | None = None) -> DataFrame:
    """One boosted-tree model per fold, trained on the other folds; requests get the mean of
    the fold models' probabilities. Logs held-out and validation loss per fold and on average."""
    inputs = PipelineModel(stages=[L.fill_stage(NUMERIC_FEATURES), L.assembler(NUMERIC_FEATURES)])
    rows = inputs.transform(model_inputs(spark, data_dir)).withColumn("fold", F.when(F.col("split") == "train", fold_of("instance_id", k, seed)))
    rows = written(rows.select("instance_id", "split", "is_trade", "fold", "features"), work_dir(spark, "model_inputs"))
    train, val, test = _splits(rows)
    root = model_root or work_dir(spark, "models/kfold")
    scored = test.select("instance_id", "features")
    fold_losses = []
    for f in range(k):
        model, _ = L.fit_boosted(train.filter(F.col("fold") != f), None, [], GBT_KFOLD)
        model.write().save(f"{root}/fold={f}")
        held = L.split_losses(L.probability(model, train.filter(F.col("fold") == f)))
        on_val = L.split_losses(L.probability(model, val))
        fold_losses.append((held.get("train"), on_val.get("val")))
        scored = L.probability(model, scored, f"_p{f}").select(*scored.columns, f"_p{f}")
    held_mean, val_mean = (sum(x for x in losses if x is not None) / k for losses in zip(*fold_losses))
    log.info("kfold: per fold (held-out, validation) %s; means %s, %s", fold_losses, held_mean, val_mean)
    mean = sum(F.col(f"_p{f}") for f in range(k)) / F.lit(float(k))
    return scored.select("instance_id", mean.alias("predicted_score"))


def batch_score(spark: SparkSession, data_dir: str, model_path: str | None = None, root: str | None = None) -> DataFrame:
    """Train the logistic model, save it, reload it and score every request with the copy,
    checking that the reloaded model gives the same scores. The scores are published under
    `root` with a run stamp."""
    model, _, test = train_logistic_dense(spark, data_dir)
    loaded = PipelineModel.load(_save(model, spark, "batch_score", model_path))
    scores = spark.read.parquet(publish_predictions(_scores(loaded, test), root or work_dir(spark, "batch_score")))
    before = _scores(model, test).withColumnRenamed("predicted_score", "_before")
    diff = scores.join(before, "instance_id").agg(F.max(F.abs(F.col("_before") - F.col("predicted_score")))).first()[0]
    if diff is not None and diff > 1e-12:
        raise RuntimeError(f"reloaded model scores differ by {diff}")
    return scores


def train_one_hot_baseline(spark: SparkSession, data_dir: str) -> tuple[dict[str, float], DataFrame]:
    """Log loss per split of the averaged models, and every row with its averaged score."""
    bounds = {"train": (TRAIN_START, VAL_START), "val": (VAL_START, VAL_END)}
    split = F.when(F.col("is_trade").isNull(), F.lit("test")).otherwise(CL.split_by_time("context_timestamp", bounds))
    raw = raw_union(spark, data_dir).withColumn("split", split).filter(F.col("split").isNotNull())
    rows = one_hot_rows(_numbered(raw), drop_lists=True)
    linear, _, linear_rows = train_logistic_one_hot(rows)
    trees, _, tree_rows = train_gbt_one_hot(rows)
    other = L.probability(trees, tree_rows).select("row_id", F.col("predicted_score").alias("_trees"))
    both = L.probability(linear, linear_rows).join(other, "row_id")
    scored = both.select("instance_id", "split", "is_trade", ((F.col("predicted_score") + F.col("_trees")) / 2).alias("predicted_score"))
    losses = L.split_losses(scored)
    log.info("one_hot_baseline mean of both models: train %s, validation %s", losses.get("train"), losses.get("val"))
    return losses, scored


def one_hot_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline on the logs as delivered (no cleaning, no dedup): one-hot attributes, a
    logistic and a tree model on a time split; each request row gets the mean of both
    probabilities. Logs each model's and the mean's train and validation loss."""
    _, scored = train_one_hot_baseline(spark, data_dir)
    return scored.filter(F.col("split") == "test").select("instance_id", "predicted_score")

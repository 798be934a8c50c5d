"""Jobs that clean, slice, parse and encode the impression and request logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.functions import categories as C
from convlens.functions import matching as M
from convlens.functions import time as TM
from convlens.operators import cleaning as CL
from convlens.operators import encoding as EN
from convlens.operators.history import trailing_window
from convlens.plans.context import clean_impressions, clean_requests, clean_union
from convlens.schema import IMPRESSION_COLUMNS, LEVEL_OFFSETS, TRAIN_START, VAL_END, VAL_START
from convlens.session import work_dir
from convlens.sources import tables

log = logging.getLogger(__name__)

CLEAN_IMPRESSION_COLUMNS = ["log_file", "line_no", *IMPRESSION_COLUMNS, "slot"]
CLEAN_REQUEST_COLUMNS = [
    "instance_id",
    "log_file",
    "line_no",
    "item_id",
    "user_id",
    "shop_id",
    "context_timestamp",
    "item_price_level",
    "predict_category_property",
    "slot",
]

def encoded_columns() -> dict:
    """Columns of the shared code books: the query's leading category, the item's category
    path head and second category (strings), and the city (a number, missing read as 0)."""
    return {
        "predict_major_cate": C.leading_category("predict_category_property"),
        "item_major_cate": C.leading_category("item_category_list"),
        "item_second_cate": C.second_category("item_category_list"),
        "item_city_id": F.coalesce(F.col("item_city_id"), F.lit(0).cast("bigint")),
    }


def raw_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs as delivered, repeats included; requests have a null label."""
    return tables.impressions(spark, data_dir).unionByName(tables.requests(spark, data_dir), allowMissingColumns=True)


def publish_clean_log(delivered: DataFrame, path: str) -> DataFrame:
    """Write the clean rows of a delivered log to `path`, partitioned by slot, and return that
    table. Logs how many repeats were dropped."""
    clean = CL.clean_log(delivered)
    # Few files per slot, while a busy slot is still split over several tasks.
    clean.hint("rebalance", F.col("slot")).write.partitionBy("slot").parquet(path)
    table = delivered.sparkSession.read.schema(clean.schema).parquet(path)
    rows, kept = delivered.count(), table.count()
    log.info("%s: %s delivered rows, %s kept, %s repeats dropped", path, rows, kept, rows - kept)
    return table


def clean_impression_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The cleaned labelled log as a table: -1 read as null, the first delivery of each
    impression, and its half-day slot."""
    table = publish_clean_log(tables.impressions(spark, data_dir), path or work_dir(spark, "clean_impression_log"))
    return table.select(*CLEAN_IMPRESSION_COLUMNS)


def clean_request_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The cleaned requests to score, one row per request. The written table holds every
    column, the result the main ones."""
    table = publish_clean_log(tables.requests(spark, data_dir), path or work_dir(spark, "clean_request_log"))
    return table.select(*CLEAN_REQUEST_COLUMNS)


def rebase_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, page and shop level codes as small integers."""
    return clean_union(spark, data_dir).transform(CL.rebase).select("instance_id", *LEVEL_OFFSETS)


def shop_total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted shop quality: service, delivery and description combined."""
    return clean_union(spark, data_dir).select("instance_id", CL.weighted_sum().alias("shop_score_total"))


def page_depth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the ad showed on results page 1, within 4, or within 8."""
    rows = clean_union(spark, data_dir).transform(CL.rebase)
    return rows.select("instance_id", *[c.alias(n) for n, c in CL.threshold_flags("context_page_id", [1, 4, 8], "context_page_id").items()])


def half_day_slices(spark: SparkSession, data_dir: str, start: int = TRAIN_START) -> DataFrame:
    """Slot, UTC date and half of each clean row timed from `start` on."""
    rows = clean_union(spark, data_dir).filter(F.col("context_timestamp") >= F.lit(start))
    return rows.select(
        "instance_id", "slot", TM.utc_date("context_timestamp").alias("day"), TM.half_of_day("context_timestamp").alias("half")
    )


def time_range_split(spark: SparkSession, data_dir: str, start: int = TRAIN_START, cut: int = VAL_START) -> DataFrame:
    """Delivered impressions as train (start < t <= cut) or val (t > cut); earlier rows dropped."""
    split = CL.split_by_time("context_timestamp", {"train": (start, cut), "val": (cut, None)}, inclusive_end=True)
    rows = tables.impressions(spark, data_dir).select("log_file", "line_no", "instance_id", split.alias("split"))
    return rows.filter(F.col("split").isNotNull())


def rolling_split(labelled: DataFrame, unlabelled: DataFrame, train_start: int = TRAIN_START, val_start: int = VAL_START, val_end: int = VAL_END) -> DataFrame:
    """Rows of the clean logs labelled train, val (labelled, by time) or test (unlabelled)."""
    split = CL.split_by_time("context_timestamp", {"train": (train_start, val_start), "val": (val_start, val_end)})
    lab = labelled.filter(F.col("is_trade").isNotNull()).withColumn("split", split).filter(F.col("split").isNotNull())
    test = unlabelled.withColumn("split", F.lit("test")).withColumn("is_trade", F.lit(None).cast("int"))
    return lab.unionByName(test, allowMissingColumns=True)


def rolling_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean impression and request as train, val or test by its time."""
    rows = rolling_split(clean_impressions(spark, data_dir), clean_requests(spark, data_dir))
    return rows.select("instance_id", "slot", "split", "is_trade")


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of day and day of month of each clean row."""
    return clean_union(spark, data_dir).select(
        "instance_id", TM.hour_of("context_timestamp").alias("context_time"), TM.day_of_month("context_timestamp").alias("context_day")
    )


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable UTC time of every delivered row."""
    return raw_union(spark, data_dir).select("log_file", "line_no", "instance_id", TM.utc_datetime_text("context_timestamp").alias("time"))


FILL_COLUMNS = [c for c in IMPRESSION_COLUMNS if c not in ("instance_id", "is_trade", "item_category_list", "item_property_list", "predict_category_property")]


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric attributes with missing values as 0, as a linear model needs them."""
    rows = clean_union(spark, data_dir).transform(lambda d: CL.fill_missing(d, FILL_COLUMNS, 0))
    return rows.select("instance_id", *FILL_COLUMNS)


def trailing_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot holding a clean row, paired with the labelled rows of its 4 preceding slots."""
    targets = clean_union(spark, data_dir)
    history = clean_impressions(spark, data_dir).filter(F.col("is_trade").isNotNull()).select("slot", "instance_id", "is_trade")
    return trailing_window(history, targets.select("slot")).select("target_slot", "instance_id", "slot", "is_trade")


def category_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query's leading category, the item's category path head and second category."""
    return clean_union(spark, data_dir).select(
        "instance_id",
        C.leading_category("predict_category_property").alias("predict_major_cate"),
        C.leading_category("item_category_list").alias("item_major_cate"),
        C.second_category("item_category_list").alias("item_second_cate"),
    )


def list_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three item categories and properties as columns, padded with a space."""
    return raw_union(spark, data_dir).select(
        "log_file",
        "line_no",
        "instance_id",
        *[C.list_element_or_pad("item_category_list", i).alias(f"category_{i}") for i in range(3)],
        *[C.list_element_or_pad("item_property_list", i).alias(f"property_{i}") for i in range(3)],
    )


def predicted_category_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the query's first three predicted entries, padded with a space."""
    return raw_union(spark, data_dir).select(
        "log_file",
        "line_no",
        "instance_id",
        *[C.predicted_category_or_pad("predict_category_property", i).alias(f"predict_category_{i}") for i in range(3)],
    )


def item_caterank_in_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the item's second category among the query's predicted categories."""
    return clean_union(spark, data_dir).select(
        "instance_id", M.category_rank("item_category_list", "predict_category_property").alias("item_caterank_in_predict")
    )


def query_property_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many item properties the query predicts, and their share of the predicted ones."""
    num, rate = M.property_match("item_category_list", "item_property_list", "predict_category_property")
    return clean_union(spark, data_dir).select("instance_id", num.alias("prop_match_num"), rate.alias("prop_match_rate"))


def item_match_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-weighted match of the query's predicted categories and properties to the item."""
    level = M.match_level("item_category_list", "item_property_list", "predict_category_property")
    return clean_union(spark, data_dir).select("instance_id", level.alias("item_match_level"))


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code books shared by labelled and unlabelled rows."""
    return EN.vocabulary(clean_union(spark, data_dir), encoded_columns()).select("column_name", "value", "code")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of every clean row replaced by their shared codes."""
    rows = clean_union(spark, data_dir)
    cols = encoded_columns()
    vocab = EN.vocabulary(rows, cols)
    coded = EN.encode_with(rows.select("instance_id", "predict_category_property", "item_category_list", "item_city_id"), vocab, cols, suffix="_code")
    return coded.select("instance_id", *[F.col(f"{c}_code").alias(c) for c in cols])


ZSCORE_COLUMNS = ["item_price_level", "item_sales_level", "item_pv_level", "shop_review_positive_rate", "shop_score_service", "context_page_id"]


def zscore_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric attributes standardised with the training rows' mean and population deviation."""
    rows = clean_union(spark, data_dir)
    fit = rows.filter(
        F.col("is_trade").isNotNull() & (F.col("context_timestamp") >= TRAIN_START) & (F.col("context_timestamp") < VAL_START)
    )
    params = EN.fit_standardizer(fit, ZSCORE_COLUMNS)
    return rows.transform(lambda d: EN.standardize(d, params)).select("instance_id", *ZSCORE_COLUMNS)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Fold of each clean training impression by a seeded hash of its id."""
    rows = clean_impressions(spark, data_dir).filter(
        F.col("is_trade").isNotNull() & (F.col("context_timestamp") >= TRAIN_START) & (F.col("context_timestamp") < VAL_START)
    )
    return rows.select("instance_id", fold_of("instance_id", k, seed).alias("fold"))


def fold_of(id_col: str, k: int = 5, seed: int = 0):
    """(first eight hex digits of md5('<id>:<seed>') as an integer) mod k."""
    digest = F.md5(F.concat(F.col(id_col).cast("string"), F.lit(f":{seed}")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")

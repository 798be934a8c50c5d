"""The cleaned inputs every feature job starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.functions.categories import leading_category, second_category
from convlens.functions.time import hour_of
from convlens.operators.cleaning import clean_log
from convlens.sources import tables


def with_derived_keys(df: DataFrame) -> DataFrame:
    """Add the grouping keys derived from strings and time: hour and the category fields."""
    return df.withColumns(
        {
            "hour": hour_of("context_timestamp"),
            "item_second_cate": second_category("item_category_list"),
            "predict_major_cate": leading_category("predict_category_property"),
            "item_major_cate": leading_category("item_category_list"),
        }
    )


@dataclass(frozen=True)
class LogInputs:
    """`targets`: every clean impression and request, which receive features.
    `history`: the clean labelled impressions, which feed the statistics."""

    targets: DataFrame
    history: DataFrame


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_log(tables.impressions(spark, data_dir))


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_log(tables.requests(spark, data_dir))


def clean_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean impressions and clean requests in one frame; requests carry a null label.

    Each input is deduplicated on its own, as each is delivered on its own.
    """
    return clean_impressions(spark, data_dir).unionByName(clean_requests(spark, data_dir), allowMissingColumns=True)


def inputs_from(targets: DataFrame) -> LogInputs:
    targets = with_derived_keys(targets) if "hour" not in targets.columns else targets
    return LogInputs(targets=targets, history=targets.filter(F.col("is_trade").isNotNull()))


def load_inputs(spark: SparkSession, data_dir: str) -> LogInputs:
    return inputs_from(clean_union(spark, data_dir))

"""Checks of a running model: are its probabilities right, and do its inputs still look like the training rows?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convlens.operators.ordering import global_ordinal
from convlens.plans.context import clean_impressions, clean_requests
from convlens.plans.preparation import rolling_split
from convlens.plans.scoring import latest
from convlens.session import work_dir
from convlens.sources.outputs import written

# Attributes whose values have an order, and those whose values are only equal or not.
ORDERED_ATTRIBUTES = [
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level", "user_age_level", "user_star_level", "context_page_id",
    "shop_review_num_level", "shop_review_positive_rate", "shop_star_level", "shop_score_service", "shop_score_delivery", "shop_score_description",
]
NOMINAL_ATTRIBUTES = ["item_id", "item_brand_id", "item_city_id", "shop_id", "user_gender_id", "user_occupation_id"]


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and real conversion rate of each model and fold, by tenths of its scored impressions.

    The pairs are numbered over one range partitioning of all groups, so a model with very many
    scores is cut exactly without meeting in one task.
    """
    labels = clean_impressions(spark, data_dir).where("is_trade IN (0, 1)").select("instance_id", "is_trade")
    pairs = latest(spark, data_dir).where("predicted_score IS NOT NULL").join(labels, "instance_id")
    pairs = pairs.select("model", "fold", "predicted_score", "instance_id", "is_trade")
    numbered = global_ordinal(pairs, [F.col(c) for c in ("model", "fold", "predicted_score", "instance_id")])
    # One row per model and fold.
    groups = numbered.groupBy(F.col("model").alias("m"), F.col("fold").alias("f")).agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("n"))
    same = F.col("model").eqNullSafe(F.col("m")) & F.col("fold").eqNullSafe(F.col("f"))
    decile = F.expr("CAST(1 + (10 * (ordinal - first)) DIV n AS INT)")
    cut = numbered.join(F.broadcast(groups), same).withColumn("decile", decile)
    return cut.groupBy("model", "fold", "decile").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("predicted_score").alias("min_score"),
        F.max("predicted_score").alias("max_score"),
        F.avg("predicted_score").alias("mean_score"),
        F.avg("is_trade").alias("trade_rate"),
    )


def running_totals(df: DataFrame, group: str, value: str, sums: list[str]) -> DataFrame:
    """Replace each column of `sums` by its total up to and including the row's `value`, per group.

    `df` has one row per group and value. Rows are range-partitioned and added up within their
    partition; the totals of the partitions before, one row per partition and group, are put on top.
    """
    spark = df.sparkSession
    dealt = written(df.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()), work_dir(spark, "running_totals"))
    inside = Window.partitionBy("_part", group).orderBy(value)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("_part", group).agg(*(F.sum(c).alias(f"_{c}") for c in sums))
    parts = parts.select("_part", group, *(F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in sums))
    added = dealt.withColumns({c: F.sum(c).over(inside) for c in sums}).join(F.broadcast(parts), ["_part", group])
    return added.withColumns({c: F.col(c) + F.col(f"_{c}") for c in sums}).select(df.columns)


def distribution_shift(rows: DataFrame, ordered: list[str], nominal: list[str], base: str, others: list[str], split: str = "split") -> DataFrame:
    """How far each attribute's distribution in `others` lies from the one in split `base`.

    For `ordered` attributes the distance is the largest difference between the two shares of
    values up to any x, for `nominal` ones half the summed difference of all values' shares.
    Only counts per attribute and value are compared, so a value that fills most rows costs as little
    as a rare one. Returns attribute, split, train_null_share, null_share and distance.
    """
    splits = [base, *others]
    values = [F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("level"), F.lit(None).cast("bigint").alias("id")) for c in ordered]
    values += [F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("double").alias("level"), F.col(c).cast("bigint").alias("id")) for c in nominal]
    long = rows.select(split, F.explode(F.array(*values)).alias("v")).select(split, "v.*")
    counts = long.groupBy("attribute", "level", "id").agg(*(F.count(F.when(F.col(split) == s, 1)).alias(s) for s in splits))
    counts = written(counts, work_dir(rows.sparkSession, "value_counts"))
    known, missing = F.coalesce("level", "id").isNotNull(), F.coalesce("level", "id").isNull()
    # One row per attribute.
    sizes = counts.groupBy("attribute").agg(
        *(F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"{s}_known") for s in splits), *(F.sum(F.when(missing, F.col(s)).otherwise(0)).alias(f"{s}_null") for s in splits)
    )

    def apart(s: str) -> F.Column:
        return F.abs(F.try_divide(F.col(base), F.col(f"{base}_known")) - F.try_divide(F.col(s), F.col(f"{s}_known")))

    steps = running_totals(counts.where("level IS NOT NULL").drop("id"), "attribute", "level", splits).join(F.broadcast(sizes), "attribute")
    single = counts.where("id IS NOT NULL").join(F.broadcast(sizes), "attribute")
    far = steps.groupBy("attribute").agg(*(F.max(apart(s)).alias(f"{s}_distance") for s in others))
    far = far.unionByName(single.groupBy("attribute").agg(*((F.sum(apart(s)) / 2).alias(f"{s}_distance") for s in others)))

    def null_share(s: str) -> F.Column:
        return F.try_divide(F.col(f"{s}_null"), F.col(f"{s}_null") + F.col(f"{s}_known"))

    result = [F.struct(F.lit(s).alias("split"), null_share(base).alias("train_null_share"), null_share(s).alias("null_share"), F.col(f"{s}_distance").alias("distance")) for s in others]
    return sizes.join(far, "attribute", "left").select("attribute", F.explode(F.array(*result)).alias("r")).select("attribute", "r.*")


def attribute_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each raw attribute in validation rows and requests from the training rows."""
    rows = rolling_split(clean_impressions(spark, data_dir), clean_requests(spark, data_dir))
    return distribution_shift(rows, ORDERED_ATTRIBUTES, NOMINAL_ATTRIBUTES, "train", ["val", "test"])

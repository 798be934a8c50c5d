"""Per-impression features over trailing history and the impression's own half-day.

Every builder takes `LogInputs` and returns a narrow frame keyed by `instance_id`, one row
per target row. The builders only project the keys they need from the targets, so the
wide feature table can join them all on `instance_id` (see `feature_table`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convlens.operators import history as H
from convlens.operators import slices as S
from convlens.operators.lookup import attach
from convlens.plans.context import LogInputs, load_inputs
from convlens.schema import HISTORY_SLOTS, SHOP_SCORES

# Keys and column prefixes of the conversion statistics.
CONVERSION_KEYS = {
    "item": "item_id",
    "item_brand": "item_brand_id",
    "item_cate": "item_second_cate",
    "shop": "shop_id",
    "user_gender": "user_gender_id",
    "user_occupation": "user_occupation_id",
    "user_age": "user_age_level",
    "time": "hour",
}

# Entities of the visit sequences and their column prefixes.
SEQUENCE_ENTITIES = {
    "today_user_view_shop": "shop_id",
    "today_user_view_item": "item_id",
    "today_user_view_brand": "item_brand_id",
    "today_user_view_cate": "predict_major_cate",
    "today_user_view_item_cate": "item_major_cate",
    "today_user_view_keyword": "predict_category_property",
}


def _attach(inp: LogInputs, stats: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    rows = inp.targets.select("instance_id", "slot", *keys, *extra)
    return attach(rows, stats, ["slot", *keys])


def _conversion_columns(prefix: str) -> list[Column]:
    return [
        F.col(f"{prefix}_trade_num"),
        F.col(f"{prefix}_not_trade_num"),
        F.col(f"{prefix}_view_num"),
        H.smoothed_rate(f"{prefix}_trade_num", f"{prefix}_view_num").alias(f"{prefix}_trade_rate"),
    ]


def conversion_features(inp: LogInputs, prefix: str) -> DataFrame:
    key = CONVERSION_KEYS[prefix]
    stats = H.conversion_stats(inp.history, [key], prefix)
    return _attach(inp, stats, [key]).select("instance_id", *_conversion_columns(prefix))


def item_trade_share_features(inp: LogInputs) -> DataFrame:
    item = H.trade_sums(inp.history, ["item_id"], "_item")
    cate = H.trade_sums(inp.history, ["item_second_cate"], "_cate")
    brand = H.trade_sums(inp.history, ["item_brand_id"], "_brand")
    rows = inp.targets.select("instance_id", "slot", "item_id", "item_second_cate", "item_brand_id")
    for stats, key in ((item, "item_id"), (cate, "item_second_cate"), (brand, "item_brand_id")):
        rows = attach(rows, stats, ["slot", key])
    return rows.select(
        "instance_id",
        (F.col("_item").cast("double") / (F.lit(1.0) + F.col("_cate"))).alias("item_pct_in_cate"),
        (F.col("_item").cast("double") / (F.lit(1.0) + F.col("_brand"))).alias("item_pct_in_brand"),
    )


def brand_affinity_features(inp: LogInputs, segment: str, prefix: str) -> DataFrame:
    """Purchases of the brand by the row's segment, and their share of the brand's purchases."""
    pair = H.trade_sums(inp.history, ["item_brand_id", segment], "_pair")
    brand = H.trade_sums(inp.history, ["item_brand_id"], "_brand")
    rows = inp.targets.select("instance_id", "slot", "item_brand_id", segment)
    rows = attach(attach(rows, pair, ["slot", "item_brand_id", segment]), brand, ["slot", "item_brand_id"])
    num = F.coalesce(F.col("_pair"), F.lit(0).cast("bigint"))
    return rows.select(
        "instance_id",
        num.alias(f"{prefix}_trade_num"),
        F.coalesce(num.cast("double") / (F.lit(1.0) + F.col("_brand")), F.lit(0.0)).alias(f"{prefix}_rate"),
    )


# Grouping keys of the price profiles and their column prefixes.
PROFILE_KEYS = {
    "brand_price_level": "item_brand_id",
    "cate_price_level": "item_second_cate",
    "user_age_view_price_level": "user_age_level",
}


def price_profile_features(inp: LogInputs, prefix: str) -> DataFrame:
    key = PROFILE_KEYS[prefix]
    stats = H.value_profile(inp.history, [key], "item_price_level", prefix)
    cols = [f"{prefix}_{s}" for s in ("avg", "min", "max", "std", "median", "mode")]
    return _attach(inp, stats, [key]).select("instance_id", *cols)


def brand_price_median_approx_features(inp: LogInputs) -> DataFrame:
    stats = H.approx_median(inp.history, ["item_brand_id"], "item_price_level", "brand_price_level_median_approx")
    return _attach(inp, stats, ["item_brand_id"]).select("instance_id", "brand_price_level_median_approx")


def shop_slice_price_features(inp: LogInputs) -> DataFrame:
    stats = S.slice_mean(inp.targets, ["shop_id"], "item_price_level", "shop_price_level_avg")
    return _attach(inp, stats, ["shop_id"]).select("instance_id", "shop_price_level_avg")


def _group_mean(inp: LogInputs, key: str, out: str, same_slot: bool = False) -> DataFrame:
    if same_slot:
        return S.slice_mean(inp.targets, [key], "item_price_level", out)
    stats = H.value_means(inp.history, [key], ["item_price_level"])
    return stats.withColumnRenamed("item_price_level_past", out)


def price_above_features(inp: LogInputs) -> DataFrame:
    """Price minus group average, and that over the average, for brand, category, shop and
    the age group. The age-group value subtracts the average from itself, as the feature
    set defines it, so it is 0 wherever the average exists."""
    rows = inp.targets.select("instance_id", "slot", "item_price_level", "item_brand_id", "item_second_cate", "shop_id", "user_age_level")
    for key, out in (("item_brand_id", "_brand"), ("item_second_cate", "_cate"), ("shop_id", "_shop"), ("user_age_level", "_age")):
        rows = attach(rows, _group_mean(inp, key, out, same_slot=out == "_shop"), ["slot", key])
    price = F.col("item_price_level").cast("double")
    out = [F.col("instance_id")]
    for name, mean in (("brand", "_brand"), ("cate", "_cate"), ("shop", "_shop")):
        value = price - F.col(mean)
        out += [value.alias(f"above_{name}_price_level_avg_value"), F.try_divide(value, F.col(mean)).alias(f"above_{name}_price_level_avg_rate")]
    same = F.col("_age") - F.col("_age")
    out += [same.alias("above_user_view_price_level_avg_value"), F.try_divide(same, F.col("_age")).alias("above_user_view_price_level_avg_rate")]
    return rows.select(*out)


def shop_score_drift_features(inp: LogInputs) -> DataFrame:
    """Percent change of each shop score against its mean over the shop's history; 0 when
    anything is missing or the mean is 0."""
    stats = H.value_means(inp.history, ["shop_id"], SHOP_SCORES)
    rows = _attach(inp, stats, ["shop_id"], extra=SHOP_SCORES)
    return rows.select(
        "instance_id",
        *[
            F.coalesce(
                F.try_divide(F.lit(100.0) * (F.col(s) - F.col(f"{s}_past")), F.col(f"{s}_past")),
                F.lit(0.0),
            ).alias(f"{s}_inc")
            for s in SHOP_SCORES
        ],
    )


def user_history_view_features(inp: LogInputs) -> DataFrame:
    rows = inp.targets.select("instance_id", "slot", "user_id", "item_id", "item_second_cate", "item_brand_id")
    for key, out in (("item_id", "user_view_item_num"), ("item_second_cate", "user_view_cate_num"), ("item_brand_id", "user_view_brand_num")):
        rows = attach(rows, H.history_count(inp.history, ["user_id", key], out), ["slot", "user_id", key])
    return rows.select("instance_id", "user_view_item_num", "user_view_cate_num", "user_view_brand_num")


def slice_view_features(inp: LogInputs) -> DataFrame:
    rows = inp.targets.select("instance_id", "slot", "shop_id", "item_id")
    rows = attach(rows, S.slice_count(inp.targets, ["shop_id"], "today_shop_view_num"), ["slot", "shop_id"])
    rows = attach(rows, S.slice_count(inp.targets, ["item_id"], "today_item_view_num"), ["slot", "item_id"])
    return rows.select("instance_id", "today_shop_view_num", "today_item_view_num")


def hourly_query_features(inp: LogInputs) -> DataFrame:
    rows = inp.targets.select("instance_id", "slot", "hour", "user_id", "item_id", "shop_id", "item_second_cate")
    names = {"user_id": "user", "item_id": "item", "shop_id": "shop", "item_second_cate": "cate"}
    for key, name in names.items():
        out = f"today_{name}_query_hour"
        rows = attach(rows, S.slice_count(inp.targets, ["hour", key], out), ["slot", "hour", key])
    return rows.select("instance_id", *[f"today_{n}_query_hour" for n in names.values()])


def _item_trade_num(inp: LogInputs) -> DataFrame:
    stats = H.trade_sums(inp.history, ["item_id"], "item_trade_num")
    return attach(inp.targets.select("instance_id", "slot", "item_id", "item_second_cate", "item_brand_id", "item_price_level"), stats, ["slot", "item_id"])


def item_rank_features(inp: LogInputs, key: str, out: str) -> DataFrame:
    """Dense rank, highest first, of the item's history purchases among the slot's rows of
    the same `key`."""
    rows = _item_trade_num(inp)
    ranks = S.rank_within(rows, [key], "item_trade_num", out)
    return attach(rows, ranks, ["slot", key, "item_trade_num"]).select("instance_id", out)


def item_pricerank_features(inp: LogInputs) -> DataFrame:
    rows = inp.targets.select("instance_id", "slot", "item_second_cate", "item_price_level")
    ranks = S.rank_within(rows, ["item_second_cate"], "item_price_level", "item_pricerank_in_cate")
    return attach(rows, ranks, ["slot", "item_second_cate", "item_price_level"]).select("instance_id", "item_pricerank_in_cate")


def item_rank_group_features(inp: LogInputs) -> DataFrame:
    """The three same-half-day ranks from one frame: the item's history purchases are joined
    once, and each rank table (distinct values per group, small) joins on its own key."""
    base = _item_trade_num(inp)
    rows = base
    for keys, value, out in (
        (["item_second_cate"], "item_trade_num", "item_rank_in_cate"),
        (["item_brand_id"], "item_trade_num", "item_rank_in_brand"),
        (["item_second_cate"], "item_price_level", "item_pricerank_in_cate"),
    ):
        rows = attach(rows, S.rank_within(base, keys, value, out), ["slot", *keys, value])
    return rows.select("instance_id", "item_rank_in_cate", "item_rank_in_brand", "item_pricerank_in_cate")


def sequence_group_features(inp: LogInputs) -> DataFrame:
    """All visit sequences and the user's history counts, with each row moved to its user once.

    The groups of all these windows lie within one user, so they share that one shuffle. None
    holds a group in memory: ranks run along the sorted rows, and a history count is the difference
    of two running counts. The results equal those of the per-feature builders.
    """
    counts = {"item_id": "user_view_item_num", "item_second_cate": "user_view_cate_num", "item_brand_id": "user_view_brand_num"}
    prefixes = {entity: prefix for prefix, entity in SEQUENCE_ENTITIES.items()}
    # The longest keys first: they are dropped once they are done.
    entities = sorted({*prefixes, *counts}, key=lambda e: e != "predict_category_property")
    rows = inp.targets.select("instance_id", "slot", "is_trade", "context_timestamp", "user_id", *entities)
    # Rows without a user have no group; each stands alone, so they don't meet in one task.
    user = ["user_id", "_alone"]
    rows = rows.withColumn("_alone", F.when(F.col("user_id").isNull(), F.col("instance_id"))).repartition(*user)
    for key in entities:
        known = F.col("user_id").isNotNull() & F.col(key).isNotNull() & F.col("slot").isNotNull()
        if key in prefixes:
            visits = Window.partitionBy(*user, key, "slot")
            rows = rows.withColumn("_time", F.dense_rank().over(visits.orderBy("context_timestamp"))).withColumn("_num", F.max("_time").over(visits))
            rows = rows.withColumns({f"{prefixes[key]}_{name}": F.when(known, value) for name, value in S.visit_position("_time", "_num").items()})
        if key in counts:
            before = Window.partitionBy(*user, key).orderBy("slot")
            seen = [F.count("is_trade").over(before.rangeBetween(Window.unboundedPreceding, -back)) for back in (1, HISTORY_SLOTS + 1)]
            rows = rows.withColumn("_seen", seen[0] - seen[1])
            rows = rows.withColumn(counts[key], F.when(known & (F.col("_seen") > 0), F.col("_seen")))
        rows = rows.drop(key, "_time", "_num", "_seen")
    return rows.drop("slot", "is_trade", "context_timestamp", *user)


def sequence_features(inp: LogInputs, prefix: str) -> DataFrame:
    entity = SEQUENCE_ENTITIES[prefix]
    keys = ["user_id", entity]
    rows = inp.targets.select("instance_id", "slot", *keys, "context_timestamp")
    seq = S.visit_sequence(rows, keys, "context_timestamp", prefix)
    cols = [f"{prefix}_{s}" for s in ("rev_time", "time", "num", "pct")]
    return attach(rows, seq, ["slot", *keys, "context_timestamp"]).select("instance_id", *cols)


def keyed_group_features(inp: LogInputs) -> DataFrame:
    """Every feature whose statistics are keyed by the item, its brand or category, the shop
    or a user segment, from one join per statistic key.

    The per-feature builders above each re-key the target rows to their statistic and back
    to instance_id. Here the rows visit each key once: the statistics of one key are merged
    first with a full outer join, at one row per (slot, key), and the rows then take a
    single left join per key. Each of those joins reads two shuffles, so adaptive execution
    can split a hot item's or shop's partition of the rows across tasks, and statistics of
    small keys (gender, occupation, age, hour) are broadcast from their measured size. The
    derived columns (shares, price deviations, score drift, affinities) are plain
    expressions over the joined statistics. The results equal those of the per-feature
    builders.
    """
    hist, targets = inp.history, inp.targets
    brand, cate, age = "item_brand_id", "item_second_cate", "user_age_level"
    rows = targets.select(
        "instance_id", "slot", "item_id", brand, cate, "shop_id", "user_gender_id", "user_occupation_id", age, "hour",
        "item_price_level", *SHOP_SCORES,
    )
    steps = [
        (["item_id"], [H.conversion_stats(hist, ["item_id"], "item"), S.slice_count(targets, ["item_id"], "today_item_view_num")]),
        ([brand], [H.conversion_stats(hist, [brand], "item_brand"), H.value_profile(hist, [brand], "item_price_level", "brand_price_level")]),
        ([cate], [H.conversion_stats(hist, [cate], "item_cate"), H.value_profile(hist, [cate], "item_price_level", "cate_price_level")]),
        (
            ["shop_id"],
            [
                H.conversion_stats(hist, ["shop_id"], "shop"),
                H.value_means(hist, ["shop_id"], SHOP_SCORES),
                S.slice_mean(targets, ["shop_id"], "item_price_level", "shop_price_level_avg"),
                S.slice_count(targets, ["shop_id"], "today_shop_view_num"),
            ],
        ),
        ([age], [H.conversion_stats(hist, [age], "user_age"), H.value_profile(hist, [age], "item_price_level", "user_age_view_price_level")]),
        (["user_gender_id"], [H.conversion_stats(hist, ["user_gender_id"], "user_gender")]),
        (["user_occupation_id"], [H.conversion_stats(hist, ["user_occupation_id"], "user_occupation")]),
        (["hour"], [H.conversion_stats(hist, ["hour"], "time")]),
        ([brand, "user_gender_id"], [H.trade_sums(hist, [brand, "user_gender_id"], "_brand_gender")]),
        ([brand, age], [H.trade_sums(hist, [brand, age], "_brand_age")]),
    ]
    for keys, stats in steps:
        merged = stats[0]
        for frame in stats[1:]:
            merged = merged.join(frame, ["slot", *keys], "full")
        rows = attach(rows, merged, ["slot", *keys])

    price = F.col("item_price_level").cast("double")
    out = [F.col("instance_id")]
    for prefix in CONVERSION_KEYS:
        out += _conversion_columns(prefix)
    out += [
        (F.col("item_trade_num").cast("double") / (F.lit(1.0) + F.col("item_cate_trade_num"))).alias("item_pct_in_cate"),
        (F.col("item_trade_num").cast("double") / (F.lit(1.0) + F.col("item_brand_trade_num"))).alias("item_pct_in_brand"),
    ]
    for prefix in PROFILE_KEYS:
        out += [F.col(f"{prefix}_{s}") for s in ("avg", "min", "max", "std", "median", "mode")]
    for name, mean in (("brand", "brand_price_level_avg"), ("cate", "cate_price_level_avg"), ("shop", "shop_price_level_avg")):
        value = price - F.col(mean)
        out += [value.alias(f"above_{name}_price_level_avg_value"), F.try_divide(value, F.col(mean)).alias(f"above_{name}_price_level_avg_rate")]
    # The age-group deviation subtracts the average from itself, as the feature set defines it.
    same = F.col("user_age_view_price_level_avg") - F.col("user_age_view_price_level_avg")
    out += [
        same.alias("above_user_view_price_level_avg_value"),
        F.try_divide(same, F.col("user_age_view_price_level_avg")).alias("above_user_view_price_level_avg_rate"),
    ]
    out += [
        F.coalesce(F.try_divide(F.lit(100.0) * (F.col(s) - F.col(f"{s}_past")), F.col(f"{s}_past")), F.lit(0.0)).alias(f"{s}_inc")
        for s in SHOP_SCORES
    ]
    out += [F.col("shop_price_level_avg"), F.col("today_shop_view_num"), F.col("today_item_view_num")]
    for pair, prefix in (("_brand_gender", "brand_gender"), ("_brand_age", "brand_age")):
        num = F.coalesce(F.col(pair), F.lit(0).cast("bigint"))
        out += [
            num.alias(f"{prefix}_trade_num"),
            F.coalesce(num.cast("double") / (F.lit(1.0) + F.col("item_brand_trade_num")), F.lit(0.0)).alias(f"{prefix}_rate"),
        ]
    return rows.select(*out)


# Queries over the raw tables in `data_dir`.


def item_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, non-purchases, views and smoothed conversion rate of each impression's item
    over the preceding 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "item")


def brand_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the impression's brand over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "item_brand")


def category_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the item's second-level category over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "item_cate")


def shop_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the shop over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "shop")


def gender_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the user's gender over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "user_gender")


def occupation_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the user's occupation over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "user_occupation")


def age_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the user's age level over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "user_age")


def hour_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts and smoothed rate of the impression's UTC hour over 48 hours."""
    return conversion_features(load_inputs(spark, data_dir), "time")


def item_trade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the category's and the brand's recent purchases that fell on the item."""
    return item_trade_share_features(load_inputs(spark, data_dir))


def brand_gender_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent purchases of the brand by the user's gender, and their share of the brand's."""
    return brand_affinity_features(load_inputs(spark, data_dir), "user_gender_id", "brand_gender")


def brand_age_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent purchases of the brand by the user's age level, and their share of the brand's."""
    return brand_affinity_features(load_inputs(spark, data_dir), "user_age_level", "brand_age")


def brand_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-level profile of the brand's recent views."""
    return price_profile_features(load_inputs(spark, data_dir), "brand_price_level")


def category_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-level profile of recent views of the item's second-level category."""
    return price_profile_features(load_inputs(spark, data_dir), "cate_price_level")


def age_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-level profile of items recently viewed by users of the same age level."""
    return price_profile_features(load_inputs(spark, data_dir), "user_age_view_price_level")


def brand_price_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median price level of the brand's recent views."""
    return brand_price_median_approx_features(load_inputs(spark, data_dir))


def shop_slice_price_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price level of the shop's ads in the same half-day."""
    return shop_slice_price_features(load_inputs(spark, data_dir))


def price_above_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the price level lies above brand, category, shop and age-group averages."""
    return price_above_features(load_inputs(spark, data_dir))


def shop_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each shop score against the shop's recent average."""
    return shop_score_drift_features(load_inputs(spark, data_dir))


def user_history_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the user saw the same item, category and brand in the preceding 48 hours."""
    return user_history_view_features(load_inputs(spark, data_dir))


def slice_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions of the same shop and of the same item within the half-day."""
    return slice_view_features(load_inputs(spark, data_dir))


def hourly_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions in the same half-day and hour for the same user, item, shop and category."""
    return hourly_query_features(load_inputs(spark, data_dir))


def item_rank_in_cate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the item's recent purchases among the category's items in the half-day."""
    return item_rank_features(load_inputs(spark, data_dir), "item_second_cate", "item_rank_in_cate")


def item_rank_in_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the item's recent purchases among the brand's items in the half-day."""
    return item_rank_features(load_inputs(spark, data_dir), "item_brand_id", "item_rank_in_brand")


def item_pricerank_in_cate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the price level within the category in the half-day."""
    return item_pricerank_features(load_inputs(spark, data_dir))


def user_shop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the impression among the user's visits to the shop in the half-day."""
    return sequence_features(load_inputs(spark, data_dir), "today_user_view_shop")


def user_item_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the impression among the user's views of the item in the half-day."""
    return sequence_features(load_inputs(spark, data_dir), "today_user_view_item")


def user_brand_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the impression among the user's views of the brand in the half-day."""
    return sequence_features(load_inputs(spark, data_dir), "today_user_view_brand")


def user_query_category_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position among the user's searches with the same leading predicted category."""
    return sequence_features(load_inputs(spark, data_dir), "today_user_view_cate")


def user_item_category_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position among the user's views of items with the same category path."""
    return sequence_features(load_inputs(spark, data_dir), "today_user_view_item_cate")


def user_keyword_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position among the user's repeats of the same whole search string."""
    return sequence_features(load_inputs(spark, data_dir), "today_user_view_keyword")

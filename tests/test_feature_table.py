"""The feature table: its merged frames equal the per-feature builders they replace, and its
columns equal the single-feature queries on the same rows."""

import pytest
from pyspark.sql import functions as F

from convlens.plans import features as FT
from convlens.plans.context import LogInputs, load_inputs


def test_keyed_frame_equals_per_feature_builders(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        inp = load_inputs(spark, data_dir)
        parts = [FT.conversion_features(inp, p) for p in FT.CONVERSION_KEYS]
        parts += [
            FT.item_trade_share_features(inp),
            *[FT.price_profile_features(inp, p) for p in FT.PROFILE_KEYS],
            FT.price_above_features(inp),
            FT.shop_score_drift_features(inp),
            FT.shop_slice_price_features(inp),
            FT.slice_view_features(inp),
            FT.brand_affinity_features(inp, "user_gender_id", "brand_gender"),
            FT.brand_affinity_features(inp, "user_age_level", "brand_age"),
        ]
        # Materialise the merged frame once, then compare it with each builder's columns.
        merged = FT.keyed_group_features(inp).checkpoint(eager=True)
        assert sorted(merged.columns) == sorted({c for p in parts for c in p.columns})
        assert merged.count() == inp.targets.count()
        for part in parts:
            mine = merged.select(*part.columns)
            assert mine.exceptAll(part).count() == 0, part.columns
            assert part.exceptAll(mine).count() == 0, part.columns


def test_rank_frame_equals_per_rank_builders(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        inp = load_inputs(spark, data_dir)
        parts = [
            FT.item_rank_features(inp, "item_second_cate", "item_rank_in_cate"),
            FT.item_rank_features(inp, "item_brand_id", "item_rank_in_brand"),
            FT.item_pricerank_features(inp),
        ]
        merged = FT.item_rank_group_features(inp).checkpoint(eager=True)
        assert merged.count() == inp.targets.count()
        for part in parts:
            mine = merged.select(*part.columns)
            assert mine.exceptAll(part).count() == 0, part.columns
            assert part.exceptAll(mine).count() == 0, part.columns


def test_sequence_frame_equals_per_entity_builders(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        inp = load_inputs(spark, data_dir)
        merged = FT.sequence_group_features(inp).checkpoint(eager=True)
        assert merged.count() == inp.targets.count()
        for prefix in FT.SEQUENCE_ENTITIES:
            part = FT.sequence_features(inp, prefix)
            mine = merged.select(*part.columns)
            assert mine.exceptAll(part).count() == 0, prefix
            assert part.exceptAll(mine).count() == 0, prefix


def test_user_frame_moves_each_row_once(spark, sf_small):
    inp = load_inputs(spark, sf_small)
    targets = inp.targets.localCheckpoint()
    frame = FT.sequence_group_features(LogInputs(targets, targets.filter("is_trade IS NOT NULL")))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_history_counts_of_the_user_frame(spark):
    # Made-up rows: users 1 and missing, items 5, 6 and missing, a request without a label in slot 3.
    data = [(1, 1, 1, 5), (2, 1, 1, 5), (3, 3, None, 5), (4, 5, 0, 5), (5, 6, 0, 5), (6, 5, 0, 6), (7, 5, 0, None), (8, 11, 0, 5)]
    rows = [(i, slot, label, slot * 43200, user, item) for i, slot, label, item in data for i, user in ((i, 1), (i + 100, None))]
    rows = spark.createDataFrame(rows, "instance_id long, slot long, is_trade int, context_timestamp long, user_id long, item_id long")
    others = {c: F.lit("x") for c in ("item_major_cate", "predict_major_cate", "predict_category_property", "item_second_cate")}
    rows = rows.withColumns({**others, "item_brand_id": F.lit(2), "shop_id": F.lit(3)})
    inp = LogInputs(rows, rows.filter("is_trade IS NOT NULL"))
    got, want = FT.sequence_group_features(inp), FT.user_history_view_features(inp)
    mine = got.select(want.columns)
    assert mine.exceptAll(want).count() == 0 and want.exceptAll(mine).count() == 0
    found = {r.instance_id: r.user_view_item_num for r in got.collect()}
    assert [found[i] for i in range(1, 9)] == [None, None, 2, 2, 1, None, None, None] and {found[i] for i in range(101, 109)} == {None}


# Single-feature queries, each compared with DuckDB SQL elsewhere in the tests, whose columns
# the feature table carries unchanged.
SINGLE_QUERIES = [
    "item_conversion_stats", "brand_conversion_stats", "category_conversion_stats", "shop_conversion_stats",
    "gender_conversion_stats", "occupation_conversion_stats", "age_conversion_stats", "hour_conversion_stats",
    "item_trade_share", "brand_gender_affinity", "brand_age_affinity", "brand_price_profile",
    "category_price_profile", "age_price_profile", "shop_slice_price_avg", "price_above_group_avg",
    "shop_score_drift", "user_history_views", "slice_view_counts", "hourly_query_counts",
    "item_rank_in_cate", "item_rank_in_brand", "item_pricerank_in_cate", "user_shop_sequence",
    "user_item_sequence", "user_brand_sequence", "user_query_category_sequence",
    "user_item_category_sequence", "user_keyword_sequence",
]


# Row-level queries and the columns of theirs that the feature table carries.
ROW_QUERIES = {
    "item_caterank_in_predict": None,
    "query_property_match": None,
    "item_match_level": None,
    "rebase_level_codes": None,
    "shop_total_score": None,
    "label_encode": None,
    "time_parts": ["context_time"],
}

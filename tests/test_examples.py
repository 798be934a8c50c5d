"""Worked examples: query-item matching, the history window and small edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from convlens.functions import matching as M
from convlens.operators import cleaning as CL
from convlens.operators import evaluation as EV
from convlens.plans import features as FT
from convlens.plans.context import inputs_from
from tests.rows import impressions

MATCH_CASES = [
    # categories, prediction, rank, match num, match rate, match level
    ("1;2;3", "2:a,b;9:c", 0, 2, 1.0, 30.0),
    ("1;2;3", "1:a,x;2:a;3:-1", 1, 1, 0.25, 30.0),
    ("1;2;3", "2:a;9:b;2:x,y", 2, 1, 1 / 3, 30.0),
    ("1;2;3", "3:a,a,b,x", None, 2, 0.5, 35.0),
    ("1;2;3", "9:a", None, 0, None, 0.0),
    ("1;2;3", "-1", None, 0, None, 0.0),
    ("1", "-1", 0, 0, None, 0.0),
    ("1;2;3", "2", 0, None, None, 0.0),
    ("1;2;3", None, None, 0, None, 0.0),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9)


def test_query_item_matching(spark):
    rows = spark.createDataFrame(
        [(i, c, "a;b;c", p) for i, (c, p, *_) in enumerate(MATCH_CASES)],
        "i int, item_category_list string, item_property_list string, predict_category_property string",
    )
    num, rate = M.property_match("item_category_list", "item_property_list", "predict_category_property")
    got = rows.select(
        "i",
        M.category_rank("item_category_list", "predict_category_property").alias("rank"),
        num.alias("num"),
        rate.alias("rate"),
        M.match_level("item_category_list", "item_property_list", "predict_category_property").alias("level"),
    ).orderBy("i").collect()
    for row, (_, _, rank, n, r, level) in zip(got, MATCH_CASES):
        assert row["rank"] == rank and row["num"] == n and _close(row["rate"], r) and _close(row["level"], level), (row, rank, n, r, level)


def test_null_property_list_matches_nothing(spark):
    rows = spark.createDataFrame([("1;2", None, "2:a")], "item_category_list string, item_property_list string, predict_category_property string")
    num, rate = M.property_match("item_category_list", "item_property_list", "predict_category_property")
    level = M.match_level("item_category_list", "item_property_list", "predict_category_property")
    assert tuple(rows.select(num, rate, level).first()) == (0, None, 0.0)


HISTORY = [
    # id, slot, second, user, item, brand, price, is_trade
    (1, 3, 43199, 1, 1, 7, 9, 1),
    (2, 4, 0, 1, 1, 7, 1, 1),
    (3, 5, 0, 1, 1, 7, 1, 0),
    (4, 6, 0, 2, 1, 7, 4, 1),
    (5, 7, 0, 2, 2, 7, 4, 0),
    (6, 7, 10, 2, 2, 7, 9, 0),
    (7, 7, 43199, 1, 3, None, 5, 1),
    (8, 8, 0, 1, 1, 7, 5, 1),
    (9, 8, 0, 1, 1, 7, 5, 0),
    (10, 8, 200, 1, 2, 7, 4, 1),
    (11, 8, 300, 1, 3, None, 5, 0),
    (12, 8, 400, 2, 4, 7, 2, 0),
]
EXPECTED = {
    # id: item_trade_num, item_view_num, item_trade_rate, item_rank_in_brand, item_pct_in_brand,
    #     user_view_item_num, brand time, rev_time, num, pct
    8: (2, 3, 0.5, 1, 2 / 3, 2, 1, 2, 2, 1 / 3),
    9: (2, 3, 0.5, 1, 2 / 3, 2, 1, 2, 2, 1 / 3),
    10: (0, 2, 0.0, 2, 0.0, None, 2, 1, 2, 2 / 3),
    11: (1, 1, 0.5, None, None, 1, None, None, None, None),
    12: (None, None, 0.0, None, None, None, 1, 1, 1, 0.5),
}


@pytest.fixture(scope="module")
def history_inputs(spark):
    rows = [
        dict(instance_id=i, slot=s, second=sec, user_id=u, item_id=it, item_brand_id=b, item_price_level=p, is_trade=t, line_no=i + 1)
        for i, s, sec, u, it, b, p, t in HISTORY
    ]
    return inputs_from(impressions(spark, rows).transform(CL.clean_log))


def test_history_window_example(history_inputs):
    inp = history_inputs
    got = (
        FT.conversion_features(inp, "item")
        .join(FT.item_rank_features(inp, "item_brand_id", "item_rank_in_brand"), "instance_id")
        .join(FT.item_trade_share_features(inp), "instance_id")
        .join(FT.user_history_view_features(inp), "instance_id")
        .join(FT.sequence_features(inp, "today_user_view_brand"), "instance_id")
        .filter(F.col("instance_id") >= 8)
        .collect()
    )
    cols = [
        "item_trade_num", "item_view_num", "item_trade_rate", "item_rank_in_brand", "item_pct_in_brand",
        "user_view_item_num", "today_user_view_brand_time", "today_user_view_brand_rev_time",
        "today_user_view_brand_num", "today_user_view_brand_pct",
    ]
    assert len(got) == 5
    for row in got:
        want = EXPECTED[row["instance_id"]]
        for c, w in zip(cols, want):
            assert _close(row[c], w), (row["instance_id"], c, row[c], w)


def test_price_profile_example(history_inputs):
    row = FT.price_profile_features(history_inputs, "brand_price_level").filter(F.col("instance_id") == 8).first()
    assert _close(row["brand_price_level_avg"], 3.8)
    assert row["brand_price_level_min"] == 1 and row["brand_price_level_max"] == 9
    assert math.isclose(row["brand_price_level_std"], 3.271085, rel_tol=1e-6)
    assert _close(row["brand_price_level_median"], 4.0)
    assert _close(row["brand_price_level_mode"], 2.5)


def test_approx_median_is_a_value_near_the_middle(history_inputs):
    row = FT.brand_price_median_approx_features(history_inputs).filter(F.col("instance_id") == 8).first()
    assert row["brand_price_level_median_approx"] == 4


def test_labels_of_the_slot_never_change_its_features(spark):
    rows = [dict(instance_id=i, slot=s, second=sec, user_id=u, item_id=it, item_brand_id=b, item_price_level=p, is_trade=t, line_no=i + 1) for i, s, sec, u, it, b, p, t in HISTORY]
    flipped = [dict(r, is_trade=1 - r["is_trade"]) if r["slot"] >= 8 else r for r in rows]
    a = inputs_from(impressions(spark, rows).transform(CL.clean_log))
    b = inputs_from(impressions(spark, flipped).transform(CL.clean_log))
    for fn in (lambda x: FT.conversion_features(x, "item"), lambda x: FT.price_profile_features(x, "brand_price_level"), FT.user_history_view_features):
        fa = sorted(map(tuple, fn(a).filter("instance_id >= 8").collect()))
        fb = sorted(map(tuple, fn(b).filter("instance_id >= 8").collect()))
        assert fa == fb


def test_sentinels_rebase_and_exact_ids(spark):
    rows = impressions(spark, [dict(shop_star_level=-1), dict(shop_star_level=4999), dict(shop_star_level=5002, item_brand_id=9007199254740993), dict(item_brand_id=-1)])
    got = rows.transform(CL.null_sentinels).transform(CL.rebase).orderBy("instance_id").select("shop_star_level", "item_brand_id").collect()
    assert [r[0] for r in got] == [None, -1, 2, 10]
    assert got[2][1] == 9007199254740993 and got[3][1] is None


def test_first_delivery_follows_file_order(spark):
    rows = impressions(
        spark,
        [dict(instance_id=1, item_price_level=5, line_no=2), dict(instance_id=2, item_price_level=6, line_no=3), dict(instance_id=1, item_price_level=7, line_no=4)],
    )
    # The same impression again in a later file, with a smaller line number.
    later = impressions(spark, [dict(instance_id=1, item_price_level=8, line_no=1, log_file="train-20250102-am-000.txt")])
    got = rows.unionByName(later).transform(CL.first_delivery).orderBy("instance_id").select("instance_id", "item_price_level").collect()
    assert [tuple(r) for r in got] == [(1, 5), (2, 6)]


def test_page_flags(spark):
    rows = impressions(spark, [dict(context_page_id=4001), dict(context_page_id=4005), dict(context_page_id=None)]).transform(CL.rebase)
    flags = CL.threshold_flags("context_page_id", [1, 4, 8], "p")
    got = [tuple(r) for r in rows.orderBy("instance_id").select(*[c.alias(n) for n, c in flags.items()]).collect()]
    assert got == [(True, True, True), (False, False, True), (False, False, False)]


def test_score_drift(spark):
    rows = [dict(slot=4, shop_score_service=0.9, is_trade=0), dict(slot=5, shop_score_service=0.99, is_trade=0), dict(slot=20, shop_score_service=0.99, is_trade=0)]
    inp = inputs_from(impressions(spark, rows).transform(CL.clean_log))
    got = FT.shop_score_drift_features(inp).orderBy("instance_id").select("shop_score_service_inc").collect()
    assert math.isclose(got[1][0], 10.0, rel_tol=1e-9) and got[0][0] == 0.0 and got[2][0] == 0.0


def test_log_loss_and_blend(spark):
    df = spark.createDataFrame([(1, 0.8), (0, 0.4)], "is_trade int, predicted_score double")
    loss = EV.log_loss(df).first()["log_loss"]
    assert math.isclose(loss, 0.366985, rel_tol=1e-5)
    one = spark.createDataFrame([(0.5, 0.25)], "a double, b double")
    assert math.isclose(one.select(EV.blend(F.col("a"), F.col("b"), 0.6)).first()[0], 0.4)


def test_histogram_edges(spark):
    df = spark.createDataFrame([("s", float(v)) for v in range(11)] + [("c", 2.0), ("c", 2.0), ("c", None)], "split string, v double")
    got = {(r["split"], r["bin"]): r["n"] for r in EV.histogram(df, "v").collect()}
    assert got[("s", 9)] == 2 and got[("s", 0)] == 1 and sum(v for (s, _), v in got.items() if s == "s") == 11
    assert got[("c", 0)] == 2 and sum(1 for (s, _) in got if s == "c") == 10

"""Small impression rows built by the tests; every value is made up for the tests."""

from __future__ import annotations

from convlens.schema import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA, SLOT_SECONDS

DEFAULTS = {
    "item_id": 1,
    "item_category_list": "1;2;3",
    "item_property_list": "a;b;c",
    "item_brand_id": 7,
    "item_city_id": 1,
    "item_price_level": 5,
    "item_sales_level": 5,
    "item_collected_level": 5,
    "item_pv_level": 5,
    "user_id": 1,
    "user_gender_id": 0,
    "user_age_level": 1003,
    "user_occupation_id": 2002,
    "user_star_level": 3003,
    "context_id": 1,
    "context_timestamp": 0,
    "context_page_id": 4001,
    "predict_category_property": "2:a",
    "shop_id": 1,
    "shop_review_num_level": 10,
    "shop_review_positive_rate": 0.99,
    "shop_star_level": 5010,
    "shop_score_service": 0.95,
    "shop_score_delivery": 0.95,
    "shop_score_description": 0.95,
    "is_trade": 0,
    "log_file": "train-20250101-am-000.txt",
    "line_no": 1,
}


def impressions(spark, rows: list[dict], slot_seconds: int = SLOT_SECONDS):
    """Typed impression rows; `slot` and `second` set context_timestamp when given."""
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        if "slot" in r:
            r["context_timestamp"] = r.pop("slot") * slot_seconds + r.pop("second", 0)
        row = {**DEFAULTS, "instance_id": i + 1, "line_no": i + 2, **r}
        data.append(tuple(row[c] for c in IMPRESSION_COLUMNS + ["log_file", "line_no"]))
    return spark.createDataFrame(data, IMPRESSION_SCHEMA)

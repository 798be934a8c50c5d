"""Declared schemas, column groups and calendar constants of the search-ad logs.

Every reader in the package uses these declarations; nothing is inferred from the data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Width of one slot in seconds: a slot is a UTC half-day.
SLOT_SECONDS = 43200
# Number of preceding slots that form the history of a slot (48 hours).
HISTORY_SLOTS = 4

# Impression attributes in log order, with their Spark types.
IMPRESSION_FIELDS: list[tuple[str, T.DataType]] = [
    ("instance_id", T.LongType()),
    ("item_id", T.LongType()),
    ("item_category_list", T.StringType()),
    ("item_property_list", T.StringType()),
    ("item_brand_id", T.LongType()),
    ("item_city_id", T.LongType()),
    ("item_price_level", T.IntegerType()),
    ("item_sales_level", T.IntegerType()),
    ("item_collected_level", T.IntegerType()),
    ("item_pv_level", T.IntegerType()),
    ("user_id", T.LongType()),
    ("user_gender_id", T.IntegerType()),
    ("user_age_level", T.IntegerType()),
    ("user_occupation_id", T.IntegerType()),
    ("user_star_level", T.IntegerType()),
    ("context_id", T.LongType()),
    ("context_timestamp", T.LongType()),
    ("context_page_id", T.IntegerType()),
    ("predict_category_property", T.StringType()),
    ("shop_id", T.LongType()),
    ("shop_review_num_level", T.IntegerType()),
    ("shop_review_positive_rate", T.DoubleType()),
    ("shop_star_level", T.IntegerType()),
    ("shop_score_service", T.DoubleType()),
    ("shop_score_delivery", T.DoubleType()),
    ("shop_score_description", T.DoubleType()),
    ("is_trade", T.IntegerType()),
]

IMPRESSION_COLUMNS = [name for name, _ in IMPRESSION_FIELDS]
FIELD_TYPES = dict(IMPRESSION_FIELDS)

# Delivery bookkeeping carried by every typed log row.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("log_file", T.StringType()),
    ("line_no", T.LongType()),
]

# Offsets of the level codes that the log stores shifted (1000 + n and so on).
LEVEL_OFFSETS = {
    "user_age_level": 1000,
    "user_occupation_id": 2000,
    "user_star_level": 3000,
    "context_page_id": 4000,
    "shop_star_level": 5000,
}

# Weights of the combined shop score: service, delivery, description.
SHOP_SCORE_WEIGHTS = {
    "shop_score_service": 1.0,
    "shop_score_delivery": 0.8,
    "shop_score_description": 1.2,
}

SHOP_SCORES = list(SHOP_SCORE_WEIGHTS)


def schema_of(names: list[str]) -> T.StructType:
    """StructType for the given log columns, in the given order."""
    types = {**FIELD_TYPES, **dict(DELIVERY_FIELDS)}
    return T.StructType([T.StructField(n, types[n], True) for n in names])


IMPRESSION_SCHEMA = schema_of(IMPRESSION_COLUMNS + ["log_file", "line_no"])
REQUEST_SCHEMA = schema_of([c for c in IMPRESSION_COLUMNS if c != "is_trade"] + ["log_file", "line_no"])

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("predicted_score", T.DoubleType(), True),
        T.StructField("run_at", T.TimestampType(), True),
    ]
)


def epoch(iso: str) -> int:
    """UTC epoch seconds of an ISO date-time such as '2025-09-19 00:00'."""
    return int(datetime.fromisoformat(iso).replace(tzinfo=timezone.utc).timestamp())


# Default calendar of the training run: training from TRAIN_START, validation from
# VAL_START to VAL_END; everything later is the unlabelled scoring window.
TRAIN_START = epoch("2025-09-19 00:00")
VAL_START = epoch("2025-09-24 00:00")
VAL_END = epoch("2025-09-24 12:00")

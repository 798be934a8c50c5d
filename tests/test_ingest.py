"""Raw log parsing, restartable delivery ingest and the streaming counts."""

import os
import shutil
import tempfile

from convlens.plans import ingest, preparation
from convlens.plans.sql import reference_sql
from convlens.schema import IMPRESSION_COLUMNS
from convlens.sources import tables
from convlens.streaming.slot_counts import delivery_stream, slot_counts
from tests import rows as R
from tests.oracle import duck

HEADER = " ".join(IMPRESSION_COLUMNS)
TEST_HEADER = " ".join(c for c in IMPRESSION_COLUMNS if c != "is_trade")


def _line(values: dict, labelled: bool = True, sep: str = " ") -> str:
    cols = IMPRESSION_COLUMNS if labelled else [c for c in IMPRESSION_COLUMNS if c != "is_trade"]
    base = {c: "1" for c in cols}
    base.update({"item_category_list": "1;2", "item_property_list": "a;b", "predict_category_property": "2:a", "shop_review_positive_rate": "0.5"})
    base.update({"shop_score_service": "0.9", "shop_score_delivery": "0.9", "shop_score_description": "0.9"})
    base.update(values)
    return sep.join(base[c] for c in cols)


def test_raw_ingest_writes_rows_and_quarantine(spark, sf_small):
    root = tempfile.mkdtemp(prefix="convlens-raw-")
    out = ingest.ingest_raw_log_lines(spark, sf_small, root)
    rejects = ingest.log_line_rejects(spark, sf_small)
    assert spark.read.parquet(f"{root}/typed").count() == out.count() > 0
    assert sorted(spark.read.parquet(f"{root}/rejects").collect(), key=str) == sorted(rejects.collect(), key=str)


def test_clean_log_is_partitioned_by_slot(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="convlens-clean-"), "log")
    out = preparation.clean_impression_log(spark, odd_dir, path)
    slots = {r["slot"] for r in out.select("slot").distinct().collect()}
    assert len([d for d in os.listdir(path) if d.startswith("slot=")]) == len(slots)
    requests = os.path.join(tempfile.mkdtemp(prefix="convlens-clean-"), "log")
    preparation.clean_request_log(spark, odd_dir, requests)
    assert set(tables.requests(spark, odd_dir).columns) | {"slot"} == set(spark.read.parquet(requests).columns)


def _deliver(df, source: str, name: str) -> None:
    """Write `df` as Parquet files and drop them into the watched folder."""
    staging = tempfile.mkdtemp(prefix="convlens-stage-")
    df.coalesce(2).write.parquet(os.path.join(staging, name))
    for f in sorted(os.listdir(os.path.join(staging, name))):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, name, f), os.path.join(source, f"{name}-{f}"))


def test_slot_counts_keep_long_ids_beside_missing_shops(spark):
    shop = 9007199254740993123
    deliveries = [
        {"instance_id": 1, "log_file": "b", "shop_id": -1, "slot": 2},
        {"instance_id": 1, "log_file": "a", "shop_id": shop, "slot": 2, "is_trade": 1},
        {"instance_id": 2, "log_file": "a", "shop_id": -1, "slot": 2},
        {"instance_id": 2, "log_file": "b", "shop_id": shop, "slot": 2},
        {"instance_id": 3, "log_file": "b", "shop_id": shop, "slot": 2, "is_trade": None},
    ]
    got = slot_counts(delivery_stream(R.impressions(spark, deliveries))).collect()
    assert [tuple(r) for r in got] == [(shop, 2, 2, 1, 1)]


def test_reference_sql_lists_rejects(sf_small):
    assert len(duck(sf_small, reference_sql("log_line_rejects")).columns) == 5

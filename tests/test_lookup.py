"""Statistics attached to rows: same result as a plain join, with a busy key in several tasks."""

import pytest
from pyspark.sql import functions as F

from convlens.operators import history as H
from convlens.operators.lookup import attach

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture
def unbroadcast(spark):
    """A cluster's situation on small data: nothing is broadcast, and a small partition counts as large."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_busy_shop_is_spread_over_tasks(unbroadcast):
    # Made-up rows: shop 1 has over half of them, every 97th row has no shop.
    rows = unbroadcast.range(0, 200_000, 1, 16).select(
        F.col("id").alias("instance_id"),
        (F.col("id") % 2).alias("slot"),
        F.when(F.col("id") % 97 == 0, None).when(F.col("id") % 10 < 6, 1).otherwise(F.col("id") % 1000).alias("shop_id"),
        (F.col("id") % 7 == 0).cast("int").alias("is_trade"),
    )
    stats = H.conversion_stats(rows, ["shop_id"], "shop", lookback=1)
    got = attach(rows, stats, ["slot", "shop_id"])
    spread = got.withColumn("task", F.spark_partition_id()).toPandas()
    assert spread[spread.shop_id == 1].groupby("slot").task.nunique().min() > 2

    plain = rows.join(stats, ["slot", "shop_id"], "left")
    assert got.columns == [*rows.columns, "shop_trade_num", "shop_not_trade_num", "shop_view_num"]
    assert got.exceptAll(plain.select(got.columns)).count() == 0 and got.count() == 200_000
    assert got.where("shop_id IS NULL AND shop_view_num IS NOT NULL").count() == 0

"""Conversion statistics over the whole days before each row's day, with two look-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.operators.history import smoothed_rate
from convlens.operators.lookup import attach
from convlens.plans.context import load_inputs
from convlens.plans.features import CONVERSION_KEYS

# Hours of history and the half-days they reach back from the start of the row's day.
LOOKBACKS = {48: 4, 36: 3}


def day_stats(history: DataFrame, key: str) -> DataFrame:
    """Per (day, key): purchases and non-purchases over each look-back, as `t48`, `n48`, `t36`, `n36`.

    Rows are summed once per half-day and key. A half-day is history for the next day and the
    one after it; each look-back then adds up the half-days that it reaches.
    """
    sold = F.sum("is_trade").cast("bigint")
    halves = history.where(F.col(key).isNotNull()).groupBy("slot", key).agg(sold.alias("t"), (F.count("is_trade") - sold).alias("n"))
    own = F.floor(F.col("slot") / 2)
    shifted = halves.withColumn("day", F.explode(F.array(own + 1, own + 2)))
    reached = {h: F.col("slot") >= 2 * F.col("day") - slots for h, slots in LOOKBACKS.items()}
    return shifted.groupBy("day", key).agg(*(F.sum(F.when(reached[h], F.col(c))).alias(f"{c}{h}") for h in LOOKBACKS for c in "tn"))


def whole_day_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, views and smoothed conversion rate of eight keys for every clean impression and
    request, over the two days before its own and over the last 36 hours of these."""
    inputs = load_inputs(spark, data_dir)
    keys = list(CONVERSION_KEYS.values())
    rows = inputs.targets.select("instance_id", F.floor(F.col("slot") / 2).alias("day"), *keys)
    for prefix, key in CONVERSION_KEYS.items():
        stats = day_stats(inputs.history, key)
        rows = attach(rows, stats.withColumnsRenamed({f"{c}{h}": f"{prefix}_{c}{h}" for h in LOOKBACKS for c in "tn"}), ["day", key])
    both = [
        F.struct(F.lit(h).alias("history_hours"), *(F.col(f"{p}_{c}{h}").alias(f"{p}_{c}") for p in CONVERSION_KEYS for c in "tn")) for h in LOOKBACKS
    ]
    rows = rows.select("instance_id", F.explode(F.array(*both)).alias("x")).select("instance_id", "x.*")
    columns = []
    for p in CONVERSION_KEYS:
        rows = rows.withColumn(f"{p}_v", F.col(f"{p}_t") + F.col(f"{p}_n"))
        names = {"t": "trade_num", "n": "not_trade_num", "v": "view_num"}
        columns += [*(F.col(f"{p}_{c}").alias(f"{p}_{name}") for c, name in names.items()), smoothed_rate(f"{p}_t", f"{p}_v").alias(f"{p}_trade_rate")]
    return rows.select("instance_id", "history_hours", *columns)

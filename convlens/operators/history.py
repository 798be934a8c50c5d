"""Features of a slot computed over the labelled rows of its preceding slots (its history).

History of slot s is the labelled rows of slots s-lookback .. s-1, anchored at slot starts,
never slot s itself. Rather than joining every target row to its history rows, each
statistic is aggregated per (slot, key) first, the partials are re-keyed to every slot
they are history for with `explode(sequence(slot + 1, slot + lookback))`, and summed
again. The exchange then carries one partial per (slot, key) instead of raw rows, and a
hot key is already combined map-side. The result has one row per (slot, key) and is
joined to target rows with a plain equi-join, so a null key matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlens.schema import HISTORY_SLOTS


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def history_slots(lookback: int = HISTORY_SLOTS) -> Column:
    """The target slots a row of `slot` is history for."""
    return F.explode(F.sequence(F.col("slot") + F.lit(1), F.col("slot") + F.lit(lookback)))


def shift_to_targets(partials: DataFrame, keys: Sequence[str], sums: Sequence[str], lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Sum per-slot partials over the history window of each target slot.

    Output: `slot` (the target slot), `keys`, and the summed `sums`.
    """
    shifted = partials.select(history_slots(lookback).alias("_target"), *keys, *sums)
    return shifted.groupBy("_target", *keys).agg(*[F.sum(c).alias(c) for c in sums]).withColumnRenamed("_target", "slot")


def trailing_window(history: DataFrame, target_slots: DataFrame, lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Pair each target slot with the history rows of its preceding `lookback` slots.

    `target_slots` holds one column `slot`; it is a distinct set of time buckets, so its
    size is bounded by the calendar, not by the data.
    """
    pairs = history.select(history_slots(lookback).alias("target_slot"), "*")
    return pairs.join(target_slots.select(F.col("slot").alias("target_slot")).distinct(), "target_slot", "left_semi")


def conversion_stats(history: DataFrame, keys: Sequence[str], prefix: str, lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Per (slot, keys): `{prefix}_trade_num`, `_not_trade_num`, `_view_num` over the history."""
    partial = (
        history.filter(_not_null(keys))
        .groupBy("slot", *keys)
        .agg(
            F.sum("is_trade").cast("bigint").alias("_t"),
            F.sum(F.when(F.col("is_trade") == 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("_n"),
        )
    )
    return shift_to_targets(partial, keys, ["_t", "_n"], lookback).select(
        "slot",
        *keys,
        F.col("_t").alias(f"{prefix}_trade_num"),
        F.col("_n").alias(f"{prefix}_not_trade_num"),
        (F.col("_t") + F.col("_n")).alias(f"{prefix}_view_num"),
    )


def smoothed_rate(trades: str, views: str) -> Column:
    """trades / (1 + views); 0 when there is no history."""
    return F.coalesce(F.try_divide(F.col(trades).cast("double"), F.lit(1.0) + F.col(views)), F.lit(0.0))


def trade_sums(history: DataFrame, keys: Sequence[str], out: str, lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Per (slot, keys): purchases over the history, as column `out`."""
    partial = history.filter(_not_null(keys)).groupBy("slot", *keys).agg(F.sum("is_trade").cast("bigint").alias(out))
    return shift_to_targets(partial, keys, [out], lookback)


def history_count(history: DataFrame, keys: Sequence[str], out: str, lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Per (slot, keys): number of history rows, as column `out` (absent rather than 0)."""
    partial = history.filter(_not_null(keys)).groupBy("slot", *keys).agg(F.count(F.lit(1)).alias(out))
    return shift_to_targets(partial, keys, [out], lookback)


def value_means(history: DataFrame, keys: Sequence[str], values: Sequence[str], lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Per (slot, keys): mean of each non-null value over the history, named `{value}_past`."""
    aggs = []
    for v in values:
        aggs += [F.sum(v).alias(f"_s_{v}"), F.count(v).alias(f"_c_{v}")]
    partial = history.filter(_not_null(keys)).groupBy("slot", *keys).agg(*aggs)
    sums = [f"_s_{v}" for v in values] + [f"_c_{v}" for v in values]
    shifted = shift_to_targets(partial, keys, sums, lookback)
    return shifted.select(
        "slot", *keys, *[F.try_divide(F.col(f"_s_{v}"), F.col(f"_c_{v}").cast("double")).alias(f"{v}_past") for v in values]
    )


def value_profile(history: DataFrame, keys: Sequence[str], value: str, prefix: str, lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Per (slot, keys): avg, min, max, sample std, exact median and mean of modes of `value`.

    Rows weigh by views. The work runs on a histogram: counts per (slot, keys, value) are
    re-keyed to target slots, so every statistic is exact while the data moved per group is
    bounded by its number of distinct values, not its rows. `value` must be integral.
    """
    partial = (
        history.filter(_not_null([*keys, value]))
        .groupBy("slot", *keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    hist = shift_to_targets(partial, [*keys, value], ["_c"], lookback)
    hist = hist.withColumn("_top", F.max("_c").over(Window.partitionBy("slot", *keys)))
    v = F.col(value).cast("bigint")
    wide = "decimal(38,0)"
    stats = hist.groupBy("slot", *keys).agg(
        F.sum("_c").alias("_n"),
        F.sum(F.col("_c") * v).alias("_s1"),
        F.sum((F.col("_c") * v).cast(wide) * v.cast(wide)).alias("_s2"),
        F.min(value).alias(f"{prefix}_min"),
        F.max(value).alias(f"{prefix}_max"),
        F.percentile(F.col(value), F.lit(0.5), F.col("_c")).alias(f"{prefix}_median"),
        F.avg(F.when(F.col("_c") == F.col("_top"), F.col(value).cast("double"))).alias(f"{prefix}_mode"),
    )
    n = F.col("_n").cast(wide)
    s1 = F.col("_s1").cast(wide)
    # Sample variance from exact integer moments: (n * s2 - s1^2) / (n * (n - 1)).
    var = F.when(F.col("_n") > 1, (n * F.col("_s2") - s1 * s1).cast("double") / (F.col("_n").cast("double") * (F.col("_n") - 1).cast("double")))
    return stats.select(
        "slot",
        *keys,
        (F.col("_s1").cast("double") / F.col("_n").cast("double")).alias(f"{prefix}_avg"),
        F.col(f"{prefix}_min"),
        F.col(f"{prefix}_max"),
        F.sqrt(var).alias(f"{prefix}_std"),
        F.col(f"{prefix}_median"),
        F.col(f"{prefix}_mode"),
    )


def approx_median(history: DataFrame, keys: Sequence[str], value: str, out: str, accuracy: int = 10000, lookback: int = HISTORY_SLOTS) -> DataFrame:
    """Per (slot, keys): an approximate median of `value` (an actual value of the group).

    Uses a mergeable quantile sketch with relative rank error 1 / accuracy. Each history row
    is re-keyed to its target slots and the sketch is built with partial aggregation, so it
    needs no assumption about how many distinct values a group holds.
    """
    rows = history.filter(_not_null([*keys, value])).select(history_slots(lookback).alias("_target"), *keys, value)
    return (
        rows.groupBy("_target", *keys)
        .agg(F.percentile_approx(value, 0.5, accuracy).alias(out))
        .withColumnRenamed("_target", "slot")
    )

"""Features computed within a row's own slot, over all target rows (labelled or not).

None of these windows raw rows: a busy shop or user can hold a large share of a slot. Counts
and means are aggregated per (slot, key) with map-side combining and joined back. Ranks
are taken over the distinct values of each group (few per group) and joined back on the
value. Rows with a null key or value get null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def slice_count(rows: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Per (slot, keys): number of rows, as `out`."""
    return rows.filter(_not_null(keys)).groupBy("slot", *keys).agg(F.count(F.lit(1)).alias(out))


def slice_mean(rows: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per (slot, keys): mean of the non-null `value`, as `out`."""
    return rows.filter(_not_null(keys)).groupBy("slot", *keys).agg(F.avg(F.col(value).cast("double")).alias(out))


def rank_within(rows: DataFrame, keys: Sequence[str], value: str, out: str, descending: bool = True) -> DataFrame:
    """Per (slot, keys, value): dense rank of `value` in its group, highest first by default.

    Ranks the distinct values only; equal values share a rank.
    """
    values = rows.filter(_not_null([*keys, value])).select("slot", *keys, value).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    return values.withColumn(out, F.dense_rank().over(Window.partitionBy("slot", *keys).orderBy(order)))


def visit_sequence(rows: DataFrame, keys: Sequence[str], ts: str, prefix: str) -> DataFrame:
    """Per (slot, keys, ts): position of a visit among the group's distinct times.

    `{prefix}_time` is the ascending dense rank of `ts`, `_rev_time` the descending one,
    `_num` the number of distinct times and `_pct` = time / (1 + num). A group holds at most
    one row per second of the slot, so the window input stays bounded even for a user
    with a very large share of the traffic.
    """
    times = rows.filter(_not_null([*keys, ts])).select("slot", *keys, ts).distinct()
    group = Window.partitionBy("slot", *keys)
    ranked = times.withColumn("_time", F.dense_rank().over(group.orderBy(F.col(ts)))).withColumn(
        "_num", F.count(F.lit(1)).over(group).cast("int")
    )
    return ranked.select("slot", *keys, ts, *(value.alias(f"{prefix}_{name}") for name, value in visit_position("_time", "_num").items()))


def visit_position(time: str, num: str) -> dict[str, Column]:
    """The columns of a visit's position, from its ascending rank `time` among `num` distinct times."""
    at, n = F.col(time).cast("int"), F.col(num).cast("int")
    return {"rev_time": (n - at + F.lit(1)).cast("int"), "time": at, "num": n, "pct": at.cast("double") / (F.lit(1.0) + n)}

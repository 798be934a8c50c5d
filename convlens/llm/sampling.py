"""Bounded samples of labelled rows, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_sample(labels: DataFrame, key: str, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """About `per_class` rows (key, label) of each label, drawn by a hash of the key, and the rows each label has.

    Missing keys and labels are left out; of rows that repeat a key, the highest label counts.
    The sample has at most about 2 * per_class rows at any input size, so it may be broadcast.
    """
    rows = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.when(F.col("label") == 1, per_class / max(1, counts.get(1, 0))).otherwise(per_class / max(1, counts.get(0, 0)))
    return rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20)), counts

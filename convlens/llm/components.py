"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: node, component.

    `links` has the columns a and b, in any direction and with repeats. Each round takes the
    smallest component among a node's neighbours and then that component's own component, so
    long chains shrink fast. Every round is written to the shared checkpoint folder.
    """
    both = stored(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("before"))
        up = labels.select(F.col("node").alias("via"), F.col("component").alias("top"))
        jumped = lower.join(up, "via").select("node", F.least("via", "top").alias("component"), "before")
        jumped = stored(jumped, "components")
        labels = jumped.select("node", "component")
        if jumped.where("component < before").isEmpty():
            return labels

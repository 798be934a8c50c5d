"""Attaching statistics to log rows, with busy keys spread over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(rows: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` with the columns of `stats`, which has one row per `keys`; a row without a match, or
    with a missing key, gets nulls.

    Small statistics are broadcast. Larger ones meet the rows in a shuffle, where one shop can
    hold a tenth of all rows. Adaptive execution splits such a partition over several tasks,
    but only if both sides of the join come straight from a shuffle. Statistics come from an
    aggregation by the same keys, which would be joined in place. Comparing the keys as one struct
    makes Spark shuffle both sides for the join itself; the statistics are the small side.
    """

    def key(side: DataFrame) -> Column:
        return F.struct(*(side[k].alias(k) for k in keys))

    known = stats.withColumnsRenamed({k: f"_{k}" for k in keys})
    pair = F.struct(*(known[f"_{k}"].alias(k) for k in keys))
    complete = [rows[k].isNotNull() for k in keys]
    condition = key(rows) == pair
    for present in complete:
        condition = condition & present
    return rows.join(known, condition, "left").drop(*(f"_{k}" for k in keys))

"""Row-level cleaning of the impression logs.

Each function is a DataFrame -> DataFrame transform, so jobs chain them with
`DataFrame.transform` and Catalyst fuses the projections into one stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convlens.functions.time import slot_of
from convlens.schema import LEVEL_OFFSETS, SHOP_SCORE_WEIGHTS, SLOT_SECONDS


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def null_sentinels(df: DataFrame, value: int = -1, cols: Iterable[str] | None = None) -> DataFrame:
    """Read `value` as missing in every numeric column (or in `cols`); strings keep it."""
    targets = list(cols) if cols is not None else numeric_columns(df)
    return df.withColumns({c: F.when(F.col(c) != F.lit(value), F.col(c)) for c in targets})


def dedup_first(df: DataFrame, keys: Iterable[str], order_by: Iterable[str | Column]) -> DataFrame:
    """Keep the first row per key under `order_by`.

    Written as row_number() = 1 so Spark adds a partial group limit before the shuffle: each
    map task already drops its local repeats, and a key delivered many times costs one row
    per map task in the exchange.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def first_delivery(df: DataFrame) -> DataFrame:
    """One row per instance_id: the one delivered first by (log_file, line_no).

    Spark compares strings as binary UTF-8, which is the file-name order of the delivery.
    """
    return dedup_first(df, ["instance_id"], [F.col("log_file").asc_nulls_last(), F.col("line_no").asc_nulls_last()])


def with_slot(df: DataFrame, ts: str = "context_timestamp", seconds: int = SLOT_SECONDS) -> DataFrame:
    return df.withColumn("slot", slot_of(ts, seconds))


def clean_log(df: DataFrame) -> DataFrame:
    """Sentinels as nulls, first delivery per instance_id, and the half-day slot."""
    return df.transform(null_sentinels).transform(first_delivery).transform(with_slot)


def fill_missing(df: DataFrame, cols: Iterable[str], value: int | float = 0) -> DataFrame:
    """Replace nulls in `cols` by `value`, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def rebase(df: DataFrame, offsets: Mapping[str, int] = LEVEL_OFFSETS) -> DataFrame:
    """Subtract each column's offset; a missing value stays missing, a result of -1 is real."""
    types = dict(df.dtypes)
    return df.withColumns({c: (F.col(c) - F.lit(o)).cast(types[c]) for c, o in offsets.items()})


def weighted_sum(weights: Mapping[str, float] = SHOP_SCORE_WEIGHTS) -> Column:
    """Sum of weight * column, null when any part is null."""
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(c)
        total = term if total is None else total + term
    return total


def threshold_flags(col: str | Column, cuts: Iterable[int], prefix: str) -> dict[str, Column]:
    """`prefix_<cut>` = col <= cut for each cut; a missing value gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return {f"{prefix}_{cut}": F.coalesce(c <= F.lit(cut), F.lit(False)) for cut in cuts}


def split_by_time(ts: str, bounds: Mapping[str, tuple[int | None, int | None]], inclusive_end: bool = False) -> Column:
    """Name of the first split whose [start, end) range holds `ts` (or (start, end] when
    `inclusive_end`); null when none does."""
    out = None
    for name, (start, end) in bounds.items():
        cond = F.lit(True)
        if start is not None:
            cond = cond & ((F.col(ts) > F.lit(start)) if inclusive_end else (F.col(ts) >= F.lit(start)))
        if end is not None:
            cond = cond & ((F.col(ts) <= F.lit(end)) if inclusive_end else (F.col(ts) < F.lit(end)))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out

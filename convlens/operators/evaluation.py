"""Scores of earlier model runs: latest-run selection, losses, blends and diagnostics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (instance_id, model, fold), a null fold being a fold of its own: the row of
    the latest run; among rows of that run a non-null score, then the smallest, wins."""
    order = [F.col("run_at").desc_nulls_last(), F.col("predicted_score").asc_nulls_last()]
    w = Window.partitionBy("instance_id", "model", "fold").orderBy(*order)
    return scores.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def clipped(p: Column, eps: float = EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def row_log_loss(label: Column, score: Column) -> Column:
    """Per-row log loss with the score clipped to [eps, 1 - eps]."""
    p = clipped(score)
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def log_loss(df: DataFrame, label: str = "is_trade", score: str = "predicted_score", by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, log_loss) over rows with both label and score."""
    pairs = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    loss = row_log_loss(F.col(label), F.col(score))
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def pivot_models(latest: DataFrame, models: Sequence[str]) -> DataFrame:
    """(instance_id, one score column per model) from latest single-model rows (null fold)."""
    single = latest.filter(F.col("fold").isNull() & F.col("model").isin(list(models)))
    return single.groupBy("instance_id").agg(
        *[F.max(F.when(F.col("model") == m, F.col("predicted_score"))).alias(m) for m in models]
    )


def blend(a: Column, b: Column, w: float | Column) -> Column:
    """w * a + (1 - w) * b."""
    wc = w if isinstance(w, Column) else F.lit(float(w))
    return wc * a + (F.lit(1.0) - wc) * b


def blend_grid(pairs: DataFrame, a: str, b: str, splits: Mapping[str, str], steps: int = 20, label: str = "is_trade", split_col: str = "split") -> DataFrame:
    """(w, <split>_loss ...) for w = k / steps, k = 0 .. steps, over the blend w*a + (1-w)*b.

    All weights are scored in one pass as conditional averages, then unpivoted: the rows
    are read once and no row is multiplied by the number of weights.
    """
    aggs = []
    for k in range(steps + 1):
        w = k / steps
        loss = row_log_loss(F.col(label), blend(F.col(a), F.col(b), w))
        for split, out in splits.items():
            aggs.append(F.avg(F.when(F.col(split_col) == split, loss)).alias(f"{out}_{k}"))
    wide = pairs.agg(*aggs)
    outs = list(splits.values())
    entries = ", ".join(f"{k}, " + ", ".join(f"`{o}_{k}`" for o in outs) for k in range(steps + 1))
    long = wide.selectExpr(f"stack({steps + 1}, {entries}) AS (k, {', '.join(outs)})")
    return long.select((F.col("k").cast("double") / F.lit(float(steps))).alias("w"), *outs)


def best_weight(grid: DataFrame, loss: str = "val_loss") -> DataFrame:
    """The grid row with the lowest loss; the lowest weight wins a tie. No row when no loss."""
    return grid.filter(F.col(loss).isNotNull()).orderBy(F.col(loss).asc(), F.col("w").asc()).limit(1).select("w", loss)


def label_correlation(df: DataFrame, features: Sequence[str], label: str = "is_trade", by: str = "split") -> DataFrame:
    """(by, feature, corr): population covariance of (x, label) over rows with x, over the
    deviation of x there times the deviation of the label over all rows of the group.
    Null when a deviation is 0 or there are no rows. One pass computes every feature."""
    y = F.col(label).cast("double")
    aggs = [F.stddev_pop(y).alias("_sy")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.covar_pop(x, y).alias(f"_c_{f}"), F.stddev_pop(x).alias(f"_s_{f}")]
    wide = df.groupBy(by).agg(*aggs)
    entries = ", ".join(f"'{f}', try_divide(`_c_{f}`, `_s_{f}` * _sy)" for f in features)
    return wide.selectExpr(by, f"stack({len(features)}, {entries}) AS (feature, corr)")


def histogram(df: DataFrame, value: str, by: str = "split", bins: int = 10) -> DataFrame:
    """(by, bin, lo, hi, n): equal-width bins over each group's own [min, max]; bin i covers
    [lo, hi), the last also its upper edge; with min = max every value is in bin 0. Empty
    bins are listed with n = 0."""
    vals = df.filter(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    ranges = vals.groupBy(by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))

    def lo(i: Column | int) -> Column:
        idx = i if isinstance(i, Column) else F.lit(i)
        return F.col("_min") + idx.cast("double") * width

    # One row per group: the number of groups bounds its size.
    tagged = vals.join(F.broadcast(ranges), by)
    passed = sum((F.when(F.col("_v") >= lo(i), F.lit(1)).otherwise(F.lit(0)) for i in range(1, bins)), F.lit(0))
    tagged = tagged.withColumn("bin", F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(passed).cast("int"))
    counts = tagged.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(by, "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(by, F.col("bin").cast("int").alias("bin"), lo(F.col("bin")).alias("lo"), lo(F.col("bin") + 1).alias("hi"))
    return grid.join(counts, [by, "bin"], "left").select(by, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))

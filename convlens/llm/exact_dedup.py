"""Exact duplicates, with the most frequent texts taken out before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.storage import stored


def trimmed(counts: Counter, size: int) -> Counter:
    """A Misra-Gries summary of at most `size` values: the next count is taken off all of them."""
    if len(counts) <= size:
        return counts
    ranked = counts.most_common(size + 1)
    floor = ranked[-1][1]
    return Counter({value: n - floor for value, n in ranked if n > floor})


def frequent_values(df: DataFrame, column: str, size: int) -> DataFrame:
    """At most `size` values of a binary column, among them all that fill over 1/size of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = trimmed(counts, size)
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["value", "n"])

    parts = df.select(column).mapInArrow(summarise, "value binary, n long")
    merged = parts.groupBy("value").agg(F.sum("n").alias("n"))
    # Merging summaries takes off the count that follows the largest ones, as within a task.
    return merged.orderBy(F.desc("n"), "value").limit(size).select(F.col("value").alias(column))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = 2000) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest key.

    Misra-Gries summaries name candidates for the most frequent digests. Their exact counts and
    winners, at most `frequent` rows, are broadcast, so copies of these texts never move. All
    other digests meet in an ordinary shuffle, in groups below 1/frequent of the rows.

    A missing text equals the empty one. Rows that repeat a key share its result; of rows
    without a key, one with a key stays if the group has any. Columns other than the two named
    ones are ignored. Returns key, keep_id, group_size, kept and digest (SHA-256, binary).
    """
    digests = stored(
        docs.select(F.col(key).alias("key"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")), "digests"
    )
    group = (F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    candidates = frequent_values(digests, "digest", frequent)
    winners = stored(digests.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest").agg(*group), "frequent-texts")
    heavy = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti")
    rest = rest.withColumn("keep_id", F.max("key").over(same)).withColumn("group_size", F.count(F.lit(1)).over(same))
    both = heavy.select("key", "keep_id", "group_size", "digest").unionByName(rest)
    return both.select(F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents left when each group of equal texts keeps one row: one with the largest key.

    Rows are compared by text, so a key that is missing or repeated neither drops nor saves a row.
    Of rows that share text and key, a hash of the other columns decides. Each task first reduces
    its own rows to one of each text, so a very frequent text moves at most once per task.
    """
    others = F.struct(F.lit(0), *(c for c in docs.columns if c not in (key, text))).cast("string")
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    best = F.max_by(F.struct(*docs.columns), F.struct(F.col(key), F.xxhash64(others)))
    return docs.groupBy(digest.alias("digest")).agg(best.alias("row")).select("row.*")

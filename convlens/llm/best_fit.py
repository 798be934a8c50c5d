"""Best-fit packing: whole documents in as few training sequences as possible."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.packing import SPLIT_PATTERN, read_ranks
from convlens.llm.storage import stored

PIECES = "id long, doc_id long, piece int, start long, length int, ids binary"


def token_pieces(docs: DataFrame, rank_lines: list[bytes], end_id: int, capacity: int, key: str, text: str) -> DataFrame:
    """Every text's tokens and `end_id`. Only longer texts are cut: all their pieces but the first are full."""
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines.value), special_tokens={})
        schema = pa.schema([("id", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for doc, body in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)):
                    ids = np.array([*encoding.encode_ordinary(body or ""), end_id], "<u4")
                    first = len(ids) % capacity or capacity
                    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        rows.append((number, doc, piece, start, end - start, ids[start:end].tobytes()))
                        number += 1
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, PIECES)


def sweep(items: DataFrame, gaps: DataFrame) -> DataFrame:
    """Walk through items and gaps from the largest to the smallest, each task over its own range.

    An item takes the smallest gap passed so far, so the one that fits it best. What a task can't
    match has a rank: items in order, gaps from the smallest on. Returns part, item, size, gap, rank.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, free, waiting = TaskContext.get().partitionId(), [], 0
        schema = pa.schema([("part", pa.int32()), ("item", pa.int64()), ("size", pa.int32()), ("gap", pa.int64()), ("rank", pa.int64())])

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        for batch in batches:
            found = []
            for size, is_item, number in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_item:
                    free.append(number)
                elif free:
                    found.append((part, number, size, free.pop(), None))
                else:
                    found.append((part, number, size, None, waiting))
                    waiting += 1
            if found:
                yield rows(found)
        for at in range(0, len(free), 10_000):
            yield rows([(part, None, None, gap, at + i) for i, gap in enumerate(free[::-1][at : at + 10_000])])

    both = gaps.select(F.col("room").alias("size"), F.lit(False).alias("is_item"), F.col("gap").alias("number"))
    both = both.unionByName(items.select("size", F.lit(True).alias("is_item"), F.col("item").alias("number")))
    order = [F.desc("size"), F.col("is_item"), F.col("number")]
    return both.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "part int, item long, size int, gap long, rank long")


def carried_runs(counts: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Match what the tasks left over, from their (part, items, gaps) alone.

    A part's items take the gaps left by the parts before it, latest first. Returns runs of
    (items' part, first item, gaps' part, first gap, length), at most two for each part.
    """
    runs, free = [], []
    for part, items, gaps in sorted(counts):
        taken = 0
        while taken < items and free:
            holder, used, left = free.pop()
            n = min(left, items - taken)
            runs.append((part, taken, holder, used, n))
            taken += n
            if n < left:
                free.append((holder, used + n, left - n))
        if gaps:
            free.append((part, 0, gaps))
    return runs


def matched(items: DataFrame, gaps: DataFrame) -> DataFrame:
    """All items with the gap that each takes, if any: item, size, gap. No gap is taken twice."""
    spark = items.sparkSession
    swept = stored(sweep(items, gaps), "swept")
    left = swept.where("item IS NULL OR gap IS NULL").groupBy("part").agg(F.count("item"), F.count("gap"))
    runs = carried_runs([tuple(r) for r in left.collect()])
    here = swept.where("item IS NOT NULL").select("part", "rank", "item", "size", "gap")
    if runs:
        # Two rows for each task of the sweep at most.
        runs = spark.createDataFrame(runs, "part int, first long, holder int, used long, n long")
        inside = (here["part"] == runs["part"]) & here["gap"].isNull() & (here["rank"] >= runs["first"]) & (here["rank"] < runs["first"] + runs["n"])
        here = here.join(F.broadcast(runs), inside, "left").select("item", "size", "gap", "holder", (F.col("used") + F.col("rank") - F.col("first")).alias("place"))
        free = swept.where("item IS NULL").select(F.col("part").alias("holder"), F.col("rank").alias("place"), F.col("gap").alias("found"))
        here = here.join(free, ["holder", "place"], "left").withColumn("gap", F.coalesce("gap", "found"))
    return stored(here.select("item", "size", "gap"), "matched")


def best_fit(items: DataFrame, gaps: DataFrame, capacity: int, least: float = 0.1) -> list[DataFrame]:
    """Put every item into a gap, in rounds; returns the items placed in each: item, size, gap.

    In each round every item looks for the gap that fits it best, and the larger item wins. A gap with room
    for several of the largest items left takes as many at once. If a round places less than
    `least` of the tokens, the next one adds as many new sequences, numbered from -1 down, as the rest needs at least.
    """
    spark, placed, opened, stuck = items.sparkSession, [], 0, False
    total = F.coalesce(F.sum("size"), F.lit(0))
    waiting, largest = items.agg(total, F.max("size")).first()
    while waiting:
        if stuck or gaps.isEmpty():
            new = math.ceil(waiting / capacity)
            added = spark.range(opened + 1, opened + new + 1).select((-F.col("id")).alias("gap"), F.lit(capacity).alias("room"))
            gaps, opened = gaps.unionByName(added), opened + new
        times = F.greatest(F.lit(1), F.floor(F.col("room") / largest)).cast("int")
        slots = gaps.select("gap", "room", F.posexplode(F.sequence(F.lit(1), times)).alias("before", "i"), times.alias("times"))
        # All slots but the last are as large as the largest item.
        room = F.when(F.col("i") == F.col("times"), F.col("room") - F.col("before") * largest).otherwise(largest)
        found = matched(items, slots.select("gap", room.cast("int").alias("room")))
        placed.append(found.where("gap IS NOT NULL"))
        items = found.where("gap IS NULL").drop("gap")
        used = placed[-1].groupBy("gap").agg(F.sum("size").alias("used"))
        gaps = gaps.join(used, "gap", "left").select("gap", (F.col("room") - F.coalesce("used", F.lit(0))).cast("int").alias("room"))
        gaps = stored(gaps.where("room > 0"), "gaps")
        before = waiting
        waiting, largest = items.agg(total, F.max("size")).first()
        stuck = before - waiting < least * before
    return placed


def pack_best_fit(docs: DataFrame, rank_lines: list[bytes], end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every whole text, append `end_id`, and pack the texts into sequences of at most `capacity` tokens.

    Texts that fit into a sequence stay whole; longer ones are cut into full pieces after a first, shorter
    one. Pieces over half a sequence open one each; the others then fill the gaps. Only sizes and numbers take part in that, the tokens move once.

    A missing text counts as empty and still gets its end token; a missing key stays missing;
    repeated rows are packed as often as they come; an empty table gives no pieces. Other columns
    are ignored. Returns doc_id, piece, start, length, ids (little-endian unsigned 32-bit),
    sequence_id, and offset in the sequence.
    """
    pieces = stored(token_pieces(docs, rank_lines, end_id, capacity, key, text), "token-pieces")
    large, small = pieces.where(F.col("length") > capacity // 2), pieces.where(F.col("length") <= capacity // 2)
    gaps = large.where(F.col("length") < capacity).select(F.col("id").alias("gap"), (capacity - F.col("length")).alias("room"))
    rounds = best_fit(small.select(F.col("id").alias("item"), F.col("length").alias("size")), gaps, capacity)
    places = large.where(F.col("length") < capacity).select(F.lit(-1).alias("turn"), F.col("id").alias("item"), F.col("length").alias("size"), F.col("id").alias("gap"))
    for turn, found in enumerate(rounds):
        places = places.unionByName(found.select(F.lit(turn).alias("turn"), "item", "size", "gap"))
    # A sequence holds at most `capacity` pieces.
    inside = Window.partitionBy("gap").orderBy("turn", "item")
    places = places.withColumn("offset", (F.sum("size").over(inside) - F.col("size")).cast("long")).where("turn >= 0")
    packed = small.join(places.select(F.col("item").alias("id"), F.col("gap").alias("sequence_id"), "offset"), "id")
    whole = large.withColumns({"sequence_id": F.col("id"), "offset": F.lit(0).cast("long")})
    return packed.unionByName(whole).select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "sequence_id", "offset")

"""Best-fit packing: every token once, short texts whole, and about as few sequences as one-at-a-time best fit."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from convlens.llm import best_fit
from convlens.llm.packing import SPLIT_PATTERN, read_ranks
from convlens.llm.queries import rank_lines

SCHEMA = "doc_id long, text string, id long, item string, gap int, length int, size int"


def sequential_best_fit(sizes, capacity):
    room = []
    for size in sorted(sizes, reverse=True):
        at = bisect.bisect_left(room, size)
        bisect.insort(room, (room.pop(at) if at < len(room) else capacity) - size)
    return len(room)


@pytest.mark.parametrize("words", [(0, 40), (0, 400), (30, 34), (3, 3)])
def test_packed_texts(spark, words):
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|>", "word " * 63, "word " * 64, "word " * 1000] + ["the same text"] * 5
    texts += [" ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.randint(*words))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 200, t, 1, "x", 2, 3, 4) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = best_fit.pack_best_fit(docs, rank_lines(), end_id=0, capacity=64).collect()

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_lines()), special_tokens={})
    want = sorted((i % 200, *encoding.encode_ordinary(t or ""), 0) for i, t in enumerate(texts))
    # Rows that share an id are told apart by their text, so pieces are joined only for ids used once.
    single = {i for i in range(200) if i + 200 >= len(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.piece, r.start, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in single:
        parts = sorted(pieces[doc])
        assert [p for p, _, _ in parts] == list(range(len(parts))) and all(len(ids) == 64 for _, _, ids in parts[1:])
        assert [s for _, s, _ in parts] == [sum(len(x) for _, _, x in parts[:i]) for i in range(len(parts))]
        assert (doc, *(x for _, _, ids in parts for x in ids)) in want
    assert sum(r.length for r in rows) == sum(len(w) - 1 for w in want)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64
    sizes = [r.length for r in rows]
    assert len(sequences) <= 1.05 * sequential_best_fit(sizes, 64) + 2


def test_items_take_their_best_gap_across_tasks(spark):
    """Against a walk over everything at once, with all sizes alike and with few."""
    rng = random.Random(2)
    for top in (1, 3, 500):
        items = [(i, rng.randint(1, top)) for i in range(400)]
        gaps = [(i, rng.randint(1, top)) for i in range(300)]
        found = best_fit.matched(spark.createDataFrame(items, "item long, size int").repartition(5), spark.createDataFrame(gaps, "gap long, room int"))
        found = found.collect()
        room, size = dict(gaps), dict(items)
        free, want = [], []
        for value, is_item in sorted([(r, 0) for r in room.values()] + [(s, 1) for s in size.values()], key=lambda x: (-x[0], x[1])):
            if not is_item:
                free.append(value)
            else:
                want.append((value, free.pop() if free else 0))
        assert sorted((r["size"], room.get(r.gap, 0)) for r in found) == sorted(want)
        taken = [r.gap for r in found if r.gap is not None]
        assert len(taken) == len(set(taken)) and {r.item for r in found} == set(size)


def test_empty_table(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], SCHEMA), rank_lines(), end_id=0).count() == 0

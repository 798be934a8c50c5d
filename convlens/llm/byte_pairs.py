"""Byte-level BPE: token ids of texts, and texts of token ids."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlens.llm.packing import SPLIT_PATTERN, read_ranks

NO_PAIR = np.int32(2**31 - 1)
WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
CELLS = 1 << 20  # of one matrix
TEXT_BYTES = 2 << 20  # encoded at a time
DECODED_ROWS = 500  # at a time
KNOWN_PIECES = 300_000  # remembered between texts


class PairTable:
    """Open-addressing hash table from two neighbouring ids to the id of their union."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            # Of the keys that want a free slot, the last written gets it; the others move on.
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The union's id for each pair, which is also its rank; NO_PAIR where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        out = np.full(keys.shape, NO_PAIR, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys.ravel()[todo]
        slots = self._slots(keys)
        for _ in range(self.probes):
            found = self.keys[slots]
            hit = found == keys
            out.ravel()[todo[hit]] = self.values[slots[hit]]
            on = ~hit & (found != -1)
            if not on.any():
                break
            todo, keys, slots = todo[on], keys[on], (slots[on] + 1) & (len(self.keys) - 1)
        return out


def merge_rows(ids: np.ndarray, table: PairTable) -> list[np.ndarray]:
    """BPE of every row of a matrix of byte ids, padded with -1 at the end.

    Each round merges the leftmost pair of lowest rank in every row and closes the gap, so all
    rows lose one cell together. Rows without a pair leave the matrix.
    """
    out: list[np.ndarray] = [ids[:0]] * len(ids)
    ranks = table.find(ids[:, :-1], ids[:, 1:])
    rows = np.arange(len(ids))
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        best = np.take_along_axis(ranks, at[:, None], 1)[:, 0] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
        for r in np.flatnonzero(best == NO_PAIR):
            out[rows[r]] = ids[r][ids[r] >= 0]
        on = best != NO_PAIR
        rows, ids, ranks, at, best = rows[on], ids[on], ranks[on], at[on], best[on]
        n, every = len(rows), np.arange(len(rows))
        if not n:
            break
        ids[every, at] = best
        keep = np.ones(ids.shape, bool)
        keep[every, at + 1] = False
        ids = ids[keep].reshape(n, -1)
        ranks = ranks[keep[:, 1:]].reshape(n, -1)
        width = ids.shape[1]
        inner = at > 0
        ranks[every[inner], at[inner] - 1] = table.find(ids[every[inner], at[inner] - 1], best[inner])
        inner = at < width - 1
        ranks[every[inner], at[inner]] = table.find(best[inner], ids[every[inner], at[inner] + 1])
    return out


def merge_long(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """BPE of one long row. All places of the lowest pair merge at once where no pair that a merge creates would come before them."""
    while len(ids) > 1:
        ranks = table.find(ids[:-1], ids[1:])
        best = ranks.min()
        if best == NO_PAIR:
            break
        at = np.flatnonzero(ranks == best)
        if len(at) > 1:
            # In a run of overlapping places (a a a a) every second one merges.
            starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            within = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
            at = at[within % 2 == 0]
            padded = np.concatenate([[-1], ids, [-1]]).astype(np.int32)
            left, right = padded[at], padded[at + 3]
            left[1:][np.diff(at) == 2] = best
            merged = np.full(len(at), best, np.int32)
            if min(table.find(left, merged).min(), table.find(merged, right).min()) <= best:
                at = at[:1]
        ids = ids.copy()
        ids[at] = best
        ids = np.delete(ids, at + 1)
    return ids


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.table = ranks, PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}  # pieces met so far, whose ids follow each other in `flat`
        self.flat, self.sizes = self.bytes[:0], np.empty(0, np.int64)

    def pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece: by the vocabulary where it is one token, else by merging pairs."""
        out: list[np.ndarray] = [self.bytes[:0]] * len(pieces)
        buckets = defaultdict(list)
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = np.array([rank], np.int32)
            else:
                buckets[next((w for w in WIDTHS if len(piece) <= w), 0)].append(i)
        for width, members in buckets.items():
            if not width:
                for i in members:
                    out[i] = merge_long(self.bytes[np.frombuffer(pieces[i], np.uint8)], self.table)
                continue
            for lo in range(0, len(members), CELLS // width):
                part = members[lo : lo + CELLS // width]
                raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in part), np.uint8).reshape(-1, width)
                sizes = np.array([len(pieces[i]) for i in part])
                ids = np.where(np.arange(width) < sizes[:, None], self.bytes[raw], np.int32(-1))
                for i, ids_of in zip(part, merge_rows(ids, self.table)):
                    out[i] = ids_of
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text ends in them."""
        if len(self.index) > KNOWN_PIECES:
            self._forget()
        index, known = self.index, len(self.index)
        found = [[index.setdefault(p, len(index)) for p in self.split.findall(t or "")] for t in texts]
        ids = self.pieces([p.encode() for p in islice(index, known, None)])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.flat = np.concatenate([self.flat, *ids])
        sizes, flat = self.sizes, self.flat
        order = np.fromiter(chain.from_iterable(found), np.int64)
        n = sizes[order]
        starts = (np.cumsum(sizes) - sizes)[order] - (np.cumsum(n) - n)
        values = flat[np.repeat(starts, n) + np.arange(n.sum())]
        ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum([len(f) for f in found], dtype=np.int64)]
        return values, ends


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about TEXT_BYTES, so that memory doesn't follow the batch."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= TEXT_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, rank_lines: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: key and ids (array of int).

    Special tokens' strings are ordinary text. A missing or empty text has no ids; repeated rows
    and missing keys pass through; other columns are ignored.
    """
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines)
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(lines.value))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in _portions(texts):
                values, ends = encoder.encode(texts[lo:hi])
                ids = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), ids], ["key", "ids"])

    return frame.mapInArrow(run, f"key {frame.schema['key'].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, rank_lines: list[bytes], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for; a missing list counts as empty."""
    lines = encoded.sparkSession.sparkContext.broadcast(rank_lines)
    at = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(lines.value)
        tokens = np.frombuffer(b"".join(ranks), np.uint8)
        sizes, starts = np.zeros(max(ranks.values()) + 1, np.int64), np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = lengths = np.fromiter(map(len, ranks), np.int64, len(ranks))
        starts[list(ranks.values())] = np.cumsum(lengths) - lengths
        for batch in batches:
            for lo in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(lo, DECODED_ROWS)
                rows = part.column(at)
                values = rows.flatten().to_numpy(zero_copy_only=False)
                n = sizes[values]
                ends = np.concatenate([[0], np.cumsum(n)])
                content = tokens[np.repeat(starts[values] - ends[:-1], n) + np.arange(ends[-1])]
                counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
                yield pa.record_batch([*part.columns, decoded], [*batch.schema.names, out])

    schema = encoded.select("*", F.lit(b"").alias(out)).schema
    return encoded.mapInArrow(run, schema)

"""Packing of tokenised examples into training sequences of one length."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words with their leading space, contractions, numbers, symbols, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token ranks from the lines of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Rest:
    """The part of an example that is not placed yet."""

    doc: int
    ids: np.ndarray
    start: int
    free: int  # leading tokens of the example that bear no loss

    def demand(self, length: int | None = None) -> tuple[int, int, int]:
        end = len(self.ids) if length is None else self.start + length
        return end - self.start, 1, max(0, end - max(self.start, self.free))


class Packer:
    """Fills one sequence after another from a pool of examples.

    Each step places the example whose demand vector has the largest dot product with the room
    left in the sequence, dimensions weighted by the pool's mean demand. When nothing fits
    whole, the largest example is cut to fill the gap.
    """

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[Rest] = []
        self.pieces: list[tuple] = []

    def _emit(self, content: list[tuple[Rest, int, int]]) -> None:
        """Write a sequence. A short one is cut at powers of two, lengths that need no padding."""
        total = sum(n for _, _, n in content)
        sizes = [total] if total == self.limits.tokens else [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
        content = content[::-1]
        for size in sizes:
            offset = 0
            while offset < size:
                rest, start, n = content.pop()
                if n > size - offset:
                    content.append((rest, start + size - offset, n - size + offset))
                    n = size - offset
                self.pieces.append((rest.doc, start, n, len(rest.ids), self.sequence, offset, rest.ids[start : start + n].tobytes()))
                offset += n
            self.sequence += 1

    def pack(self, last: bool) -> list[tuple]:
        """Pack the pool; without `last`, stop while it can still fill whole sequences."""
        pool, self.pool = self.pool, []
        room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        need = np.array([x.demand() for x in pool], np.int64).reshape(-1, 3)
        weight = need.mean(axis=0) / room.astype(float) ** 2 if pool else room
        waiting = need[:, 0].sum()
        while waiting and (last or waiting >= 4 * self.limits.tokens):
            left, content = room.copy(), []
            while waiting and left.all():
                fits = (need[:, 0] > 0) & (need <= left).all(axis=1)
                if fits.any():
                    i = int(np.argmax(np.where(fits, need @ (weight * left), -1)))
                    n = int(need[i, 0])
                else:
                    i = int(np.argmax(need[:, 0]))
                    silent = max(0, pool[i].free - pool[i].start)
                    n = int(min(left[0], need[i, 0], silent + left[2]))
                content.append((pool[i], pool[i].start, n))
                left -= pool[i].demand(n)
                pool[i].start += n
                need[i] = pool[i].demand() if pool[i].start < len(pool[i].ids) else 0
                waiting -= n
            self._emit(content)
        self.pool = [x for x in pool if x.start < len(x.ids)]
        out, self.pieces = self.pieces, []
        return out


def pack_examples(
    docs: DataFrame,
    rank_lines: list[bytes],
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    limits: Limits = Limits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenise every whole text, append `end_id`, and pack the tokens into sequences.

    Each input partition packs its own rows in pools of `pool_size` examples and carries what is
    left to the next pool, so nothing is shuffled and memory holds one pool. Sequences obey all
    three limits at once; the tokens of an optional `prompt` column come first and bear no loss.
    Examples are cut where that fills a sequence; every token lies in exactly one piece. Special
    tokens' strings in a text are ordinary text. A missing text or prompt counts as empty and
    still gets its end token; a missing key stays missing; repeated rows are packed as often as
    they come; an empty table gives no pieces. Other columns are ignored.

    Returns one row per piece: doc_id, start (tokens of its example before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ids (little-endian unsigned 32-bit).
    """
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines.value), special_tokens={})
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if pieces := packer.pack(last):
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)

        due = pool_size
        for batch in batches:
            for doc, before, body in zip(*(c.to_pylist() for c in batch.columns)):
                head = encoding.encode_ordinary(before) if before else []
                ids = np.array([*head, *encoding.encode_ordinary(body or ""), end_id], "<u4")
                packer.pool.append(Rest(doc, ids, 0, len(head)))
                if len(packer.pool) >= due:
                    yield from rows(False)
                    due = len(packer.pool) + pool_size
        yield from rows(True)

    before = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select(F.col(key).cast("long"), before, F.col(text)).mapInArrow(run, PIECES)

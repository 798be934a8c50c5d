"""How the tokens of a byte-level vocabulary and those of a sentencepiece model line up over the same texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.storage import stored

# Single spaces between words. Tokens of either kind never reach over one, so each word of a text
# can be aligned by itself, with the space before it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
ALIGNED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, places array<int>, times array<int>, pairs array<long>, docs array<int>"
)
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_tokens(tokenizer: tokenizers.Tokenizer) -> list[bytes]:
    """The bytes of each entry. Printable characters stand for themselves, the other bytes, in order, for those from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece, with spaces for its marks and single bytes for fallback pieces."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


@dataclass
class Words:
    """Alignments of the words seen so far, by the word's place in the lists."""

    places: dict[str, int] = field(default_factory=dict)
    groups: list[str] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)
    # Tokens of each kind, groups and links of each word; words without an alignment have none.
    sizes: np.ndarray = field(default_factory=lambda: np.zeros((0, 4), np.int64))
    new_sizes: list[np.ndarray] = field(default_factory=list)


class Aligner:
    """Aligns words by both tokenizers, many in one call."""

    def __init__(self, byte_level: bytes, pieces: bytes, block_chars: int = 8192):
        self.a = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Tokens as text with what follows them: within a side, before the other side or group, at a word's end.
        self.a_text = np.array([f"{i}{s}" for i in range(len(self.a_bytes)) for s in ",|"], object)
        self.b_text = np.array([f"{i}{s}" for i in range(len(self.b_bytes)) for s in ",;\n"], object)
        self.block_chars = block_chars

    def add(self, words: list[str], known: Words) -> None:
        """Align new words. Those that a tokenizer changes get no alignment."""
        block, size = [], 0
        for word in words:
            if word != word.strip():
                # White space at the edge of a text would run into the gap beside it.
                self._align([word], known)
                continue
            block.append(word)
            size += len(word)
            if size > self.block_chars:
                self._align(block, known)
                block, size = [], 0
        if block:
            self._align(block, known)
        known.sizes, known.new_sizes = np.concatenate([known.sizes, *known.new_sizes]), []

    def _align(self, block: list[str], known: Words) -> None:
        text = " ".join(block)
        raw = f" {text}".encode()
        a = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        b = self.b.encode(text, out_type=int)
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            if len(block) > 1:
                for word in block:
                    self._align([word], known)
            else:
                self._know(known, block, [""], [np.empty(0, np.int64)], np.zeros((1, 4), np.int64))
            return
        a, b = np.array(a), np.array(b)
        # The tokens give the text back byte for byte, so their own sizes tell where each one ends.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.cumsum([len(w.encode()) + 1 for w in block])

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Between two neighbouring ends lies one token of each kind: each such stretch is one link.
        stretches = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, stretches)] << 32 | b[np.searchsorted(b_ends, stretches)]
        at = [np.searchsorted(ends, word_ends, "right") for ends in (a_ends, b_ends, cuts, stretches)]

        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_text = self.a_text[2 * a + np.isin(a_ends, cuts)]
        b_text = self.b_text[3 * b + np.isin(b_ends, cuts) + np.isin(b_ends, word_ends)]
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        groups = "".join(np.concatenate([a_text, b_text])[order].tolist()).split("\n")[:-1]
        cut = [0, *at[3].tolist()]
        sizes = np.stack([np.diff(x, prepend=0) for x in at], axis=1)
        self._know(known, block, groups, [links[i:j] for i, j in zip(cut, cut[1:])], sizes)

    @staticmethod
    def _know(known: Words, block: list[str], groups: list[str], links: list, sizes: np.ndarray) -> None:
        known.places.update(zip(block, range(len(known.groups), len(known.groups) + len(block))))
        known.groups += groups
        known.links += links
        known.new_sizes.append(sizes)


def count_links(rows: DataFrame) -> DataFrame:
    """For each linked pair of ids, the documents that hold it, and whether no pair with the same first id is in more."""
    counts = rows.select(F.explode(F.arrays_zip("pairs", "docs")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.docs").alias("n"))
    # At most as many rows as the second vocabulary has entries share a first id.
    same = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(same)).alias("best"))


def align_tokens(
    docs: DataFrame,
    byte_level: bytes,
    pieces: bytes,
    key: str = "doc_id",
    text: str = "text",
    written: Callable[[str], str] = str,
    chunk_links: int = 2_000_000,
    known_words: int = 400_000,
) -> DataFrame:
    """Align both tokenizers' tokens over each whole text, and rate each link by how common it is in all texts.

    `byte_level` is the content of a byte-level tokenizer's JSON file (A), `pieces` that of a
    sentencepiece model (B). Both read the text after one space. Where tokens of both end at the
    same byte, a group ends; tokens that overlap are linked. Words are aligned once per task and
    remembered, up to `known_words`. Links are counted in chunks of about `chunk_links`, which later meet their
    corpus-wide counts again.

    Returns per row: doc_id, n_a, n_b, n_groups, n_links, n_best (links that are in as many
    documents as any link of the same A id), count_sum (documents of each link, added up) and
    groups: ids of A and B as `a1,a2|b1;a3|b2,b3`, passed through `written`. Texts that are missing or
    empty, or that a tokenizer doesn't give back byte for byte, have zeros and no groups. Repeated
    rows count as often as they come; a missing key stays missing; an empty table gives no rows. Other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, known = Aligner(*files.value), Words()
        chunk, rows, pairs, times, held = TaskContext.get().partitionId() << 32, [], [], [], 0
        schema = pa.schema(
            [("chunk", pa.int64()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in NUMBERS), ("groups", pa.string())]
            + [("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32()))]
        )

        def flushed() -> pa.RecordBatch:
            """The chunk's documents, and one row that names their links."""
            found, places, docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            at = np.cumsum([len(p) for p in pairs])[:-1]
            full = [(chunk, *r, p, t, None, None) for r, p, t in zip(rows, np.split(places.astype(np.int32), at), times)]
            full.append((chunk, *[None] * 8, found, docs.astype(np.int32)))
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*full), schema)], schema=schema)

        for batch in batches:
            for start in range(0, len(batch), 256):
                part = [c.to_pylist() for c in batch.slice(start, 256).columns]
                split = [WORD_GAP.split(body) if body else [] for body in part[1]]
                if len(known.groups) > known_words:
                    known = Words()
                aligner.add([w for w in dict.fromkeys(w for words in split for w in words) if w not in known.places], known)
                for doc, words in zip(part[0], split):
                    places = [known.places[w] for w in words]
                    one, n = np.unique(np.array(places, np.int64), return_counts=True)
                    sizes = known.sizes[one]
                    if not words or not sizes[:, 3].all():
                        rows.append((doc, 0, 0, 0, 0, written("")))
                        pairs.append(np.empty(0, np.int64))
                        times.append(np.empty(0, np.int32))
                        continue
                    distinct, at = np.unique(np.concatenate([known.links[i] for i in one.tolist()]), return_inverse=True)
                    groups = written(";".join([known.groups[i] for i in places]))
                    rows.append((doc, *(n @ sizes).tolist(), groups))
                    pairs.append(distinct)
                    times.append(np.bincount(at, np.repeat(n, sizes[:, 3])).astype(np.int32))
                    held += len(distinct)
                if held > chunk_links:
                    yield flushed()
                    chunk, rows, pairs, times, held = chunk + 1, [], [], [], 0
        if rows:
            yield flushed()

    aligned = stored(docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, ALIGNED), "aligned-texts")
    named = aligned.where("pairs IS NOT NULL").select("chunk", "pairs", "docs")
    links = stored(count_links(named), "link-counts")
    rated = named.select(F.col("chunk").alias("part"), F.posexplode("pairs").alias("place", "pair")).join(links, "pair").select("part", "place", "n", "best")

    def rate(texts: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        n, best = np.zeros((2, len(links)), np.int64)
        n[links["place"]], best[links["place"]] = links["n"], links["best"]
        sums = [(int(t @ best[p]), int(t.astype(np.int64) @ n[p])) for p, t in zip(texts["places"], texts["times"])]
        out = texts[["doc_id", *NUMBERS, "groups"]].copy()
        out["n_best"], out["count_sum"] = (np.array(x, np.int64) for x in zip(*sums))
        return out

    texts = aligned.where("pairs IS NULL").drop("pairs", "docs")
    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    return texts.groupBy("chunk").cogroup(rated.groupBy("part")).applyInPandas(rate, out)

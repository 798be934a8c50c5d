"""Removal of passages that an earlier document holds word for word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.text import window_hashes, word_hashes

GRAM = 5  # words of an anchor
CELL_BITS = 40  # the sketch has 2**40 cells, of which only those in use are stored
RUN_BITS = 24  # a place is a window's start and, in the low bits, how many windows follow each other
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def window_cells(hashes: np.ndarray, window: int) -> np.ndarray:
    """The sketch cell of each window: that of the window's anchor, its gram with the lowest hash.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a text
    touches about a fifth as many cells as it has windows.
    """
    grams = window_hashes(hashes, min(GRAM, window))
    width, lowest, n = 1, grams, len(hashes) - window + 1
    span = window - min(GRAM, window) + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if n <= 0:
        return np.empty(0, np.int64)
    lowest = np.minimum(lowest[:n], lowest[span - width :][:n])
    return (lowest >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _runs(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive places of a document as one: index of each run's first place, and run lengths."""
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(doc, prepend=-1) != 0))
    return first, np.diff(np.append(first, len(at)))


def version(text: bytes | None) -> int:
    """Tells apart the texts of one key; never 0."""
    return xxhash.xxh3_64_intdigest(text or b"") >> 1 | 1


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows whose words also start in a document with a smaller key: key, version, and places of runs.

    The version is that of the text if its key has several texts, or else 0.

    `docs` has the columns key and text first. First pass: every partition counts the documents
    that touch each cell of a count-min sketch, and the counts are added up. The sketch has one
    wide row and is stored by cell, so it grows with the corpus, is never held in one place, and
    needs no further rows to keep apart windows that differ. It can only overestimate. Second
    pass: windows whose cell counts two documents or more are grouped by their fingerprint, and
    nothing else is. Each batch first settles its own repeats and sends a window on only for its
    smallest key, so a passage that a third of all documents hold stays a small group.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            touched = [np.unique(window_cells(word_hashes((t or b"").split()), window)) for t in batch.column(1).to_pylist()]
            at = np.repeat(np.arange(len(touched)), [len(t) for t in touched])
            yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(np.concatenate(touched))], ["key", "cell"])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            keys = batch.column(2).to_numpy()
            texts = batch.column(3).to_pylist()
            versions = np.array([version(t) if several else 0 for t, several in zip(texts, batch.column(1).to_pylist())], np.int64)
            doc, at, prints = [], [], []
            for i, (text, shared) in enumerate(zip(texts, batch.column(0))):
                hashes = word_hashes((text or b"").split())
                found = np.flatnonzero(np.isin(window_cells(hashes, window), shared.values.to_numpy()))
                doc.append(np.full(len(found), i))
                at.append(found)
                prints.append(window_hashes(hashes, window)[found].view(np.int64))
            if not doc:
                continue
            doc, at, prints = np.concatenate(doc), np.concatenate(at), np.concatenate(prints)
            key = keys[doc]
            order = np.lexsort((key, prints))
            starts = np.diff(prints[order], prepend=~prints[order[:1]]) != 0
            smallest = np.empty_like(key)
            smallest[order] = key[order][np.flatnonzero(starts)[np.cumsum(starts) - 1]]
            open_ = key == smallest
            yield pa.record_batch([pa.array(x) for x in (prints[open_], key[open_], at[open_] << RUN_BITS | 1, versions[doc[open_]], np.zeros(open_.sum(), bool))], names)
            doc, at, key = doc[~open_], at[~open_], key[~open_]
            first, length = _runs(doc, at)
            place = at[first] << RUN_BITS | length
            yield pa.record_batch([pa.array(x) for x in (place * 0x5851F42D4C957F2D ^ key[first], key[first], place, versions[doc[first]], np.ones(len(first), bool))], names)

    names = ["print", "key", "place", "version", "settled"]
    touched = docs.select("key", "text").mapInArrow(cells, "key long, cell long")
    crowded = touched.groupBy("cell").agg(F.count("key").alias("n")).where("n > 1").select("cell")
    shared = touched.join(crowded, "cell").groupBy("key").agg(F.collect_list("cell").alias("cells"))
    hashed = docs.groupBy("key").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    several = hashed.where("low < high").select("key", F.lit(True).alias("several"))
    found = docs.join(shared, "key", "left").join(several, "key", "left").select("cells", "several", *docs.columns)
    found = found.mapInArrow(suspects, "print long, key long, place long, version long, settled boolean")
    first = F.min(F.when(~F.col("settled"), F.col("key"))).over(Window.partitionBy("print"))
    return found.withColumn("first", first).where("settled or key > first").select("key", "version", "place")


def cut(text: bytes, places: np.ndarray, window: int) -> tuple[bytes, int, int]:
    """The text without the words that the windows cover, its number of words, and of those cut.

    White space before a removed passage stays, and that after it goes.
    """
    words = [m.span() for m in _WORD.finditer(text)]
    cover = np.zeros(len(words) + 1, np.int64)
    starts, lengths = places >> RUN_BITS, places & ((1 << RUN_BITS) - 1)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + lengths + window - 1, -1)
    gone = np.cumsum(cover[:-1]) > 0
    kept, at = [], 0
    for i in np.flatnonzero(np.diff(gone, prepend=False, append=False)):
        # Here a run of removed words begins, or ends before word i.
        start = words[i][0] if i < len(words) else len(text)
        if i < len(words) and gone[i]:
            kept.append(text[at:start])
        at = start
    if not (len(gone) and gone[-1]):
        kept.append(text[at:])
    return b"".join(kept), len(words), int(gone.sum())


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Cut each word that lies in `window` consecutive words also found in a document with a smaller key.

    Windows are judged on the texts as given, so the first document keeps a passage whole and all
    others lose it. A passage repeated only within one document, or between rows that repeat its
    key, stays; each text of such a key is cut by itself. Rows without a key are neither cut nor the
    reason for a cut. Texts shorter than a window are left alone, and a missing text stays missing.

    Returns the documents with the text cut, and the columns n_words (before) and n_removed,
    which replace existing ones of these names.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = [F.col(c).alias(f"in_{i}") for i, c in enumerate(columns) if c not in (key, text)]
    # Both joins take the same columns by the same key, so the texts are shuffled once.
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"), *others)
    # Versions are listed, in the order of the places, only for a key that has several texts.
    versions = F.collect_list(F.when(F.col("version") != 0, F.col("version"))).alias("versions")
    removed = repeated_windows(source, window).groupBy("key").agg(F.collect_list("place").alias("places"), versions)
    joined = source.join(removed, "key", "left").select("places", "versions", *source.columns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, places, versions in zip(batch.column(3).to_pylist(), batch.column(0), batch.column(1)):
                at = places.values.to_numpy() if places.is_valid else np.empty(0, np.int64)
                if places.is_valid and len(versions.values):
                    at = at[versions.values.to_numpy() == version(body)]
                if len(at):
                    out.append(cut(body, at, window))
                else:
                    out.append((body, len((body or b"").split()), 0))
            texts, words, gone = zip(*out) if out else ((), (), ())
            yield pa.record_batch(
                [batch.column(2), pa.array(texts, pa.binary()), *batch.columns[4:], pa.array(words, pa.int64()), pa.array(gone, pa.int64())],
                [*batch.schema.names[2:], "n_words", "n_removed"],
            )

    zero = F.lit(0).cast("long")
    done = joined.mapInArrow(apply, source.withColumns({"n_words": zero, "n_removed": zero}).schema)
    names = {key: "key", text: "text"} | {c: f"in_{i}" for i, c in enumerate(columns)} | {key: "key", text: "text"}
    return done.select(*(F.col(names[c]).cast(docs.schema[c].dataType).alias(c) for c in columns), "n_words", "n_removed")

"""Language identification by compression with one zstandard dictionary per language."""

from __future__ import annotations

import pickle
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlens.llm.storage import broadcast_model, stored

UNKNOWN = "und"
BLOCK = 4096  # bytes of text that are compressed at a time
LEVEL = 3
# Digits, ASCII punctuation and white space tell nothing about the language.
_PLAIN = bytes(32 if chr(b) in string.digits + string.punctuation + string.whitespace else b for b in range(256))


def plain(text: str) -> bytes:
    """The text's different words, lower-cased, without digits and ASCII punctuation.

    Each word counts once, or a line that is repeated many times would hide all others.
    """
    return b" ".join(dict.fromkeys(text.lower().encode("utf-8", "replace").translate(_PLAIN).split()))


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionaries by language, sorted by name."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.dictionaries.values():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False))
        return made


def equal_share(sizes: list[int], total: int) -> int:
    """The largest share for which all sizes, each cut to it, fit in `total`: small ones leave room to the others."""
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > total:
            return total // (len(sizes) - i)
        total -= size
    return max(sizes, default=0)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 400, dictionary_bytes: int = 1 << 17) -> LanguageModel:
    """Learn a dictionary per language from about `sample_docs` different labelled texts of each.

    The sample is drawn by a hash of the text, so its size stays the same at any input size, and
    copies count once. Each sampled text gets an equal share of the dictionary: all its words if
    they fit, or else those from a hashed position on, so that a common opening can't fill it. Rows
    without text or language teach nothing; a text that is labelled with several languages may
    teach each of them. No labelled rows give an empty model.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("hash", F.xxhash64("text", "lang"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("n")).collect()}
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, F.lit(sample_docs / max(1, n))).otherwise(share)
    drawn = rows.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["lang", "hash"])

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for body, at in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = plain(body).split()
                start = (at >> 20) % max(1, len(words))
                found.append(b"".join(w + b" " for w in words[start:] + words[:start]))
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], ["lang", "words", "hash"])

    sample = stored(drawn.mapInArrow(turned, "lang string, words binary, hash long"), "language-sample")
    sizes = defaultdict(list)
    for r in sample.select("lang", F.octet_length("words").alias("size")).collect():
        sizes[r["lang"]].append(r["size"])
    room = F.lit(0)
    for name, found in sizes.items():
        room = F.when(F.col("lang") == name, F.lit(equal_share(found, dictionary_bytes))).otherwise(room)
    parts = defaultdict(list)
    for r in sorted(sample.select("lang", "hash", F.substring("words", F.lit(1), room).alias("words")).collect()):
        parts[r["lang"]].append(bytes(r["words"]))
    return LanguageModel({k: b"".join(parts[k]) for k in sorted(parts) if any(parts[k])})


@dataclass(frozen=True)
class Verdict:
    language: str
    score: float
    rejected: bool


class Judge:
    """A model ready to use in one task."""

    def __init__(self, model: LanguageModel, margin: float):
        self.names, self.compressors, self.margin = list(model.dictionaries), model.compressors(), margin

    def __call__(self, text: str | None) -> Verdict:
        if not self.names or not any(map(str.isalpha, text or "")):
            return Verdict(UNKNOWN, 0.0, True)
        body = plain(text)
        blocks = [body[i : i + BLOCK] for i in range(0, len(body), BLOCK)] or [b""]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors], float)
        best = int(sizes.argmin())
        score = 1 / np.exp((sizes[best] - sizes) / 2).sum()
        second = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
        return Verdict(self.names[best], float(score), bool(second - sizes[best] < self.margin * sizes[best]))


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", margin: float = 0.005) -> DataFrame:
    """The language whose dictionary compresses each whole text best.

    The words of the whole text are compressed in blocks, so every part of a long text counts. The
    score is the softmax of the saved bytes, from 1/languages to 1. `rejected` marks texts whose
    best and second-best sizes differ by less than `margin` of the best, and texts without a letter,
    which also get the language `und` and score 0. Ties go to the first language by name. Missing
    keys and repeated rows pass through; other columns are ignored; an empty model rejects all.

    Returns key, lang_pred, score and rejected.
    """
    shared = broadcast_model(docs, model)
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(pickle.loads(shared.value), margin)
        for batch in batches:
            found = [judge(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([v.language for v in found], pa.string()), pa.array([v.score for v in found], pa.float64()), pa.array([v.rejected for v in found], pa.bool_())]
            yield pa.record_batch([batch.column(0), *columns], ["key", "lang_pred", "score", "rejected"])

    schema = f"key {frame.schema['key'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return frame.mapInArrow(run, schema).withColumnRenamed("key", key)


def with_clear_language(docs: DataFrame, model: LanguageModel, text: str = "text", margin: float = 0.005) -> DataFrame:
    """The documents that `identify` doesn't reject, filtered in one pass without a join.

    An empty model, learnt from a corpus without language labels, can't tell languages apart, so
    then only texts without a letter go.
    """
    shared, at = broadcast_model(docs, model), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(pickle.loads(shared.value), margin)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            clear = [not judge(t).rejected if judge.names else any(map(str.isalpha, t or "")) for t in texts]
            yield batch.filter(pa.array(clear, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Quality scores from random-indexing word vectors and a two-layer network."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlens.llm.sampling import label_sample
from convlens.llm.storage import broadcast_model
from convlens.llm.text import word_hashes

BUCKETS = 1 << 14  # of word forms
SIZE = 32  # of a vector
REACH = 4  # neighbouring forms on either side that make a form's context


def index_vectors() -> np.ndarray:
    """A fixed sparse vector for each bucket: two ones and two minus ones."""
    rng = np.random.default_rng(11)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    places = rng.permuted(np.tile(np.arange(SIZE), (BUCKETS, 1)), axis=1)[:, :4]
    np.put_along_axis(out, places, np.array([1, 1, -1, -1], np.float32), axis=1)
    return out


def word_forms(words: list[bytes]) -> np.ndarray:
    """Two buckets per word: the word itself, and its last three bytes, which rare words share."""
    out = np.empty(2 * len(words), np.int64)
    out[::2] = word_hashes(words) % np.uint64(BUCKETS)
    out[1::2] = word_hashes([w[-3:] + b"-" for w in words]) % np.uint64(BUCKETS)
    return out


def corpus_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Random indexing over all texts: a bucket's vector is the sum of its neighbours' index vectors.

    Each partition adds up one matrix of fixed size; the matrices are summed by bucket. Returns
    the vectors at unit length, scaled down for frequent forms.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total, n = index_vectors(), np.zeros((BUCKETS, SIZE)), np.zeros(BUCKETS)
        for batch in batches:
            for body in batch.column(0).to_pylist():
                forms = word_forms((body or b"").split())
                for lo in range(0, len(forms), 1 << 16):
                    part = forms[lo : lo + (1 << 16)]
                    sums = np.concatenate([np.zeros((REACH + 1, SIZE), np.float32), np.cumsum(index[part], axis=0), np.zeros((REACH, SIZE), np.float32)])
                    sums[len(part) + REACH + 1 :] = sums[len(part) + REACH]
                    around = sums[2 * REACH + 1 :] - sums[: len(part)] - index[part]
                    order = np.argsort(part, kind="stable")
                    first = np.flatnonzero(np.diff(part[order], prepend=-1))
                    if len(first):
                        total[part[order[first]]] += np.add.reduceat(around[order], first, axis=0)
                n += np.bincount(forms, minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(n), *map(pa.array, total.T.copy())], names)

    names = ["bucket", "n", *(f"v{i}" for i in range(SIZE))]
    parts = docs.select(F.col(text).cast("binary")).mapInArrow(contexts, ", ".join(f"{c} {'long' if c == 'bucket' else 'double'}" for c in names))
    summed = parts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in names[1:])).collect()
    out, n = np.zeros((BUCKETS, SIZE)), np.zeros(BUCKETS)
    for row in summed:
        n[row[0]], out[row[0]] = row[1], row[2:]
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    share = n / max(1, n.sum())
    return (out * (1e-3 / (1e-3 + share))[:, None]).astype(np.float32)


def pooled(text: bytes | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors, its length, and the share of different words."""
    words = (text or b"").split()
    if not words:
        return np.zeros(2 * SIZE + 3, np.float32)
    found = vectors[word_forms(words)]
    n = len(words)
    # Words that differ, against what a text of this length would have by a square-root law.
    different = len(set(words))
    return np.concatenate([found.mean(axis=0), found.std(axis=0), [np.log(n), different / n, different / n**0.8]]).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """Standardised inputs, one hidden layer of rectified units, and a calibrated output."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    shift: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        margin = np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2
        return 1 / (1 + np.exp(-np.clip(margin / self.temperature + self.shift, -30, 30)))


def _log_loss(margin: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(y > 0, -margin, margin))))


def fit_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, prior: float, hidden: int = 32, epochs: int = 40, decay: float = 1e-4) -> Network:
    """Train on four fifths of the rows; choose the temperature that fits the others best.

    `prior` is the true share of label 1, which a balanced sample doesn't have.
    """
    rng = np.random.default_rng(5)
    prior = float(np.clip(prior, 1e-3, 1 - 1e-3))
    log_odds = np.log(prior / (1 - prior))
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(2 * SIZE + 3), np.ones(2 * SIZE + 3))
    layers = [rng.normal(0, (2 / len(mean)) ** 0.5, (len(mean), hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not 0 < y.sum() < len(y):
        return Network(vectors, mean, scale, layers, 1.0, log_odds)
    layers[2] = rng.normal(0, hidden**-0.5, hidden)
    z, order = (x - mean) / scale, rng.permutation(len(y))
    held, train = order[: len(y) // 5], order[len(y) // 5 :]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            w1, b1, w2, b2 = layers
            h = np.maximum(z[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * w2 * (h > 0)
            grads = [z[rows].T @ back + decay * w1, back.sum(axis=0), h.T @ error + decay * w2, np.array([error.sum()])]
            step += 1
            for p, g, (m, s) in zip(layers, grads, moments):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    w1, b1, w2, b2 = layers
    margin = np.maximum(z[held] @ w1 + b1, 0) @ w2 + b2
    temperature = min(np.geomspace(0.5, 8, 41), key=lambda t: _log_loss(margin / t, y[held])) if len(held) else 1.0
    rate = y.mean()
    return Network(vectors, mean, scale, layers, float(temperature), float(log_odds - np.log(rate / (1 - rate))))


def _pool(frame: DataFrame, vectors: np.ndarray) -> DataFrame:
    shared = frame.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(t, shared.value).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["x", "label"])

    return frame.select(F.col("text").cast("binary"), "label").mapInArrow(run, "x binary, label int")


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = 8000) -> Network:
    """Word vectors from all texts; the network from about `per_class` labelled texts of each label.

    Labels of unknown documents are ignored. With one label only, or none, every text gets the
    share of good labels.
    """
    vectors = corpus_vectors(docs, text)
    sample, counts = label_sample(labels, key, label, per_class)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    drawn = sorted((r["x"], r["label"]) for r in _pool(rows, vectors).collect())
    x = np.array([np.frombuffer(v, np.float32) for v, _ in drawn]).reshape(-1, 2 * SIZE + 3)
    return fit_network(vectors, x, np.array([y for _, y in drawn], float), counts.get(1, 0) / max(1, sum(counts.values())))


def score_quality(docs: DataFrame, model: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each whole text is good: key and score.

    A missing text counts as empty, and empty texts are scored like others. Repeated rows and
    missing keys pass through; other columns are ignored.
    """
    shared = broadcast_model(docs, model)
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = pickle.loads(shared.value)
        for batch in batches:
            x = np.array([pooled(t, network.vectors) for t in batch.column(1).to_pylist()]).reshape(-1, 2 * SIZE + 3)
            yield pa.record_batch([batch.column(0), pa.array(network.scores(x), pa.float64())], ["key", "score"])

    return frame.mapInArrow(run, f"key {frame.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)

"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlens.llm.sampling import label_sample
from convlens.llm.storage import broadcast_model

BITS = 20  # of a term's hash
STEMS = (4, 6)  # leading characters of a word that stand for all its endings


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-cased words and of their first characters."""
    words = {w.strip(string.punctuation) for w in set((text or "").lower().split())}
    terms = words | {w[:n] + "-" for w in words for n in STEMS if len(w) >= n}
    terms.discard("")
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(t) & ((1 << BITS) - 1) for t in terms), np.int64, len(terms)))


@dataclass(frozen=True)
class FactorizationMachine:
    """bias + w.x + the sum of <v_i, v_j> over all pairs of terms that a text holds."""

    terms: np.ndarray  # sorted hashes that the model knows
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        at = np.searchsorted(self.terms, found)
        at = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == found)] if len(self.terms) else at[:0]
        v = self.factors[at]
        pairs = (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def _descend(rows: list[np.ndarray], y: np.ndarray, size: int, rank: int, epochs: int, rate: float, shrink: float) -> tuple[float, np.ndarray]:
    """Fit the bias and, for each of `size` terms, its weight and factors: logistic loss, Adam steps.

    `rows` are the terms of each text. Each step also moves every parameter towards 0 by `shrink`
    of a full step, so only those whose gradient mostly has one sign leave 0.
    """
    rng = np.random.default_rng(7)
    share = y.mean()
    params = np.hstack([np.zeros((size, 1)), rng.normal(0, 0.05, (size, rank))])
    # The last row is the bias.
    params = np.vstack([params, np.zeros((1, rank + 1))])
    params[-1, 0] = np.log(share / (1 - share))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
            # The bias is a term of every text, and has no factors.
            terms = np.concatenate([x for i in batch for x in (rows[i], [size])]).astype(np.int64)
            lengths = np.array([len(rows[i]) + 1 for i in batch])
            starts, text = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(batch)), lengths)
            found = params[terms]
            sums = np.add.reduceat(found, starts, axis=0)
            squares = np.add.reduceat((found[:, 1:] ** 2).sum(axis=1), starts)
            margin = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
            error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[batch]) / len(batch))[text]
            slopes = [error, *(error[:, None] * (sums[text, 1:] - found[:, 1:])).T]
            gradient = np.stack([np.bincount(terms, g, size + 1) for g in slopes], axis=1) + 1e-5 * params
            gradient[-1, 1:] = 0
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            params[:-1] = np.sign(params[:-1]) * np.maximum(np.abs(params[:-1]) - shrink * rate, 0)
            params[-1, 1:] = 0
    return float(params[-1, 0]), params[:-1]


def _rows(docs: list[np.ndarray], terms: np.ndarray) -> list[np.ndarray]:
    """Each text's hashes as positions in the sorted `terms`, without those that aren't in it."""
    at = np.full(1 << BITS, -1)
    at[terms] = np.arange(len(terms))
    return [found[found >= 0] for found in (at[d] for d in docs)]


def fit_machine(docs: list[np.ndarray], y: np.ndarray, prior: float, min_docs: int = 3, rank: int = 8) -> FactorizationMachine:
    """Fit on all terms that `min_docs` texts hold. `prior` is the true share of label 1, which the sample may not have.

    A first fit shrinks what it learns, so a term that tells nothing alone or with another one ends
    with neither weight nor factors. Shrinking also weakens the terms that are left, so a second fit
    learns these anew without it.
    """
    prior = np.clip(prior, 1e-3, 1 - 1e-3)
    terms, bias, params = np.empty(0, np.int64), float(np.log(prior / (1 - prior))), np.empty((0, rank + 1))
    if 0 < y.sum() < len(y):
        terms = np.flatnonzero(np.bincount(np.concatenate(docs), minlength=1 << BITS) >= min_docs)
        _, params = _descend(_rows(docs, terms), y, len(terms), rank=4, epochs=20, rate=0.01, shrink=0.5)
        terms = terms[params.any(axis=1)]
        learnt, params = _descend(_rows(docs, terms), y, len(terms), rank=rank, epochs=40, rate=0.02, shrink=0)
        bias += learnt - float(np.log(y.mean() / (1 - y.mean())))
    return FactorizationMachine(terms, bias, params[:, 0], params[:, 1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 6000) -> FactorizationMachine:
    """Fit on a sample of about `per_class` labelled texts of each label.

    Labels of unknown documents are ignored. With one label only, or none, the model gives every
    text the share of toxic labels.
    """
    sample, counts = label_sample(labels, key, label, per_class)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key").select("text", "label")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_terms(t).astype("<i4").tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["terms", "label"])

    drawn = sorted((r["terms"], r["label"]) for r in rows.mapInArrow(terms, "terms binary, label int").collect())
    found = [np.frombuffer(t, "<i4") for t, _ in drawn]
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_machine(found, np.array([y for _, y in drawn], float), prior)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each whole text is toxic: key and score.

    A missing or empty text gets the score of a text without known terms. Repeated rows and
    missing keys pass through; other columns are ignored.
    """
    shared = broadcast_model(docs, model)
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = pickle.loads(shared.value)
        for batch in batches:
            scores = [machine.score(hashed_terms(t)) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    return frame.mapInArrow(run, f"key {frame.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)

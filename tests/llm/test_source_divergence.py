"""Source differences against a plain version over whole vocabularies."""

import random
import re
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from convlens.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, p int, part string"


def plain_audit(rows, min_docs, top):
    found, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        found[lang, source].update(words)
        docs[lang].update(set(words))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for a, s in found if a == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(found[lang, s]) for s in sources}
        q = shares(sum((found[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if found[lang, s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of many sources, with missing values, a language without a vocabulary and sources without words."""
    rng = random.Random(3)
    words = ["The", "the", "ÄRGER", "ärger", "日本", "don't", "x9y", "a_b", "é", "é"] + [f"w{c}" for c in "abcdefghijkl"]
    out = [(None, "en", "web"), ("", "en", "silent"), ("123 !?", "en", "digits"), ("one text", "xx", "a"), ("other", "xx", "b"), ("alone", "yy", None), (None, None, None)]
    for _ in range(400):
        source = rng.choice(["web", "web", "web", "Web", None, *(f"s{i}" for i in range(12))])
        out.append((" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))), rng.choice(["en", "en", "de"]), source))
    return out


def test_audit_equals_plain_version(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(1, *r, "t", 1, 2, "x") for r in rows], SCHEMA).repartition(3)
    want = plain_audit(rows, 5, 4)
    distances = source_divergence.pair_distances
    for limits in ({}, {"cells": 40, "tile": 3}):
        monkeypatch.setattr(source_divergence, "pair_distances", partial(distances, **limits))
        got = [(r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in source_divergence.audit_sources(docs, min_docs=5, top=4).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    n, total, terms = 3 * 10**15 + 1, 7 * 10**17 + 3, 10**7
    row = spark.range(1).select(source_divergence.smoothed_share(F.lit(n), F.lit(total), F.lit(terms)).alias("p")).first()
    assert row.p == 1 + 10**9 * (n + 5) // (total + 5 * terms)

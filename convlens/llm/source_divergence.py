"""How far the sources of each language differ in the words they use."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.storage import stored

# ASCII letters in lower case and all bytes of other characters make words; the rest separates them.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])


def term_counts(docs: DataFrame, lang: str, source: str, text: str, held: int = 300_000) -> DataFrame:
    """Occurrences of each term in each group, and the documents that hold it: lang, source, term, n, docs.

    Every group also has a row without a term. Each task adds up its documents and passes sums on
    once it holds `held` of them, so neither a frequent word nor a large source grows a task.
    """

    def flushed(groups: dict) -> pa.RecordBatch:
        rows = [(*key, term, *sums) for key, terms in groups.items() for term, sums in terms.items()]
        rows += [(*key, None, 0, 0) for key in groups]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), COUNTS)], schema=COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, dict[bytes, list[int]]] = {}
        size = 0
        for batch in batches:
            for *key, body in zip(*(c.to_pylist() for c in batch.columns)):
                terms = groups.setdefault(tuple(key), {})
                size -= len(terms)
                for term, n in Counter(body.translate(TO_WORDS).split()).items():
                    if sums := terms.get(term):
                        sums[0] += n
                        sums[1] += 1
                    else:
                        terms[term] = [n, 1]
                size += len(terms)
                if size > held:
                    yield flushed(groups)
                    groups, size = {}, 0
        if groups:
            yield flushed(groups)

    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (lang, source)), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    parts = read.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths, as if each term had occurred five more times.

    Decimals keep it exact where a billion times the count no longer fits 64 bits.
    """
    wide = "decimal(38,0)"
    above, below = (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"), (total + 5 * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", above.cast(wide), below)


def pair_distances(shares: DataFrame, groups: DataFrame, cells: int = 2_000_000, tile: int = 1000) -> DataFrame:
    """Sum of absolute share differences for each pair of sources of a language: lang, source, item, value.

    `shares` (lang, source, term, p) holds the terms that a source uses, `groups` (lang, source,
    rest, terms, sources) the share of all terms that it doesn't use, with the language's number of terms and
    sources. Terms are dealt out in blocks and sources in tiles, so that a task compares tables of
    about `cells` values; their sums are added up.
    """
    tiles = (1 + F.col("sources") / tile).cast("int")
    blocks = (1 + F.col("terms") * F.least("sources", F.lit(2 * tile)) / cells).cast("int")
    placed = groups.withColumns({"tiles": tiles, "blocks": blocks}).withColumn("own", F.pmod(F.hash("source"), "tiles"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.select("lang", "source", "rest", "blocks", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    keys = ["lang", "a", "b", "block"]
    left = shares.join(placed, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    # New names for the columns that both sides take from `placed`, so that Spark can tell them apart.
    left = left.select(*(F.col(c).alias(c) for c in keys), "source", "term", "p")
    right = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(*keys, "source", "rest", "own")

    def compare(used: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values(["own", "source"], ignore_index=True)
        names, (term, terms) = sources["source"].to_numpy(object), pd.factorize(used["term"])
        table = np.repeat(sources["rest"].to_numpy(np.int64)[:, None], len(terms), axis=1)
        table[pd.Index(names).get_indexer(used["source"].to_numpy(object)), term] = used["p"]
        # Within a tile each source meets the later ones; between two tiles, those of the second.
        first = int((sources["own"] == sources["a"][0]).sum())
        start = [i + 1 if sources["a"][0] == sources["b"][0] else first for i in range(first)]
        value = [np.abs(table[s:] - table[i]).sum(axis=1) for i, s in enumerate(start)]
        left_names = np.repeat(names[:first], [len(v) for v in value])
        items = np.concatenate([names[:0], *(names[s:] for s in start)])
        lang = np.full(len(items), sources["lang"][0], object)
        return pd.DataFrame({"lang": lang, "source": left_names, "item": items, "value": np.concatenate([np.empty(0, np.int64), *value])})

    sums = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by the words of their whole texts.

    A term is a run of letters, ASCII ones lower-cased, and of any other characters outside ASCII.
    A language's vocabulary holds the terms that occur in `min_docs` of its documents. For each
    source, part `pair` ranks the language's other sources by the sum of all differences in term
    shares, and part `term` names the `top` terms that it uses most above the language's own share.

    Missing texts, languages and sources count as empty ones; repeated rows count as often as they
    come. Sources without terms are compared too; with an empty vocabulary all distances are 0. A
    language with one source has no pairs, and an empty table gives no rows. Other columns are ignored.
    Returns lang, source, part, item, value (billionths) and rank.
    """
    counts = stored(term_counts(docs, lang, source, text), "term-counts")
    used = counts.where("term IS NOT NULL")
    kept = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = stored(kept.select("lang", "term", "lang_n"), "kept-terms")
    vocabularies = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))

    used = used.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(vocabularies, "lang", "left")
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = stored(groups.join(sources, "lang").na.fill(0, ["total", "terms", "lang_total"]), "source-groups")

    p = smoothed_share(F.col("n"), F.col("total"), F.col("terms"))
    q = smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    shares = stored(used.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")), "term-shares")

    rest = F.when(F.col("terms") > 0, smoothed_share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    pairs = pair_distances(shares.drop("q"), groups.select("lang", "source", rest.alias("rest"), "terms", "sources"))
    pairs = pairs.withColumn("part", F.lit("pair"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")

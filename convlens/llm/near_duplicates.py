"""Near duplicates: an exact Jaccard join on word shingles, and the groups that its links form."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.components import components
from convlens.llm.storage import stored, temporary
from convlens.llm.text import shingle_set

SIZE = 5  # words of a shingle
SIMILARITY = Fraction(3, 4)
MATCHES = 2 ** np.arange(10)  # choices for the matches that a prefix asks for
VERIFY_COST = 16  # of one candidate, in index entries
CHANCE = 1 / 16  # that another document shares a rare shingle
CROWD = 64  # documents in a list above which pairs are not listed
KNOWN = 1 << 20  # frequent shingles whose counts every task gets to see
ROWS = 1000  # handled at a time, to bound memory


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(lo, ROWS) for batch in batches for lo in range(0, len(batch), ROWS))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity; empty sets never do."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return bool(shared) and shared * SIMILARITY.denominator >= (len(a) + len(b) - shared) * SIMILARITY.numerator


class Frequencies:
    """Estimated counts of frequent shingles, and the order they give: rare first, ties by value."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        order = np.argsort(values)
        self.values, self.counts = values[order], counts[order]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.values):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(self.values, shingles), len(self.values) - 1)
        return np.where(self.values[at] == shingles, self.counts[at], 0)


def prefix(shingles: np.ndarray, frequencies: Frequencies) -> tuple[np.ndarray, int, int]:
    """A document's index entries, how many of them a similar one must share, and how many are rare.

    A similar document shares at least `least` of the n shingles, so the two share m entries if
    both list their first n - least + m. The document takes the m with the lowest estimated cost:
    entries to read, plus candidates to verify, of which there are at most the entries' frequencies
    divided by m.
    """
    counts = frequencies.of(shingles)
    order = np.lexsort((shingles, counts))
    n = len(shingles)
    least = -(-n * SIMILARITY.numerator // SIMILARITY.denominator)
    choices = MATCHES[MATCHES <= max(1, least)]
    lengths = n - least + choices
    others = np.cumsum(counts[order] + CHANCE)[lengths - 1]
    best = int(np.argmin(lengths + others + VERIFY_COST * others / choices))
    taken = order[: lengths[best]]
    return shingles[taken], int(choices[best]), int((counts[taken] == 0).sum())


def count_shingles(docs: DataFrame) -> tuple[DataFrame, Frequencies]:
    """Each document's number of shingles, and counts of the shingles that are frequent.

    A batch reports the shingles that two or more of its documents hold, so shingles that appear
    in a fixed share of the documents are found at any corpus size. Only the order of index
    entries depends on these counts, not the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, SIZE) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int64())], names)
            values = np.concatenate(sets)
            del sets
            values.sort()
            values, more = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
            yield pa.record_batch([pa.nulls(len(values), pa.int64()), pa.array(more + 1), pa.array(values.view(np.int64))], names)

    names = ["key", "n", "shingle"]
    found = stored(docs.mapInArrow(run, "key long, n long, shingle long"), "shingle-counts")
    frequent = found.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(KNOWN)
    table = frequent.toArrow()
    known = Frequencies(table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy())
    return found.where("shingle is null").select("key", "n"), known


def index_entries(docs: DataFrame, known: Frequencies) -> DataFrame:
    """Index entries that two or more documents share, with the size of their list.

    `crowded` is the number of a document's entries in lists that are too long for pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known.values, known.counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Frequencies(*shared.value)
        for batch in _slices(batches):
            batch = batch.filter(batch.column(0).is_valid())
            sets = [shingle_set(t, SIZE) for t in batch.column(1).to_pylist()]
            found = [prefix(s, frequencies) if len(s) else (s, 0, 0) for s in sets]
            at = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            values = np.concatenate([f[0] for f in found] or [np.empty(0, np.uint64)]).view(np.int64)
            facts = [np.array(c, np.int64)[at] for c in ([len(s) for s in sets], [f[1] for f in found], [f[2] for f in found])]
            yield pa.record_batch([pa.array(values), batch.column(0).take(pa.array(at)), *map(pa.array, facts)], names)

    names = ["entry", "key", "n", "need", "rare"]
    crowded = F.count(F.when(F.col("size") > CROWD, 1)).over(Window.partitionBy("key"))
    with temporary(docs.mapInArrow(run, ", ".join(f"{c} long" for c in names)), "index-entries") as entries:
        lists = entries.groupBy("entry").agg(F.count("key").alias("size")).where("size > 1")
        return stored(entries.join(lists, "entry").withColumn("crowded", crowded), "shared-entries")


def hub_pairs(entries: DataFrame) -> DataFrame:
    """Members of crowded lists (a) with the list's hub (b).

    The hub is the document with the fewest rare entries: among edited copies, the least edited.
    """
    crowded = entries.where(F.col("size") > CROWD)
    hubs = crowded.groupBy("entry").agg(F.min(F.struct("rare", "n", "key")).alias("hub")).select("entry", F.col("hub.key").alias("b"))
    return crowded.join(hubs, "entry").where("key <> b").select(F.col("key").alias("a"), "b").distinct()


def _pairs(lists: DataFrame, entry: str, allowed: Column, *facts: str) -> DataFrame:
    """Pairs of documents in one list; facts of the two are named a_ and b_."""
    a, b = (lists.select(entry, *(F.col(c).alias(f"{side}_{c}") for c in ("key", *facts))) for side in "ab")
    return a.join(b, entry).where((F.col("a_key") < F.col("b_key")) & allowed)


def listed_pairs(entries: DataFrame) -> DataFrame:
    """Candidates from short lists: pairs of similar length that share as many entries as both ask for.

    Entries in crowded lists are not counted here, so a document with such entries may lack them.
    """
    similar = F.least("a_n", "b_n") * SIMILARITY.denominator >= F.greatest("a_n", "b_n") * SIMILARITY.numerator
    pairs = _pairs(entries.where(F.col("size") <= CROWD), "entry", similar, "n", "need", "crowded")
    enough = F.count(F.lit(1)) + F.first(F.least("a_crowded", "b_crowded")) >= F.first(F.least("a_need", "b_need"))
    return pairs.groupBy("a_key", "b_key").agg(enough.alias("enough")).where("enough").select(F.col("a_key").alias("a"), F.col("b_key").alias("b"))


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add both texts to pairs (a, b), sorted so that a b's rows follow each other in a task."""
    first = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("a_text")), "a")
    return first.join(texts.select(F.col("key").alias("b"), F.col("text").alias("b_text")), "b").select("a", "b", "a_text", "b_text")


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    last, b_set = None, np.empty(0, np.uint64)
    for a, b, a_text, b_text in zip(*(c.to_pylist() for c in batch.columns)):
        if b != last:
            last, b_set = b, shingle_set(b_text, SIZE)
        yield a, b, shingle_set(a_text, SIZE), b_set


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole texts reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [(a, b) for a, b, x, y in _sets(batch) if linked(x, y)]
            yield pa.record_batch([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return with_texts(pairs, texts).mapInArrow(run, "a long, b long")


def against_hubs(pairs: DataFrame, texts: DataFrame, known: Frequencies) -> DataFrame:
    """Compare members of crowded lists with their hub; index the others by how they differ from it.

    Documents linked to the hub c are connected already. A document x that isn't linked to c can be
    similar to a member y only if both differ from c in the same shingles. With D for the shingles
    in which a document and c differ, similarity asks for 7 |D(x) - D(y)| <= |x| + |y| (symmetric
    difference), and x not being linked to c means 7 |D(x)| > |x| + |c|; so the two share more
    than g(y) = (|D(y)| + (|c| - |y|) / 7) / 2 elements of D(y). Hence a shared element is among
    the first |D(y)| - floor(g(y)) of y. Shingles that c lacks come first in this order, and those
    are rare where c is the text that the others were edited from.

    Returns links (a, b) and index entries (a, entry, role): role 0 for the first elements of a
    linked document, 1 for those of another one, 2 for the latter's remaining elements.
    """
    shared = pairs.sparkSession.sparkContext.broadcast((known.values, known.counts))
    sum_, difference = SIMILARITY.denominator + SIMILARITY.numerator, SIMILARITY.denominator - SIMILARITY.numerator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Frequencies(*shared.value)
        for batch in _slices(batches):
            links, docs, entries, roles = [], [], [], []
            for a, b, x, c in _sets(batch):
                is_linked = linked(x, c)
                if is_linked:
                    links.append((a, b))
                differ = np.setxor1d(x, c, assume_unique=True)
                order = np.lexsort((differ, frequencies.of(differ), np.isin(differ, c, assume_unique=True)))
                first = len(differ) - (sum_ * len(differ) + difference * (len(c) - len(x))) // (2 * sum_)
                taken = differ[order[:first] if is_linked else order]
                docs.append(np.full(len(taken), a))
                entries.append((taken * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(b % 2**64)).view(np.int64))
                roles.append(np.where(np.arange(len(taken)) < first, 0 if is_linked else 1, 2))
            n = len(links)
            columns = [np.concatenate([np.array([l[i] for l in links], np.int64), *more]).astype(np.int64) for i, more in ((0, docs), (1, []))]
            rest = [np.concatenate([np.empty(0, np.int64), *x]) for x in (entries, roles)]
            size = len(columns[0]) - n
            yield pa.record_batch(
                [
                    pa.array(columns[0]),
                    pa.concat_arrays([pa.array(columns[1]), pa.nulls(size, pa.int64())]),
                    *(pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(r.astype(np.int64))]) for r in rest),
                ],
                ["a", "b", "entry", "role"],
            )

    return with_texts(pairs, texts).mapInArrow(run, "a long, b long, entry long, role long")


def _groups(named: DataFrame, sizes: DataFrame, known: Frequencies) -> DataFrame:
    """Shingle count and smallest linked key of each key; rows that repeat a key must repeat its text."""
    entries = index_entries(named, known)
    pairs = stored(listed_pairs(entries), "candidates")
    hubs = stored(hub_pairs(entries), "hubs")
    wanted = pairs.union(hubs)
    wanted = wanted.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    with temporary(named.join(wanted, "key", "left_semi"), "candidate-texts") as texts:
        compared = stored(against_hubs(hubs, texts, known), "hub-comparisons")
        differences = compared.where("entry is not null").select("entry", "role", F.col("a").alias("key"))
        crowded = differences.groupBy("entry").agg(F.count("key").alias("size"), F.min("role").alias("lowest")).where("size > 1 and lowest < 2")
        roles = F.col("a_role") + F.col("b_role")
        more = _pairs(differences.join(crowded.select("entry"), "entry"), "entry", (roles > 0) & (roles < 3), "role")
        more = more.select(F.col("a_key").alias("a"), F.col("b_key").alias("b"))
        pairs = stored(pairs.union(more).distinct(), "candidates")
        # One partner each connects most groups; then only pairs between different groups are left to compare.
        nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        links = stored(verified(nearest, texts).union(compared.where("b is not null").select("a", "b")), "links")
        groups = components(links)
        for side in ("a", "b"):
            pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")), side, "left")
        apart = pairs.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b").join(nearest, ["a", "b"], "left_anti")
        groups = components(links.union(verified(apart, texts)))
    found = sizes.groupBy("key").agg(F.max("n").alias("n_shingles")).join(groups.withColumnRenamed("node", "key"), "key", "left")
    return found.select("key", "n_shingles", F.coalesce("component", "key").alias("component"))


def _row(key: Column, text: Column) -> Column:
    """A fingerprint of key and text; a missing text counts as empty."""
    return F.xxhash64(key, F.coalesce(text, F.lit(b"")))


def _rows_by_group(named: DataFrame) -> DataFrame:
    """Groups of (key, text) pairs where a key may have several texts: row, key, n_shingles and component.

    The smallest fingerprint of a group's pairs names it.
    """
    rows = named.select(_row(F.col("key"), F.col("text")).alias("key"), "text")
    found = _groups(rows, *count_shingles(rows)).withColumnRenamed("key", "row")
    return stored(found.join(named.select(_row(F.col("key"), F.col("text")).alias("row"), "key").distinct(), "row"), "groups-by-row")


def _named(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")).where("key is not null")


def _repeats(sizes: DataFrame) -> bool:
    return not sizes.groupBy("key").count().where("count > 1").isEmpty()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar word shingles.

    Two documents link when the Jaccard similarity of their sets of lower-cased 5-word shingles is
    0.75 or more. A text with fewer words has one shingle; a text without words, or a missing one,
    has none and links with nothing. The result is exact, up to collisions of 64-bit fingerprints:
    no list, pair or document is capped or sampled.

    Candidates come from an index of each document's rarest shingles. Short lists yield pairs. In
    a crowded list each member is compared with one hub only, and members that differ from it meet
    in a second index of their differences, so a group of edited copies costs no pairs.

    Rows without a key are left out; rows that repeat a key and text count once, and a key with
    several texts gives a row for each. Other columns are ignored. Returns key, n_shingles and
    component_id, the smallest key of the group.
    """
    named = _named(docs, key, text)
    sizes, known = count_shingles(named)
    if _repeats(sizes):
        rows = _rows_by_group(named)
        smallest = rows.groupBy("component").agg(F.min("key").alias("smallest"), F.count(F.lit(1)).alias("size")).where("size > 1")
        found = rows.join(smallest, "component", "left").withColumn("component", F.coalesce("smallest", "key"))
    else:
        found = _groups(named, sizes, known)
    return found.select(F.col("key").alias(key), "n_shingles", F.col("component").alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents left when each group of near duplicates keeps the one with the smallest key.

    A key that has several texts neither drops nor saves the others: each text is judged by itself.
    Rows that repeat key and text stay or go together, and rows without a key stay.
    """
    named = _named(docs, key, text)
    sizes, known = count_shingles(named)
    if _repeats(sizes):
        rows = _rows_by_group(named)
        kept = rows.groupBy("component").agg(F.min(F.struct("key", "row")).alias("kept")).select("kept.row")
        dropped = rows.select("row").join(kept, "row", "left_anti")
        row = _row(F.col(key).cast("long"), F.col(text).cast("binary"))
        return docs.join(dropped, row == dropped["row"], "left_anti")
    dropped = _groups(named, sizes, known).where("component <> key").select(F.col("key").alias(key))
    return docs.join(dropped, key, "left_anti").select(docs.columns)

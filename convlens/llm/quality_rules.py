"""Quality rules whose cutoffs are chosen with a guaranteed limit on false rejections.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convlens.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words in windows of `window` words that occur twice or more."""

    def covered(found: Column) -> Column:
        # Equal windows are neighbours once sorted; each such window covers `window` positions.
        repeated = F.filter(
            F.transform(
                found, lambda x, i: F.when((x["h"] == F.get(found, i - 1)["h"]) | (x["h"] == F.get(found, i + 1)["h"]), x["i"])
            ),
            lambda i: i.isNotNull(),
        )
        return let(
            F.sort_array(repeated),
            # Each window adds the words that the one before it doesn't cover.
            lambda at: F.aggregate(
                at,
                F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last")),
                lambda s, i: F.struct((s["n"] + F.least(F.lit(window), i - s["last"])).alias("n"), i.alias("last")),
                lambda s: s["n"],
            ),
        )

    def sorted_windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= window, F.sequence(F.lit(1), F.size(w) - window + 1)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(
            F.transform(starts, lambda i: F.struct(F.xxhash64(*(F.get(w, i - 1 + k) for k in range(window))).alias("h"), i.alias("i")))
        )

    return let(words, lambda w: let(sorted_windows(w), covered))


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts that the rules judge, over each whole text; a missing text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key).alias("key"),
        F.size(words_of(body)).cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicate_lines(body).cast("long").alias("n_dup_lines"),
        repeated_words(words_of(body)).cast("long").alias("n_repeat_words"),
    )


# What each rule compares with its cutoff; a document above it fails.
SCORES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
}
CUTOFFS = tuple(round(0.02 * i, 2) for i in range(1, 51))


@dataclass(frozen=True)
class Risk:
    """At most `rejected` of good documents fail a rule, in all strata and rules at once with probability 1 - `error`."""

    rejected: float = 0.01
    error: float = 0.05


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term so that nothing underflows.

    Meant for k below n * p, where the terms fall from k down to 0.
    """
    # log P(X = k) from the product of its factors; the terms below follow from their ratio.
    top = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        n * F.log(F.lit(1 - p)),
        lambda s, i: s + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p))),
    )
    tail = F.aggregate(
        F.when(k > 0, F.sequence(k, F.lit(1).cast("long"))).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: let(
            s["term"] * i / (n - i + 1) * ((1 - p) / p), lambda t: F.struct(t.alias("term"), (s["sum"] + t).alias("sum"))
        ),
        lambda s: F.log(s["sum"]),
    )
    return F.exp(top + tail)


def safe_cutoffs(good: DataFrame, stratum: str, risk: Risk = Risk()) -> DataFrame:
    """The lowest cutoff of each rule and stratum that is proven to reject few good documents.

    `good` holds measures of held-out documents labelled as good. A cutoff passes where the exact
    binomial test rejects that its true rate of false rejections exceeds the limit, at a level
    divided by the number of tests (Bonferroni). A rule without such a cutoff, as in a stratum
    with few labels, isn't applied there. One row per stratum and rule: stratum, rule, cutoff.
    """
    counted = good.groupBy(stratum).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.count(F.when(F.expr(score) > c, 1)).alias(f"{rule}_{i}") for rule, score in SCORES.items() for i, c in enumerate(CUTOFFS)),
    )
    tests = F.explode(
        F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{rule}_{i}").alias("k")) for rule in SCORES for i, c in enumerate(CUTOFFS)))
    )
    table = counted.select(stratum, "n", tests.alias("t")).select(stratum, "n", "t.*")
    # Few rows: one per stratum, rule and cutoff.
    n_tests = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    few = F.col("k") < F.col("n") * risk.rejected
    proven = F.when(few, binomial_tail(F.col("k"), F.col("n"), risk.rejected)) <= risk.error / F.col("n_tests")
    return table.withColumn("n_tests", n_tests).where(proven).groupBy(stratum, "rule").agg(F.min("cutoff").alias("cutoff"))


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    good: str = "quality",
    risk: Risk = Risk(),
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Measure every document and say whether it is kept.

    Two base rules are fixed: a document fails with under `min_words` words or over
    `max_repeated` of them in repeated windows. The other cutoffs are learnt per stratum of
    text length from documents whose label `good` is 1 and which pass the base rules. Missing
    labels and labels of unknown documents count for nothing; without labels only the base rules
    hold. A missing text is empty and fails. Repeated rows are measured each; other columns are
    ignored.

    Returns key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and failed_rules.
    """
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    stratum = F.when(F.col("n_words") < 200, "short").when(F.col("n_words") < 1000, "medium").otherwise("long")
    measured = stored(measures(docs, key, text).withColumn("base_failed", base).withColumn("stratum", stratum), "measures")
    known = labels.where(F.col(good) == 1).select(F.col(key).alias("key")).distinct()
    cutoffs = safe_cutoffs(measured.where("not base_failed").join(known, "key", "left_semi"), "stratum", risk)
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    # At most one row per stratum.
    judged = measured.join(F.broadcast(limits), "stratum", "left")
    failed = F.array_compact(F.array(*(F.when(F.expr(score) > F.col("limits")[rule], rule) for rule, score in SCORES.items())))
    return judged.withColumn("failed_rules", failed).select(
        F.col("key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )

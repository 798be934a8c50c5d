"""Each operator against a brute-force version or an exact round trip, on small tables with odd rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from convlens.llm import byte_pairs, exact_dedup, language, main_text, near_duplicates, packing, passage_dedup, quality_model, quality_rules, toxicity
from convlens.llm.queries import rank_lines
from convlens.llm.text import shingle_set

# Columns that operators use inside, here as unrelated input.
SCHEMA = "doc_id long, text string, lang string, n_words int, key string, component string, places string, cells string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, 7, "k", None, "p", "c") for i, t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Invented word salad: copies, edited copies, shared passages, repeats, and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(40))
    out = [None, "", " \n\t ", "one", "One two  THREE", "!!! ***", "x" * 3000, "é 日本 🙂 <|endoftext|>", " ".join(base), " ".join(base).upper()]
    for edits in list(range(1, 9)) * 5:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = word()
        out.append(" ".join(copy))
    out += [" ".join(word() for _ in range(rng.randint(5, 90))) + "\n" + passage + " " + word() for _ in range(12)]
    out += [" ".join(word() for _ in range(60))] * 4 + ["same line here\n" * 30, " ".join(word() for _ in range(6000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, [(100 + i, t, "en") for i, t in enumerate(texts)])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("crowd", [64, 3])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    sets = [shingle_set((t or "").encode(), 5) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if shared and 100 * shared >= 75 * (len(a) + len(b) - shared) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [(found[100 + i].n_shingles, found[100 + i].component_id - 100) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_shingles_of_short_texts():
    assert [len(shingle_set(t, 5)) for t in (None, b"", b" \n", b"a", b"a b c d e", b"a b c d e f", b"A b", b"a a a a a a a")] == [0, 0, 0, 1, 1, 2, 1, 1]
    assert shingle_set(b"A b", 5) == shingle_set(b"a  B", 5) != shingle_set(b"ab", 5)


def test_exact_copies_keep_the_largest_key(spark, docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(100 + i)
    for frequent in (2, 2000):
        found = exact_dedup.exact_copies(docs, frequent=frequent).collect()
        assert len(found) == len(texts)
        assert all((r.keep_id, r.group_size, r.kept) == (max(g := groups[texts[r.doc_id - 100] or ""]), len(g), r.doc_id == max(g)) for r in found)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    odd = exact_dedup.exact_copies(table(spark, [(None, "a", None), (None, "a", None), (3, "a", None), (None, "b", None)])).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in odd if r.group_size > 1) == [("3", 3, 3, True), ("None", 3, 3, False), ("None", 3, 3, False)]


def test_one_row_of_each_text_stays_whatever_its_key(spark):
    rows = [(1, "A", "x"), (1, "B", "x"), (2, "A", "x"), (3, "C", "x"), (3, "C", "x"), (3, "C", "y"), (None, "D", "x"), (None, "D", "x"), (None, "", "x"), (4, None, "x")]
    left = exact_dedup.without_copies(table(spark, rows))
    assert sorted((r.text or "", r.doc_id) for r in left.collect()) == [("", 4), ("A", 2), ("B", 1), ("C", 3), ("D", None)]


def test_frequent_values_survive_merging(spark):
    rows = [("hot",)] * 400 + [(str(i),) for i in range(600)]
    frame = spark.createDataFrame(rows, "v string").select(F.col("v").cast("binary").alias("v")).repartition(5)
    assert b"hot" in {bytes(r.v) for r in exact_dedup.frequent_values(frame, "v", 3).collect()}


@pytest.mark.parametrize("window", [13, 4])
def test_repeated_passages_are_cut_after_their_first_document(docs, texts, window):
    first, want = {}, {}
    for i, t in enumerate(texts):
        w, gone = words(t), set()
        for k in range(len(w) - window + 1):
            if first.setdefault(tuple(w[k : k + window]), i) < i:
                gone |= set(range(k, k + window))
        want[100 + i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    cut = passage_dedup.without_repeated_passages(docs, window=window)
    assert set(cut.columns) == set(docs.columns) | {"n_removed"}
    rows = {r.doc_id: r for r in cut.collect()}
    assert {i: (r["n_words"], r.n_removed, words(r.text)) for i, r in rows.items()} == want
    assert all(rows[i].text == texts[i - 100] and rows[i].key == "k" for i, (_, gone, _) in want.items() if not gone)


def test_one_key_on_several_texts(spark):
    # Invented texts: key 2 has a text of its own, a copy of key 1's, and a missing one.
    rng = random.Random(9)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared, own, other, passage = make(60), make(80), make(40), make(20)
    rows = [(1, f"{shared} {passage}", "x"), (2, own, "x"), (2, f"{shared} {passage}", "x"), (2, None, "x"), (3, f"{other} {passage}", "x"), (3, own + " end", "x"), (None, own, "x")]
    for order in (rows, rows[::-1]):
        docs = table(spark, order).coalesce(1)
        groups = near_duplicates.near_duplicate_groups(docs).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in groups) == [(1, 76, 1), (2, 0, 2), (2, 76, 1), (2, 76, 2), (3, 56, 3), (3, 77, 2)]
        left = near_duplicates.without_near_duplicates(docs)
        assert left.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(0, own), (1, rows[0][1]), (2, own), (2, ""), (3, rows[4][1])])
        cut = passage_dedup.without_repeated_passages(docs).collect()
        want = [(0, own, 0), (1, rows[0][1], 0), (2, own, 0), (2, "", 80), (2, None, 0), (3, f"{other} ", 20), (3, "end", 80)]
        assert sorted((r.doc_id or 0, str(r.text), r.n_removed) for r in cut) == sorted((i, str(t), n) for i, t, n in want)


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(spark, docs, texts):
    lines = rank_lines()
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=packing.read_ranks(lines), special_tokens={})
    for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, lines), lines).collect():
        text = texts[r.doc_id - 100] or ""
        assert r.ids == encoding.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    encoder = byte_pairs.Encoder(packing.read_ranks(lines))
    rng = random.Random(2)
    for text in ["a" * 5000, "aab" * 900, " \x1c\x85  x", *("".join(rng.choice("aeinst") for _ in range(rng.randint(250, 900))) for _ in range(20))]:
        assert encoder.encode([text])[0].tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packing_places_every_token_once_within_all_limits(docs, texts, limits):
    lines = rank_lines()
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=packing.read_ranks(lines), special_tokens={})
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_examples(docs, lines, 1, prompt="lang", limits=limits).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    prompt = encoding.encode_ordinary("en")
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[100 + i], key=lambda r: r.start)
        assert [p.start for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == [*prompt, *encoding.encode_ordinary(text or ""), 1]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
        total = sum(p.length for p in pieces)
        loss = sum(max(0, p.start + p.length - max(p.start, len(prompt))) for p in pieces)
        assert total <= limits.tokens and len(pieces) <= limits.segments and loss <= limits.loss_tokens
        assert total == limits.tokens or total & (total - 1) == 0


def test_rule_measures_and_safe_cutoffs(spark, docs, texts):
    for r in quality_rules.measures(docs).collect():
        text = texts[r.key - 100] or ""
        w, seen, lines = words(text), defaultdict(int), [x for x in text.split("\n") if words(x)]
        for k in range(len(w) - 2):
            seen[tuple(w[k : k + 3])] += 1
        covered = {k + d for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for d in range(3)}
        assert r[1:] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    # P(X <= 2) for X ~ Binomial(1000, 0.01), and P(X = 0).
    tail = spark.range(1).select(*(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(1000).cast("long"), 0.01) for k in (2, 0))).first()
    assert tail[0] == pytest.approx(0.99**998 * (0.99**2 + 1000 * 0.01 * 0.99 + 999 * 500 * 0.01**2)) and tail[1] == pytest.approx(0.99**1000)
    good = spark.range(2000).selectExpr("'s' stratum", "100L n_words", "500L word_chars", "if(id < 5, 400L, id % 50) n_symbols", "0L n_dup_lines", "0L n_repeat_words")
    cutoffs = {r.rule: r.cutoff for r in quality_rules.safe_cutoffs(good, "stratum").collect()}
    assert cutoffs["symbols"] == 0.1 and quality_rules.safe_cutoffs(good.limit(50), "stratum").isEmpty()
    verdicts = quality_rules.apply_rules(docs, spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")).collect()
    assert all(r.kept != r.base_failed for r in verdicts)


def test_main_text_leaves_out_what_surrounds_the_article(spark, empty):
    page = """<html><head><title>t</title></head><body class="has-sidebar"><div id=cookie-notice>We use cookies</div><header><h2>Site</h2></header>
      <div class=wrap><div class="content"><h1>T &amp; x</h1><p>One, two,\n three four.<p>Second <a href=x>link</a> more.<script>var a="</p>"</script>
      <ul><li>a item</li><li>b</ul><div class="comments"><p>I think, so, yes, and, more</p></div></div><div class="sidebar"><p>Side, words, a, b</p></div></div>
      <footer>f</footer>"""
    assert main_text.main_text(page) == "T & x\nOne, two, three four.\nSecond link more.\na item\nb"
    for odd, want in {"": "", "plain": "plain", "<p>a<p>b": "a\nb", "<nav>m</nav>": "", "<a href=\"x" * 500: None, "<div>" * 3000 + "x": "x"}.items():
        assert want in (None, main_text.main_text(odd))
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None)], "page_id int, html string, text string")
    assert [r.text[:5] for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == ["T & x", ""]


def test_main_text_keeps_all_parts_of_an_article():
    long = "<p>" + "Many words, with commas, in a long part. " * 20 + "</p>"
    body = " ".join(("Many words, with commas, in a long part. " * 20).split())
    titled = f"<body><nav>m</nav><article><header><h1>Title</h1></header><div>{long}</div></article><div>x</div></body>"
    assert main_text.main_text(titled) == f"Title\n{body}"
    parts = f"""<main><h1>T</h1><article><section>{long}</section><h2>Next</h2><section><p>Short.</p></section><div class=ad><p>Buy</p></div>
      <ul><li><a href=a>Source a</a><li><a href=b>Source b</a><li><a href=c>Source c</a></ul></article><div><a>m1</a> <a>m2</a> <a>m3</a></div></main>"""
    assert main_text.main_text(parts) == f"T\n{body}\nNext\nShort.\nSource a\nSource b\nSource c"


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(8)
    parts = {"en": "the and ing tion er that with es".split(), "de": "der und ung keit sch ein mit lich".split()}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(60))
    model = language.fit_languages(table(spark, [(i, make(lang), lang) for i in range(60) for lang in parts] + [(1, None, "en"), (2, "x", None)]))
    found = language.identify(table(spark, [(i, make(lang), lang) for i in range(40) for lang in parts] + [(99, t, None) for t in (None, "", "12 !?")]), model)
    rows = found.collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in rows if r.doc_id == 99} == {("und", 0.0, True)}
    assert sum(not r.rejected for r in rows) >= 78 and {r.lang_pred for r in rows} == {"en", "de", "und"}
    assert language.with_clear_language(table(spark, [(1, make("en"), None), (2, "?", None)]), model).count() == 1
    unlearnt, odd = language.fit_languages(empty), table(spark, [(1, "a", None), (2, "?", None), (3, None, None)])
    assert {r.rejected for r in language.identify(odd, unlearnt).collect()} == {True}
    assert [r.doc_id for r in language.with_clear_language(odd, unlearnt).collect()] == [1]


def test_every_sampled_text_has_its_share_of_the_dictionary(spark):
    # Invented texts: most share an opening that sorts last and would fill the dictionary.
    letters = lambda i: "".join(chr(97 + int(d)) for d in f"{i:04}")
    opening = " ".join(f"zz{letters(i)}" for i in range(500))
    rows = [(i, f"{opening} " + " ".join(f"own{letters(i)}{letters(k)}" for k in range(500)), "en") for i in range(60)]
    rows += [(100 + i, f"short{letters(i)}", "en") for i in range(60)] + [(200, "only " + " ".join(letters(k) for k in range(900)), "de")]
    content = language.fit_languages(table(spark, rows), dictionary_bytes=1 << 15).dictionaries
    assert all(f"short{letters(i)} ".encode() in content["en"] for i in range(60)) and len(content["en"]) <= 1 << 15
    assert sum(f"own{letters(i)}".encode() in content["en"] for i in range(60)) > 20
    assert set(content["de"].split()) == set(rows[-1][1].encode().split())


def test_models_on_held_out_texts(spark):
    # Invented insults: "blarg" alone is harmless, next to "group" it is toxic.
    rng = random.Random(3)
    def make(i):
        w = [rng.choice("alpha beta gamma delta omega sigma kappa".split()) for _ in range(40)]
        w[3], w[9] = ("blarg" if i & 1 else "x"), ("group" if i & 2 else "y")
        junk = i % 5 == 0
        return (i, " ".join(x + "###" if junk else x for x in w), None), (i, int(not junk), int(i & 3 == 3))
    rows, labels = zip(*map(make, range(900)))
    docs, labels = table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    known = labels.where("doc_id < 700")
    for scored, label in (
        (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)), "toxic"),
        (quality_model.score_quality(docs, quality_model.fit_quality(docs, known)), "quality"),
    ):
        right = scored.join(labels.where("doc_id >= 700"), "doc_id").select(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int").alias("right"))
        assert right.agg(F.avg("right")).first()[0] > 0.95
    none = table(spark, [(1, None, None), (None, "", None)])
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(none, toxicity.fit_toxicity(docs, known.limit(0))).collect())
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(none, quality_model.fit_quality(docs, known.limit(0))).collect())


def test_toxicity_that_only_a_pair_of_words_tells(spark):
    # Invented texts: toxic if they hold both words or neither, so that no word tells anything alone.
    rng = random.Random(6)
    filler = [f"w{i}" for i in range(80)]
    pairs = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(4000)]
    docs = table(spark, [(i, " ".join(rng.sample(filler, 20) + ["blarg"] * a + ["group"] * b), None) for i, (a, b) in enumerate(pairs)])
    labels = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(pairs)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where("doc_id < 3000"))).where("doc_id >= 3000").collect()
    assert np.mean([(r.score >= 0.5) == (pairs[r.doc_id][0] == pairs[r.doc_id][1]) for r in scores]) > 0.9


def test_empty_tables(spark, empty):
    lines = rank_lines()
    assert all(
        f(empty).isEmpty()
        for f in (
            near_duplicates.near_duplicate_groups,
            near_duplicates.without_near_duplicates,
            exact_dedup.exact_copies,
            passage_dedup.without_repeated_passages,
            quality_rules.measures,
            lambda d: packing.pack_examples(d, lines, 1),
            lambda d: byte_pairs.decode_ids(byte_pairs.encode_texts(d, lines), lines),
        )
    )

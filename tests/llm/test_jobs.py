"""The corpus pipeline and the jobs over a data folder, on small written tables, against plain Python."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from convlens.llm import packing, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, rows):
    docs = [(i, text, lang, "web", len(text or "")) for i, text, lang in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def encoding():
    return tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=packing.read_ranks(queries.rank_lines()), special_tokens={})


@pytest.fixture(scope="module")
def rows():
    """Invented texts in two made-up languages: plain ones, copies, an edited copy, a shared passage, and odd ones."""
    rng = random.Random(12)
    parts = {"en": "the and ing tion er that with es".split(), "de": "der und ung keit sch ein mit lich".split()}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(2, 4))) for _ in range(n))
    out = [(i, make(lang, 80), lang) for i, lang in enumerate(["en", "de"] * 20)]
    passage = make("en", 50)
    out += [(50, out[0][1], "en"), (51, out[1][1] + " ende", "de"), (52, f"{make('en', 60)} {passage}", "en"), (53, f"{make('en', 60)} {passage}", "en")]
    return out + [(60, None, None), (61, "", "en"), (62, "12 !?", "de")]


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_one_of_each_content(spark, rows, tmp_path, labelled):
    folder = written(spark, tmp_path, [(i, t, lang if labelled else None) for i, t, lang in rows])
    pieces = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: (r.doc_id, r.start))
    texts = {i: t for i, t, _ in rows}
    # The larger id of equal texts stays, the smaller one of similar texts, and no text without a letter.
    want = {i: t for i, t in texts.items() if i not in (0, 51, 60, 61, 62)}
    want[53] = " ".join(texts[53].split()[:60]) + " "
    encode, found = encoding().encode_ordinary, {}
    for r in pieces:
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in found.items()} == {i: [*encode(t), 1] for i, t in want.items()}


def test_pipeline_on_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).isEmpty()


def test_digests_and_held_out_rows(spark, rows, tmp_path):
    folder, encode = written(spark, tmp_path, rows), encoding().encode_ordinary
    texts = {i: t or "" for i, t, _ in rows}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    ids = {i: encode(t) for i, t in texts.items()}
    tokens = {r.doc_id: tuple(r)[1:] for r in queries.token_digests(spark, folder).collect()}
    assert tokens == {i: (len(x), sha(" ".join(map(str, x)).encode()), sha(texts[i].encode())) for i, x in ids.items()}
    assert {r.doc_id: r.text_sha256 for r in queries.exact_copy_groups(spark, folder).collect()} == {i: sha(t.encode()) for i, t in texts.items()}
    for r in queries.packed_pieces(spark, folder).collect():
        piece = [*ids[r.doc_id], 1][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id]) + 1
    kept = {r.doc_id: (r.n_removed, r.kept_sha256) for r in queries.unrepeated_texts(spark, folder).collect()}
    assert kept[52] == (0, sha(texts[52].encode())) and kept[53] == (50, sha(" ".join(texts[53].split()[:60]).encode()))
    assert kept[50] == (80, sha(b"")) and kept[60] == (0, sha(b""))
    held_out = {r.doc_id: r.held_out for r in queries.predicted_languages(spark, folder).collect()}
    assert held_out == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}

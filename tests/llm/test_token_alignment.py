"""Aligned tokens against a plain version that encodes whole texts and compares all neighbours."""

import os
import random
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from convlens.llm import token_alignment

SCHEMA = "doc_id long, text string, pairs string, n_a int, chunk string"


def contents():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plainly_aligned(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups of each text."""
    first = tokenizers.Tokenizer.from_str(contents()[0].decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=contents()[1])
    a_bytes, b_bytes = token_alignment.byte_level_tokens(first), token_alignment.piece_tokens(second)
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = f" {text}".encode()
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            found.append(([], [], [], []))
            continue
        groups, links, i, j, a_end, b_end = [([], [])], [], 0, 0, len(a_bytes[a[0]]), len(b_bytes[b[0]])
        groups[-1][0].append(a[0])
        groups[-1][1].append(b[0])
        while True:
            links.append((a[i], b[j]))
            if a_end == b_end == len(whole):
                break
            step_a, step_b = a_end <= b_end, b_end <= a_end
            if step_a and step_b:
                groups.append(([], []))
            if step_a:
                i += 1
                a_end += len(a_bytes[a[i]])
                groups[-1][0].append(a[i])
            if step_b:
                j += 1
                b_end += len(b_bytes[b[j]])
                groups[-1][1].append(b[j])
        found.append((a, b, groups, links))
    docs = Counter(link for *_, links in found for link in set(links))
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    out = []
    for a, b, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(docs[link] == highest[link[0]] for link in links)
        out.append((len(a), len(b), len(groups), len(links), best, sum(docs[link] for link in links), written))
    return out


def test_words_are_aligned_from_ids_alone():
    aligner, known = token_alignment.Aligner(*contents()), token_alignment.Words()
    pieces = aligner.b

    class Ids:
        """Gives ids only; spans would cost more than the encoding."""

        def encode(self, text, out_type):
            assert out_type is int
            return pieces.encode(text, out_type=int)

    aligner.b = Ids()
    words = ["plain", "naïve", "日本語", "🙂🙂", "x=1;"]
    aligner.add(words, known)
    assert list(known.places) == words and (known.sizes[:, 2:] > 0).all()


def test_alignment_equals_whole_texts(spark):
    """Made-up texts with every kind of white space, characters of several bytes, and marks that don't come back."""
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", " \n ", "\t", " ", "　", "é", "é", "日本語", "🙂", "👩‍👩‍👧", "ﬁ", "don't", "<0x41>", "<|endoftext|>", "</s>", "<unk>", "12345", "...", "--", "Ünïcödé", "\x1c", "\x00", "ß"]
    texts = [None, "", " ", "\n", "a", "x" * 5000, "▁", "a ▁b c", "one two"] + ["one two"] * 3
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i % 140, t, "p", 7, "c") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for limits in ({}, {"chunk_links": 200, "known_words": 50}):
        got = token_alignment.align_tokens(docs, *contents(), **limits)
        got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got.collect())
        assert got == sorted((i % 140, *x) for i, x in enumerate(plainly_aligned(texts)))
    assert token_alignment.align_tokens(docs.limit(0), *contents()).count() == 0

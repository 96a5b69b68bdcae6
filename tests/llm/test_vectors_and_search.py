"""Whitening, lexical search and prefix BPE against brute force, on small odd tables."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from histlake.llm import lexical, prefix_bpe, whitening

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(4000))
#: Nulls, empty and very long texts, repeated rows, ties, special strings and unspaced scripts.
ODD = [
    (1, None), (2, ""), (3, "one"), (4, LONG), (5, "one two"), (6, "two one"), (7, "a b\tc  d "), (8, "One"), (8, "One"), (9, "1a2 naïve ÉÀ don't"),
    (10, "日本語" * 400), (11, "x<|endoftext|> y"), (12, "a" * 3000), (13, "\n   \x1c end"), (14, "...!"), (15, "one " * 300), (None, "two two"),
]


def vectors_with_oddities():
    rng = np.random.default_rng(4)
    plain = [(i, rng.normal(size=6).round(2).tolist()) for i in range(60)]
    copies = [(100 + i, plain[i % 3][1]) for i in range(40)]
    return plain + copies + copies[:1] + [(200, None), (201, []), (202, [1.0, None]), (203, [float("nan")] * 6), (204, [float("inf")] * 6)]


@pytest.mark.parametrize("weight", [whitening.ONCE, whitening.COPIES])
def test_whitening_equals_a_dense_computation(spark, weight):
    rows = vectors_with_oddities()
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows[:101]]
    fitted = np.array([x for _, x in usable] if weight == whitening.COPIES else sorted({tuple(x) for _, x in usable}))
    n, total = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), weight).collect()
    assert sorted(r.vec_id for r in found) == sorted(i for i, _ in usable)
    for r in found:
        x = dict(usable)[r.vec_id]
        assert (r.n, r.deviation) == (n, int(((n * x - total) ** 2).sum()))
        want = [abs((x - total / n) @ axes[:, -k]) / math.sqrt(values[-k]) for k in range(1, 5)]
        assert np.abs(r.whitened) == pytest.approx(want, abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][:4] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_of_other_lengths_and_beyond_64_bits(spark):
    rows = [(1, [2.0, 2.0]), (2, [2.0, 2.0]), (3, [1e30, 0.0, 0.0]), (4, [0.0, 1.0, 0.0])]
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert (found[1].n, found[1].deviation, found[1].whitened, found[1].identity_error) == (1, 0, [None, None], None)
    assert (found[3].n, found[3].deviation) == (2, None) and abs(found[3].whitened[0]) == pytest.approx(1)


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def best_by_brute_force(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            norm = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) if t in c)
            scores.append((-score, i is not None, i or 0, i))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scores if s[0])[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [3, lexical.BLOCK])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK", block)
    rng = np.random.default_rng(9)
    docs = ODD + [(1000 + i, " ".join(f"t{int(x)}" for x in rng.zipf(1.3, rng.integers(1, 90)) % 500)) for i in range(300)]
    queries = [(1, "One TWO"), (2, None), (3, "unknown"), (4, "naïve 日本語"), (5, "w5x5 one one"), *[(10 + i, f"t{i} t{i * 7} t1") for i in range(40)]]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    found = lexical.SketchIndex(frame(docs, "doc_id")).search(frame(queries, "item_id"), 7)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == best_by_brute_force(docs, queries, 7)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES", 2)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    queries = spark.createDataFrame([(i, "abcd"[i % 4]) for i in range(9)], "item_id long, text string")
    found = Counter(r.item_id for r in lexical.SketchIndex(docs).search(queries).collect())
    assert found == {i: 2 if i % 4 == 1 else 1 for i in range(9)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_prefix_tokens_equal_those_of_the_public_library(spark, folder):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.VOCABULARY))
    rng = np.random.default_rng(2)
    noise = [(100 + i, "".join(rng.choice(list("aeinorst' \n=-_/019é"), 400))) for i in range(50)]
    texts = dict(ODD + noise)
    rows = prefix_bpe.prefix_tokens(spark, folder(ODD + noise)).collect()
    assert len(rows) == len(ODD + noise)
    for r in rows:
        ids = public.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids)))), r.doc_id
        assert r.decoded_sha256 == sha(public.decode(ids, skip_special_tokens=False))


def test_decoding_replaces_broken_characters_and_leaves_out_unknown_ids(spark):
    vocabulary = prefix_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.VOCABULARY))
    first_byte = next(i for i, p in vocabulary.pieces.items() if p == "é".encode()[:1])
    rows = spark.createDataFrame([([first_byte, 10**6],), (None,)], "ids array<int>")
    assert sorted(r.decoded for r in prefix_bpe.decode(rows, [], vocabulary).collect()) == ["", "�"]


def test_new_jobs_take_an_empty_table(spark, folder):
    path = folder([], embeddings=([], "vec_id long, embedding array<float>"), benchmark=([], "item_id long, text string"))
    for job in (whitening.whitened_embeddings, lexical.ranked_documents, prefix_bpe.prefix_tokens):
        assert job(spark, path).count() == 0, job.__name__

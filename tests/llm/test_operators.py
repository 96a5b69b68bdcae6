"""Each operator against a brute-force statement of its result, on small odd tables."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from histlake.llm import byte_bpe, exact_dedup, language, licenses, mixing, near_dedup, personal_data, sharding, text_arrays, top_k, toxicity

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(4000))
#: Nulls, empty and very long texts, repeated rows, and copies that differ in white space.
ODD = [
    (1, None), (2, ""), (3, "one"), (4, LONG), (5, LONG + " end"), (6, "a b  c"), (7, "ab\tc "), (8, "One"), (8, "One"),
    (9, "Under the MIT License, or the GNU General Public License"), (10, "mail jo@x.example.com or +49 30 1234567, 10.0.0.255, 999.1.1.1"),
    (11, "card 4111 1111 1111 1111 and 4111 1111 1111 1112"), (12, "日本語 \U0001f642 naïve don't"),
]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(spark, folder):
    rows = exact_dedup.exact_duplicates(spark, folder(ODD)).collect()
    plain = {(i, re.sub(r"[\x20\x09-\x0D]", "", t or ""), len(t or "")) for i, t in ODD}
    for r in rows:
        text = next(p for i, p, _ in plain if i == r.doc_id)
        assert r.keep_id == min((-n, i) for i, p, n in plain if p == text)[1]
        assert r.text_sha256 == sha(text.encode())
    assert len(rows) == len(ODD)


def test_index_remembers_earlier_batches(spark):
    index = exact_dedup.fresh_index(spark)
    batch = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert exact_dedup.deduplicate(batch([(1, "a", "x"), (2, "b", "x"), (2, "b", "x")]), index).count() == 2
    again = exact_dedup.deduplicate(batch([(3, "a ", "x"), (4, "c", "x")]), index).collect()
    assert [tuple(r) for r in again] == [(4, "c", "x")]


def test_a_batch_delivered_twice_is_new_once(spark):
    index = exact_dedup.fresh_index(spark)
    batch = spark.createDataFrame([(i, f"text {i % 30}") for i in range(50)], "doc_id long, text string")
    assert [exact_dedup.deduplicate(batch, index).count() for _ in range(2)] == [30, 0]
    assert {(r.doc_id % 30 == r.keep_id, r.is_new) for r in index.add(batch).collect()} == {(True, False)}


def test_an_index_keeps_its_buckets_and_is_not_shuffled(spark, tmp_path):
    exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 16)
    with pytest.raises(ValueError):
        exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 8)
    index = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 16)
    groups = spark.createDataFrame([(bytearray(b"x"), (1,), 1)], "digest binary, best struct<doc_id: long>, group_size long")
    plan = index.compared(groups)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan


def test_near_copies_join_components(spark, folder):
    rows = {r.doc_id: r for r in near_dedup.near_components(spark, folder(ODD)).collect()}
    assert {i: r.component_id for i, r in rows.items() if r.component_id != i} == {5: 4, 8: 3}
    assert (rows[1].n_shingles, rows[3].n_shingles, rows[6].n_shingles) == (0, 1, 2)


def test_large_group_of_near_copies_stays_whole(spark):
    words = [f"v{i}" for i in range(300)]
    rows = [(i, " ".join(words[:i] + [f"own{i}"] + words[i + 1 :]), "x") for i in range(120)]
    docs = spark.createDataFrame(rows + [(500, "something else", "y")], "doc_id long, text string, row_key string")
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == [0, 500]


def test_shards_are_even_and_numbered(spark, folder):
    rows = sharding.balanced_shards(spark, folder([(i, "x" * (i % 90)) for i in range(900)])).collect()
    size, places = Counter(), {}
    for r in rows:
        size[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert len(size) == 24 and max(size.values()) - min(size.values()) <= 98
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_few_slots(spark, tmp_path):
    records = spark.range(20_000).selectExpr("cast(id % 4096 AS int) AS slot", "10L AS size")
    loads = records.groupBy("slot").sum("size").selectExpr("slot", "`sum(size)` AS bytes", "cast(null AS int) AS shard")
    sharding.save_map(sharding.plan_map(loads, 4), str(tmp_path), 1)
    new = sharding.rebalance(records, str(tmp_path), 1, 5)
    old = sharding.load_map(spark, str(tmp_path), 1).withColumnRenamed("shard", "old")
    moved = [r for r in new.join(old, "slot").collect() if r.shard != r.old]
    assert all(r.shard == 4 for r in moved) and 700 < len(moved) < 900


def test_raking_meets_the_targets():
    tokens = np.array([50.0, 30, 15, 5])
    chance = mixing.rake(tokens, [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.6, 0.4]), np.array([0.7, 0.3])], 0.3)
    kept = tokens * chance
    assert kept[:2].sum() == pytest.approx(18, rel=1e-3) and kept[::2].sum() == pytest.approx(21, rel=1e-3)


def test_equal_sources_are_treated_alike(spark):
    rows = [(i, "some words here", "en", f"s{i % 200}") for i in range(400)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len({r.source for r in mixed}) == 200
    assert [r.probability for r in mixed] == pytest.approx([mixing.KEPT_SHARE] * 400)


def test_raking_in_spark_equals_raking_in_memory(spark):
    rows = [(f"s{i}", language, None if i % 5 else "prose", 10 + i * i % 37 + 40 * (language == "en")) for i in range(12) for language in ("en", "fr")]
    cells = spark.createDataFrame(rows, "source string, language string, topic string, tokens long")
    tables = [{tuple(r)[:3]: r.probability for r in mixing.fit(cells, None, 0.5, local_cells=n).collect()} for n in (0, 100)]
    assert len(tables[0]) == len(rows) and tables[0] == pytest.approx(tables[1], abs=1e-6)


def test_mix_covers_every_row(spark, folder):
    assert mixing.mixed_sources(spark, folder(ODD)).count() == len(ODD)


def test_licence_phrases_and_quoted_texts(spark, folder):
    quoted = [(20, "x " + licenses.TEMPLATES["isc"] + " y"), *ODD]
    rows = {r.doc_id: r for r in licenses.license_scan(spark, folder(quoted)).collect()}
    assert (rows[9].n_base, rows[9].first_word, rows[9].last_word, rows[9].base_labels) == (2, 2, 7, "gpl,mit")
    assert (rows[20].labels, rows[20].score, rows[20].spans.split(":")[1]) == ("isc", 1.0, "1")
    assert (rows[1].n_words, rows[1].first_word, rows[1].labels) == (0, None, "")


def test_short_notices_and_further_licences(spark, folder):
    notices = {
        30: ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), 31: ("x. All rights reserved.", "all-rights-reserved"), 32: ("CC-BY-NC-SA", "cc-by-nc-sa"),
        33: ("the Creative Commons Attribution-ShareAlike licence", "cc-by-sa"), 34: ("Please cc by Friday; all rights", ""), 35: ("Mozilla Public Licence", "mpl"),
    }
    quoted = {40 + i: (text, label) for i, (label, text) in enumerate(licenses.TEMPLATES.items())}
    rows = {r.doc_id: r for r in licenses.license_scan(spark, folder([(i, t) for i, (t, _) in (notices | quoted).items()])).collect()}
    assert {i: rows[i].labels for i in notices} == {i: label for i, (_, label) in notices.items()}
    for i, (text, label) in quoted.items():
        assert label in rows[i].labels.split(","), text
    assert (rows[30].n_base, rows[30].score, rows[30].spans) == (0, 1.0, "cc-by-nc:2:6")


def test_tokens_equal_those_of_the_public_library(spark, folder):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = dict(ODD)
    for r in byte_bpe.tokens(spark, folder(ODD)).collect():
        ids = known.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert r.decoded_sha256 == sha((texts[r.doc_id] or "").encode())


def test_a_long_word_equals_that_of_the_public_library(spark, folder):
    import tiktoken

    # A made-up word without spaces, longer than any real one.
    word = "".join("aeioustrnl"[i * i * 7 % 97 % 10] for i in range(3000))
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    ids = tiktoken.Encoding("test", pat_str=r"\p{L}+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary(word)
    (found,) = byte_bpe.tokens(spark, folder([(1, word)])).collect()
    assert (found.n_tokens, found.ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))


def test_a_worker_holds_the_tokens_of_few_texts():
    batch = pa.record_batch({"doc_id": range(2500), "ids": [["a", "rare"]] * 2500})
    found = list(byte_bpe.look_up(pa.array(["a"]), pa.array([[7]], pa.list_(pa.int32())))([batch]))
    assert max(b.num_rows for b in found) <= byte_bpe.ROWS
    assert [r for b in found for r in b.column("runs").to_pylist()] == [[[7], []]] * 2500
    assert [r for b in found for r in b.column("rare").to_pylist()] == [["rare"]] * 2500


def test_tokenized_documents_are_decoded_again(spark, folder):
    docs = spark.read.parquet(f"{folder(ODD)}/documents.parquet")
    found = byte_bpe.tokenize(docs, os.environ["TOKENIZER_DIR"])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("flatten(") == 1
    rows = found.collect()
    assert len(rows) == len(ODD) and all(r.decoded_sha256 == sha((dict(ODD)[r.doc_id] or "").encode()) for r in rows)
    assert all(bool(r.ids) == bool(dict(ODD)[r.doc_id]) for r in rows)


def test_every_pair_of_tokens_has_a_slot_of_its_own():
    pairs = {byte_bpe.packed(a, b): a + b for a in range(0, 300, 3) for b in range(0, 300, 7)}
    divisors, slots = byte_bpe.pair_slots(pairs)
    for pair, token in pairs.items():
        assert slots[pair % divisors[pair % byte_bpe.GROUPS]] == pair * byte_bpe.FIELD + token


def test_tokens_of_an_empty_table(spark, folder):
    assert byte_bpe.tokens(spark, folder([])).count() == 0


def test_personal_data_rules(spark, folder):
    rows = {r.doc_id: r for r in personal_data.personal_data(spark, folder(ODD)).collect()}
    assert (rows[10].n_email, rows[10].n_ip, rows[10].n_phone, rows[11].n_card) == (1, 1, 1, 1)
    assert rows[10].base_sha256 == sha(b"email:5:21,ip:41:51,phone:25:39")
    assert rows[1].base_sha256 == sha(b"")


def test_personal_data_that_no_rule_takes(spark, folder):
    """All numbers are made up for the test."""
    rows = [(i, f"so +1 (555) {100 + i}-{4000 + 7 * i} or +49 30 {1234000 + i} on 2024-12-{10 + i % 20}") for i in range(150)]
    rows += [(i, f"reach us (555) {i}-4567 then") for i in range(200, 260)] + [(300, "built 20241205 and 2023-11-30, 1 000 000 times")]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(spark, folder(rows)).collect()}
    assert {found[i] for i in range(200, 260)} == {"other:9:23"}
    assert found[300] == "" and all("other" not in found[i] for i in range(150))


def test_top_k_equals_all_products(spark, folder):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(400)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8)]
    path = folder([], embeddings=(vectors, "vec_id long, embedding array<float>"))
    whole = np.array([np.floor(np.array(v, np.float32).astype(float) * 1024) for i, v in vectors[:400]])
    want = []
    for q in range(0, 400, 100):
        score = whole @ whole[q]
        best = [i for i in sorted(range(400), key=lambda i: (-score[i], i)) if i != q][:10]
        want += [(q, k + 1, i, int(score[i])) for k, i in enumerate(best)]
    assert sorted(tuple(r) for r in top_k.nearest(spark, path).collect()) == want


@pytest.mark.parametrize("size", [1e5, 5e6, 1e12])
def test_top_k_is_exact_for_large_components_and_short_vectors(spark, folder, size):
    rng = np.random.default_rng(8)
    vectors = [(i, [float(x) for x in rng.normal(size=6 - i % 2) * size]) for i in range(150)]
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in vectors}
    want = set()
    for q in (0, 100):
        score = {i: sum(a * b for a, b in zip(v, whole[q])) for i, v in whole.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:10]
        want |= {(q, k + 1, i, min(score[i], 2**63 - 1)) for k, i in enumerate(best)}
    found = top_k.nearest(spark, folder([], embeddings=(vectors, "vec_id long, embedding array<double>"))).collect()
    assert {tuple(r) for r in found} == want


def test_toxic_words_count_anywhere_in_unspaced_text_and_compounds():
    """The texts are made up for the test: random characters, with a mild insult far inside the toxic ones."""
    rng = np.random.default_rng(5)
    for insult, letters in (("笨蛋", [chr(0x4E00 + i) for i in range(300)]), ("trottel", list("abcdefghijklmnopqrsuvwxyz"))):
        run = lambda n: "".join(rng.choice(letters, n))
        toxic, clean = [run(20) + insult + run(k % 3) for k in range(300)], [run(29) for _ in range(300)]
        bins = lambda texts: [np.unique(toxicity.features(d, o)[1]) for t in texts for _, d, o in text_arrays.slices(pa.array([t]))]
        model = toxicity.fit(bins(toxic[:200]), bins(clean[:200] + toxic[:20]), 0.1)
        scores = model.scores(pa.array(toxic[200:] + clean[200:]))
        assert scores[:100].min() > scores[100:].max()


def test_held_out_toxicity_and_language(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    marks = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    scored = toxicity.toxicity(spark, tables).where("held_out").join(marks, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.95
    found = language.languages(spark, tables).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98


def test_every_job_takes_an_empty_table(spark, folder):
    path = folder([], labels=([], "doc_id long, quality int, toxic int"), embeddings=([], "vec_id long, embedding array<float>"))
    jobs = (
        near_dedup.near_components, mixing.mixed_sources, licenses.license_scan, exact_dedup.exact_duplicates, sharding.balanced_shards,
        toxicity.toxicity, byte_bpe.tokens, language.languages, top_k.nearest, personal_data.personal_data,
    )
    for job in jobs:
        assert job(spark, path).count() == 0, job.__name__


def test_every_known_candidate_is_taught(spark):
    # Made-up texts of dates and card numbers, more than any fixed share would hold.
    docs = spark.range(25).selectExpr("id doc_id", "repeat('on 2024-03-05, card 4111 1111 1111 1111; ', 1000) text")
    formats = personal_data.taught(personal_data.examined(docs)).collect()
    assert sum(r.n for r in formats if r.label == 1) == 25_000
    assert sum(r.n for r in formats if r.label == 0) == 25_000 + len(personal_data.ORDINARY_EXAMPLES)

"""Text and vector preparation against brute-force versions, round trips and held-out accuracy.

All texts, ids and vectors here are made up for the tests.
"""

import math
import os
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from martforge.llm import (bpe, jaccard_join, language_id, mixing, ngram_model, queries, substring_dedup, tables, topk_search,
                           toxicity, url_templates, vector_dedup)

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, score double, key string"


def _texts() -> dict:
    """Copies, near copies, shared passages, short and empty texts, and a null."""
    rng = random.Random(3)
    passage = rng.choices(WORDS, k=60)
    texts = {i: rng.choices(WORDS, k=rng.randint(20, 120)) for i in range(40)}
    for i in range(40, 60):
        texts[i] = [*texts[i - 40]]
        texts[i][5] = "changed"
    for i in range(60, 75):
        texts[i] = rng.choices(WORDS, k=10) + passage + rng.choices(WORDS, k=15)
    texts |= {75: ["a"] * 500, 76: ["a"] * 40, 77: texts[3], 78: ["one"], 79: [], 80: None}
    return {i: None if t is None else "\t \n".join(t) for i, t in texts.items()}


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names the operators use themselves must not disturb them.
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.5, "x") for i, t in texts.items()], SCHEMA)


@pytest.mark.parametrize("frequent", [2_000, 1])
def test_removed_passages_equal_brute_force(docs, texts, frequent):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        expected[i] = len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)
    rows = substring_dedup.remove_repeated(docs, frequent=frequent).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected


def test_frequent_passages_meet_across_slices(spark):
    # Two documents of one partition and one of another share each passage.
    rng = random.Random(8)
    passages = [" ".join(rng.choices(WORDS, k=20)) for _ in range(30)]
    near = [(i + 100 * n, p) for i, p in enumerate(passages) for n in (0, 1)]
    far = [(i + 200, p) for i, p in enumerate(passages)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(near + far, 3), "doc_id long, text string")
    # A broadcast of so few texts would bring all of them into one slice.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = substring_dedup.remove_repeated(df, frequent=1).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.doc_id: r.n_removed for r in rows} == {i: 0 if i < 100 else 20 for i, _ in near + far}


def test_single_run_of_distinct_words_repeats_nothing():
    run = " ".join(WORDS[:20]) + " "
    assert [len(found) for found in substring_dedup.repeated_windows([run.encode()], np.array([1]))] == [0, 0]


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(j) for i, j in links.items()}
    assert all(found[i].class_id == found[j].class_id for i in links for j in links[i])
    assert all(r.class_id <= i and r.kept == (r.class_id == i) for i, r in found.items())


def test_encoding_equals_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rng = random.Random(5)
    signs = [*"aaabeé ñΣσ'sİT12!-\n\t\x85", "<|endoftext|>", "'ll", "straße", "the "]
    texts = ["", "a" * 3_000, "aaaa aaa", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(500))]
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.encode(df, bpe.read_definition()).collect()}
    assert rows[-1].n_tokens == 0 and rows[-1].decoded == ""
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does():
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ours = bpe.Vocabulary(bpe.read_definition())
    signs = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) != "Co"]
    for at in range(0, len(signs), 50_000):
        texts = [f"{c} a{c}{c}b" for c in signs[at:at + 50_000]]
        ids, before = ours.encode(texts)
        assert np.array_equal(ids, np.concatenate([e.ids for e in library.encode_batch(texts, add_special_tokens=False)]))


def test_model_counts_and_sums_to_one(spark, docs, texts):
    model = ngram_model.train(docs, shards=3)
    counts = Counter(w for t in texts.values() for w in [*(t or "").split(), None])
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    for row in ngram_model.score(docs, model).collect():
        tokens = [*(texts[row.doc_id] or "").split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (model.tokens + 0.5 * (model.words + 1))) for w in tokens)
        assert row.n_tokens == row.n_known == len(tokens) and math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    known = "\n".join(w for w in counts if w).encode()
    _, word, _ = ngram_model.tokens(np.frombuffer(known, np.uint8), np.array([0, len(known)]))
    word = np.append(word, np.uint64(12345))
    chance, _ = model.score(np.full(len(word), word[0]), word)
    assert math.isclose((10 ** chance).sum(), 1, rel_tol=1e-6)


def test_scores_depend_on_two_words_before(spark):
    # Only the word before last tells whether x or y follows m.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["a m x", "b m y"] * 20 + ["a m y", "b m x"])], "doc_id long, text string")
    model = ngram_model.train(df, shards=3)
    rows = {r.doc_id: r.score for r in ngram_model.score(df, model).collect()}
    assert rows[0] > rows[40] + 0.5 and rows[1] > rows[41] + 0.5
    data = b"a m x y b never"
    _, word, _ = ngram_model.tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    for i, j in ((0, 1), (4, 1), (5, 0)):
        before = np.full(len(word), word[j])
        chance, _ = model.score(before, word, ngram_model.pair_key(np.full(len(word), word[i]), before))
        assert math.isclose((10 ** chance).sum(), 1, rel_tol=1e-6)


def test_scores_are_those_of_plain_kneser_ney(spark):
    rng = random.Random(3)
    made_up = [" ".join(rng.choices("abcdefgh", range(8, 0, -1), k=rng.randint(0, 12))) for _ in range(120)] + ["a new word", "A b"]
    known = made_up[:100]
    follow = Counter(t for text in known for w in [["<", "<", *text.split(), ">"]] for t in zip(w, w[1:], w[2:]))
    near = Counter((v, w) for _, v, w in follow)
    apart = Counter(w for _, w in near)

    def blend(counts, context, word, lower):
        cut = ngram_model.discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])
        own = {key[-1]: n for key, n in counts.items() if key[:-1] == context}
        if not own:
            return lower
        seen, left = own.get(word, 0), sum(cut[min(n, 3)] for n in own.values())
        return (max(seen - cut[min(seen, 3)], 0) + left * lower) / sum(own.values())

    def log_chance(text):
        words = ["<", "<", *text.lower().split(), ">"]
        single = {(w,): n for w, n in apart.items()}
        return sum(math.log10(blend(follow, (u, v), w, blend(near, (v,), w, blend(single, (), w, 1 / (len(apart) + 1)))))
                   for u, v, w in zip(words, words[1:], words[2:]))

    df = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    for row in ngram_model.score(df, ngram_model.train(df.where("doc_id < 100"), shards=3)).collect():
        assert math.isclose(row.score, log_chance(made_up[row.doc_id]), rel_tol=1e-9)


def test_model_takes_few_bytes_for_each_triple(spark):
    rng = random.Random(4)
    df = spark.createDataFrame([(" ".join(f"w{rng.randrange(5_000)}" for _ in range(2_000)),) for _ in range(60)], "text string")
    model = ngram_model.train(df, shards=3)
    assert model.tokens == 60 * 2_001
    assert sum(file.stat().st_size for file in os.scandir(model.folder)) < 16 * model.tokens


def test_urls_are_split_and_judged(spark):
    urls = ["http://A.Example.org/en/12?x", "https://example.org/es/1", "x://b.com", None, "no url", "http://c.net/q/1#/z",
            "http://notexample.org/es/1", "s://u@h.com?q://a.org/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: tuple(r)[1:] for r in url_templates.judge(df, queries.URL_RULES).collect()}
    assert rows[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert rows[1] == ("example.org", "/es/1", "example.org/es/", "block")
    assert rows[2][:3] == ("b.com", "", None) and rows[3][:3] == rows[4][:3] == ("", "", None)
    assert rows[5][:3] == ("c.net", "/q/1", None) and rows[6][2:] == ("org/", "allow") and rows[7][0] == "u@h.com"
    assert {r[3] for r in rows.values()} <= {"allow", "block"}


def _vectors() -> list:
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((150, 24))
    rows[100:140] = rows[:40] + 0.05 * rng.standard_normal((40, 24))
    rows[140:] = rows[0]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, 1.0], [1.0, 2.0]]
    return [r.tolist() for r in rows] + odd


def test_vector_links_equal_brute_force(spark):
    vectors = _vectors()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    full = np.array(vectors[:150])
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    linked = full @ full.T >= 0.95
    # Small tiles make large cells meet part by part.
    rows = {r.vec_id: r for r in vector_dedup.link_vectors(df, tile_rows=16).collect()}
    assert [rows[i].n_links for i in range(150)] == (linked.sum(1) - 1).tolist()
    assert all(rows[i].component_id == rows[j].component_id for i, j in zip(*np.nonzero(linked)))
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(150, len(vectors)))


def test_vector_cells_are_not_sent_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(tables, "SENT_ROWS", 10, raising=False)
    plans, stored = [], vector_dedup.stored

    def watched(df, label):
        if label == "vector-links":
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)
    monkeypatch.setattr(vector_dedup, "stored", watched)
    df = spark.createDataFrame(list(enumerate(_vectors())), "vec_id long, embedding array<double>")
    vector_dedup.link_vectors(df).collect()
    assert "SortMergeJoin [vec" in plans[0]


def test_top_k_equals_brute_force(spark):
    vectors = _vectors()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = {i: np.pad(np.floor(256 * np.array(v, float)), (0, 24 - len(v))) for i, v in enumerate(vectors)
              if v is not None and None not in v and np.isfinite(v).all()}
    expected = []
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = topk_search.top_k(df, df.where("vec_id % 10 = 0"), shard_rows=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_mix_reaches_targets(docs, texts):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in rows))
    again = mixing.mix_sources(docs.repartition(5), block_words=16).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_languages_of_held_out_documents(spark, data_dir):
    found = queries.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    net = language_id.train([b"the cat", b"le chat"], ["en", "fr"], epochs=1)
    assert {r.lang_pred for r in language_id.identify(odd, net).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat", "en") for i in range(40)] + [(40, "le chat", "fr")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(language_id.fit(df, sample=n).languages == ["en", "fr"] for n in (1, 5))


def test_insults_are_found_with_gaps():
    rng = random.Random(9)
    plain = [" ".join(rng.choices(["house", "river", "garden", "window", "morning", "letter", "yellow", "simple"], k=40)) for _ in range(200)]
    toxic = np.arange(200) % 2 == 0
    texts = [f"{t} idiot {t}".encode() if bad else t.encode() for t, bad in zip(plain, toxic)]
    machine = toxicity.train(texts, toxic)
    tried = [b"you i d i o t", b"an id-iot here", b"IDIOT", b"such an idxiot", b"a garden by the river", b"simple"]
    rows, text = toxicity.pieces(np.frombuffer(b"".join(tried), np.uint8), np.cumsum([0, *map(len, tried)]))
    worst = np.full(len(tried), -9.0)
    np.maximum.at(worst, text, toxicity.respond(rows, machine.table) + machine.offset)
    assert (worst > 0).tolist() == [True, True, True, True, False, False]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated(none).count() == jaccard_join.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == bpe.encode(none, bpe.read_definition()).count() == 0
    assert ngram_model.score(none, ngram_model.train(none, shards=2)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_dedup.link_vectors(vectors).count() == topk_search.top_k(vectors, vectors).count() == 0
    assert url_templates.judge(spark.createDataFrame([], "page_id long, url string"), {}).count() == 0


def test_mix_counts_every_repeated_row(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (2, "", "s"), (2, "", "s"), (3, None, None)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.size) for r in found) == [(1, 3), (1, 3), (2, 0), (2, 0), (3, 0)]

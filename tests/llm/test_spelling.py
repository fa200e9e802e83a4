"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
from collections import Counter

import pytest

from martforge.llm.spelling import group_variants, words_of


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


def _variants(counts: dict, ratio: int) -> set:
    near = {w: sorted((v for v in counts if _near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters,shard_rows", [("ab", 50_000), ("abé", 40)])
def test_variants_equal_brute_force(spark, letters, shard_rows):
    # Few letters give long runs of one letter and many words at one error.
    rng = random.Random(6)
    words = {"".join(rng.choices(letters, k=rng.randint(7, 10))) for _ in range(300)} | {"a" * n for n in range(7, 60)}
    counts = {w: rng.choice([1, 2, 3, 20, 45, 500]) for w in sorted(words)}
    rows = [(w, 0.5) for w, n in counts.items() for _ in range(n)] + [(None, 0.5), ("short", 0.5), ("short", 0.5)]
    found = group_variants(spark.createDataFrame(rows, "word string, n double"), shard_rows=shard_rows).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _variants({w: n for w, n in counts.items() if n >= 2}, 10)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Ärgerlich, ÀÉÎÕÜxyz short O'Connors", None, "", "ordinary-ordinary words", "x" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter((r.doc_id, r.word) for r in words_of(docs).collect())
    assert found == {(0, "Ärgerlich"): 1, (0, "ÀÉÎÕÜxyz"): 1, (0, "connors"): 1, (3, "ordinary"): 2, (4, "x" * 200_000): 1}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0

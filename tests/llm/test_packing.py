"""Packing: ids as the tokenizer library gives them, and the plan against best fit by hand.
All texts are made up."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from martforge.llm import packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    signs = ["word", "Wörter", " ", "  ", "\n", "\t ", " ", " ", "　 ", "\x85", "12", "'s", "!?", "<|endoftext|>", "語", "é", "\x1c", "а "]
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    return [None, "", " ", *mixed, *mixed[:50], "many words " * 9_000, "one" * 5_000]


@pytest.fixture(scope="module")
def ids(texts):
    library = tokenizers.Tokenizer.from_str(packing.read_definition())
    library.no_truncation()
    library.no_padding()
    return [library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


@pytest.mark.parametrize("size", [64, 2048])
def test_every_token_has_one_place(spark, texts, ids, size):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, rank string, length int")
    rows = packing.pack(docs, size=size).collect()
    places, parts = defaultdict(list), defaultdict(list)
    for r in rows:
        expected = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(expected) == r.length and zlib.crc32(expected.tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.piece, r.start, r.length))
    for doc, found in parts.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(-(-len(ids[doc]) // size)))
        assert [s for _, s, _ in found] == np.cumsum([0, *(n for _, _, n in found)])[:-1].tolist()
        assert sum(n for _, _, n in found) == len(ids[doc]) and all(n == size for p, _, n in found if p)
    assert parts.keys() == set(range(len(texts)))
    for found in places.values():
        found.sort()
        assert [at for at, _ in found] == np.cumsum([0, *(n for _, n in found)])[:-1].tolist() and sum(found[-1]) <= size


def test_plan_is_best_fit():
    rng = random.Random(2)
    for _ in range(60):
        size = rng.choice([10, 37, 100])
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 300))), reverse=True)
        room = []
        for length in lengths:
            fits = [i for i, left in enumerate(room) if left >= length]
            if fits:
                room[min(fits, key=lambda i: room[i])] -= length
            else:
                room.append(size - length)
        slots = packing.plan_slots(dict(Counter(lengths)), size)
        used, rank = defaultdict(int), Counter()
        for length in lengths:
            _, first, sequence, each, offset = slots[(slots[:, 0] == length) & (slots[:, 1] <= rank[length])][-1]
            nth = rank[length] - first
            assert used[sequence + nth // each] == offset + nth % each * length
            used[sequence + nth // each] += length
            rank[length] += 1
        assert sorted(size - n for n in used.values()) == sorted(room)


def test_plan_stays_small():
    slots = packing.plan_slots({length: 10**12 + length for length in range(1, 2049)}, 2048)
    assert len(slots) < 12 * 2048


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    rows = packing.pack(docs).collect()
    assert len(rows) == 4 and len({(r.sequence_id, r.offset) for r in rows}) == 4
    assert packing.pack(docs.limit(0)).count() == 0

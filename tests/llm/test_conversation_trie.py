"""The prefix trie against one built by walking every conversation. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from martforge.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, weight int"


def _trie(conversations: dict) -> set:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def row(node):
        below = [row(child) for child in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    rows = set()
    row(())
    return rows


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", "why?"), ("assistant", "so 𝒙"), ("", ""), ("assistant", "")]
    found = {i: tuple(rng.choices(turns, k=rng.randint(1, 5))) for i in range(-5, 120)}
    return found | {200: (turns[0],) * 30, 201: (turns[0],) * 29, 202: found[3], 203: ()}


def _rows(conversations: dict) -> list:
    """Turns in mixed order; the first has no number, and empty roles and texts are null."""
    rows = [(c, n or None, role or None, text or None, "x", 7) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return random.Random(1).sample(rows, len(rows)) + [(None, 1, "user", "nobody's", "x", 7)]


@pytest.mark.parametrize("blocks", [{}, {"turn_block": 2, "id_block": 3}], ids=["whole", "in parts"])
def test_trie_equals_brute_force(spark, conversations, blocks):
    ids = spark.createDataFrame([(203,), (203,), (None,), (5,)], "conv_id long")
    rows = prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA), ids, **blocks).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == _trie(conversations)


def test_repeated_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "again", "x", 7)] * 2 + [(2, 0, "user", "again", "x", 7)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).select("conv_id", "depth", "n_convs", "saved_tokens").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 2, 5), (1, 1, 2, 5), (1, 2, 1, 0)]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

"""The trie of conversations against a plain trie in Python, over small made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from learnlake.llm import prefix_trie as trie


def plain_trie(conversations):
    """Rows as the operator gives them, from a dictionary of conversation id to its turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        repeated = (len(convs) - 1) * len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += repeated
    return sorted((convs[0], len(n), members[n[:-1]][0] if n else None, len(convs), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, convs in members.items())


def built(spark, conversations, **options):
    rows = [(c, k if k else None, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = trie.turn_keys(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    names = spark.createDataFrame([(c,) for c in conversations], "conv long")
    out = trie.prefix_trie(turns, names, **options)
    assert out.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    return sorted(map(tuple, out.collect()))


def made_up(n, longest, seed):
    """Conversations that share beginnings, some of them whole, some without turns."""
    rng = random.Random(seed)
    found = {}
    for c in range(n):
        shared = list(found[rng.choice(list(found))]) if found and rng.random() < 0.7 else []
        shared = shared[:rng.randrange(len(shared) + 1)] if rng.random() < 0.7 else shared
        more = rng.randrange(longest) if rng.random() < 0.6 else 0
        found[c - 3] = shared + [(rng.choice(["user", "assistant", ""]), " ".join(rng.choices("ab", k=rng.randrange(4))))
                                 for _ in range(more)]
    return found


@pytest.mark.parametrize("n, longest, shard_rows", [(120, 6, 500_000), (60, 40, 30), (12, 400, 25)])
def test_trie_matches_a_plain_one(spark, n, longest, shard_rows):
    conversations = made_up(n, longest, seed=n)
    assert built(spark, conversations, shard_rows=shard_rows) == plain_trie(conversations)


def test_one_long_conversation_and_its_copies_fill_many_shards(spark):
    turns = [("user", f"turn {k % 7}") for k in range(600)]
    conversations = {1: turns[:50], 2: turns, 3: turns, 4: turns[:300] + [("user", "else")], 5: []}
    assert built(spark, conversations, shard_rows=40) == plain_trie(conversations)


def test_nulls_repeated_rows_and_empty_tables(spark):
    kinds = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, None, "x y"), (1, 0, None, "x y"), (2, None, "", "x y"), (None, 1, "user", "left out")]
    turns = trie.turn_keys(spark.createDataFrame(rows, kinds))
    same = ("", "x y")
    assert sorted(map(tuple, trie.prefix_trie(turns).collect())) == plain_trie({1: [same, same], 2: [same]})
    assert trie.prefix_trie(turns.where("false")).count() == 0


def test_slots_are_distinct_and_checked():
    rng = np.random.default_rng(1)
    first, second = (rng.integers(0, 2**64, 5000, np.uint64) for _ in range(2))
    first[:2000] = first[0]
    table = trie.NodeTable(np.r_[first, first[:50]], np.r_[second, second[:50]])
    assert sorted(table.slots(first, second)) == list(range(5000))
    assert (table.slots(second, first) == -1).all()
    assert len(trie.NodeTable(first[:0], second[:0]).slots(first, second)) == 5000

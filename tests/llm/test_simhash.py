"""Fingerprints and near-duplicate groups against plain loops over small made-up texts."""

import random

import numpy as np
import xxhash

from learnlake.llm import simhash
from learnlake.llm.components import connected_components


def brute_fingerprint(text, size=3):
    ws = [w.lower() for w in (text or "").encode().split()]
    runs = [b" ".join(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))] if ws else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= radius:
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(prints))]


def test_fingerprints_match_a_plain_loop():
    texts = [None, "", " \n", "One", "one two", "A b\tc d É", "x " * 50, "Ünï çode wörds are here to stay"]
    got = simhash.fingerprints(texts, 3)
    assert [int(x) for x in got] == [brute_fingerprint(t) for t in texts]


def crowd(n, centres, flips, seed):
    rng = random.Random(seed)
    middles = [rng.getrandbits(64) for _ in range(centres)]
    return np.unique(np.array([rng.choice(middles) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(flips))})
                               for _ in range(n)], np.uint64))


def test_shard_search_finds_every_group(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_SIZE", 16)
    for centres, flips in ((200, 4), (3, 6), (1, 5)):
        points = crowd(700, centres, flips, seed=centres)
        a, b = simhash.shard_links(points, 2)
        label = {int(p): int(p) for p in points} | {int(x): int(y) for x, y in zip(a, b)}
        expected = brute_components([int(p) for p in points], 2)
        assert [label[int(p)] for p in points] == [int(points[i]) for i in expected]


def test_every_close_pair_meets_in_a_shard():
    points = crowd(2000, 300, 4, seed=5)
    tree = simhash.VantageTree.grow(points[::3], 12, 2)
    assert tree.shards > 4
    places = {int(p): set() for p in points}
    for shard, part in tree.route(points):
        for p in part:
            places[int(p)].add(shard)
    for i, p in enumerate(points):
        near = points[np.bitwise_count(points ^ p) <= 2]
        assert all(places[int(p)] & places[int(q)] for q in near)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    loops = [(7, 7), (500, 500)]
    edges = spark.createDataFrame(path + star + loops, "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}
    assert connected_components(edges.where("a < 0")).count() == 0


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randrange(30, 400))) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(60):
        ws = rng.choice(base).split()
        if i % 3:
            ws[rng.randrange(len(ws))] = "changed"
        rows.append((100 + i, " ".join(ws)))
    return rows + [(300, None), (301, ""), (302, " "), (303, "one"), (304, "ONE"), (None, base[0]), (2, base[2])]


def test_groups_match_brute_force_even_over_many_shards(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, shard int")
    prints = [brute_fingerprint(t) for _, t in rows]
    labels = brute_components(prints, 2)
    smallest = {}
    for (i, _), lab in zip(rows, labels):
        if i is not None:
            smallest[lab] = min(i, smallest.get(lab, i))
    expected = sorted((str(i), p, smallest[lab]) for (i, _), p, lab in zip(rows, prints, labels))
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id)
                 for r in simhash.near_duplicate_groups(df, shard_size=10).collect())
    assert got == expected
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, smallest.values()))


def test_unlike_texts_under_one_id_are_judged_apart(spark):
    first, second = made_up_rows()[0][1], made_up_rows()[1][1]
    rows = [(1, first, "a"), (1, second, "a"), (2, second, "b"), (1, first, "a"), (None, None, "c"), (None, "", "c"),
            (None, "alone and without an id", "c")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, id string"))
    got = sorted((str(r.doc_id), r.text or "") for r in kept.collect())
    assert got == sorted([("1", first), ("1", second), ("None", ""), ("None", "alone and without an id")])


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(df).count() == 0
    assert simhash.keep_one_per_group(df).count() == 0

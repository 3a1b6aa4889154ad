"""Shuffling into shards: fair permutations, fixed by the seed."""

from collections import Counter

from learnlake.llm import sharding
from learnlake.llm.sharding import fisher_yates, write_shards


def test_all_permutations_are_equally_likely():
    drawn = Counter(tuple(fisher_yates(3, [7, k])) for k in range(6000))
    assert len(drawn) == 6 and all(850 < n < 1150 for n in drawn.values())
    assert fisher_yates(0, [1]).tolist() == [] and fisher_yates(1, [1]).tolist() == [0]


def test_same_seed_same_order_over_many_buckets(spark, tmp_path, monkeypatch):
    df = spark.range(2000).selectExpr("id", "'same text' as text", "id % 3 as slot", "'taken' as shard")

    def order(name, seed, parts):
        out = write_shards(df.repartition(parts), str(tmp_path / name), 7, seed, bucket_bytes=5000)
        assert out.columns == ["id", "text", "slot", "shard", "slot_", "shard_"]
        return [r.id for r in out.orderBy("shard_", "slot_").collect()]
    first = order("a", 1, 3)
    assert order("b", 1, 5) == first != order("c", 2, 3)
    monkeypatch.setattr(sharding, "LONE_BUCKETS", 3)
    assert order("d", 1, 3) == first
    assert sorted(first) == list(range(2000))
    assert sum(abs(a - b) == 1 for a, b in zip(first, first[1:])) < 20

"""The trie of all conversations' beginnings: which ones share their first turns, and what sharing would save.

A node is a distinct sequence of first turns, known by a 128-bit digest.  Conversations are sorted and cut into
shards of about equal size, in the middle of a conversation where need be.  Each shard enumerates its distinct
digests and gives them slots in a node table by a minimal perfect hash.  Counts are scattered into flat arrays
by slot and added up through an array of parent slots, deepest nodes first.  A node that occurs in many shards
has its own share counted by the first of them only, so the shards' sums add up to those of the whole trie,
and a beginning that all conversations have costs one row a shard.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.session import checkpoint_dir

SHARD_ROWS = 500_000
#: Digest k of a sequence is digest k - 1 times the base, plus the hash of turn k, in 64 bits.
BASES = (0xD6E8FEB86659FD93, 0xC4CEB9FE1A85EC53)
WORD = 2**64
NODE = ["first", "second"]
NOTHING = hashlib.sha256().hexdigest()


def turn_keys(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What the trie needs of each turn: its conversation ``conv``, ``turn``, two hashes and its number of words.

    Null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.col(id_column).cast("long").alias("conv"), "turn", F.xxhash64(role, text).alias("hash"),
        F.xxhash64(F.lit("again"), text, role).alias("hash2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


class NodeTable:
    """Slots 0 .. n - 1 for n distinct digests, by a minimal perfect hash.

    Digests are hashed to places; those alone in theirs take the next slots, the others try again on the next
    level.  The digest in a slot is compared before a slot is given out.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(first)]
        first, second = first[new], second[new]
        self.first, self.second = np.empty_like(first), np.empty_like(second)
        self.levels: list[tuple[int, np.ndarray]] = []
        taken = 0
        while len(first):
            size = 2 * len(first)
            place = self.places(first, second, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self.levels.append((size, slots))
            settled = alone[place]
            at = slots[place[settled]]
            self.first[at], self.second[at] = first[settled], second[settled]
            taken += len(at)
            first, second = first[~settled], second[~settled]

    def __len__(self) -> int:
        return len(self.first)

    @staticmethod
    def places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (first ^ (second >> np.uint64(29)) ^ np.uint64(level * BASES[0] % WORD)) * np.uint64(BASES[1])
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ second) * np.uint64(BASES[0])
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for digests that the table doesn't have."""
        found, open_ = np.full(len(first), -1), np.arange(len(first))
        for level, (size, slots) in enumerate(self.levels):
            slot = slots[self.places(first[open_], second[open_], level, size)]
            here = slot >= 0
            found[open_[here]] = slot[here]
            open_ = open_[~here]
        known = found >= 0
        known[known] = (self.first[found[known]] == first[known]) & (self.second[found[known]] == second[known])
        return np.where(known, found, -1)


@dataclass(frozen=True)
class Path:
    """The part of a conversation that lies in earlier shards: its number of nodes and the digest so far."""

    conv: int
    nodes: int = 0
    digest: tuple[int, int] = (0, 0)

    def followed_by(self, other: Path) -> Path:
        return Path(self.conv, self.nodes + other.nodes, tuple(
            (mine * pow(base, other.nodes, WORD) + theirs) % WORD
            for mine, theirs, base in zip(self.digest, other.digest, BASES)))


def prefix_digests(hashes: np.ndarray, start: np.ndarray, before: int, base: int) -> np.ndarray:
    """The digest of each row's conversation up to that row; the first one goes on from ``before``."""
    power = np.cumprod(np.full(len(hashes), base, np.uint64))
    scaled = np.cumsum(hashes * np.cumprod(np.full(len(hashes), pow(base, -1, WORD), np.uint64)))
    earlier = np.where(start > 0, scaled[start - 1], np.uint64(0))
    return power * (scaled - earlier) + np.where(start == 0, power * np.uint64(before), np.uint64(0))


@dataclass(frozen=True)
class Shard:
    """The rows of a shard in order: conversation, depth, digests and words."""

    conv: np.ndarray
    start: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    second: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], before: Path | None = None) -> Shard | None:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return None
        conv, words = table["conv"].to_numpy(), table["words"].to_numpy()
        row = np.arange(len(conv))
        start = np.maximum.accumulate(np.where(np.r_[True, conv[1:] != conv[:-1]], row, 0))
        digests = before.digest if before else (0, 0)
        first, second = (prefix_digests(table[name].to_numpy().view(np.uint64), start, digest, base)
                         for name, digest, base in zip(("hash", "hash2"), digests, BASES))
        depth = row - start + np.where(start == 0, before.nodes if before else 0, 0)
        return cls(conv, start, depth, first, second, words)

    def last_path(self) -> Path:
        return Path(int(self.conv[-1]), len(self.conv) - int(self.start[-1]), (int(self.first[-1]), int(self.second[-1])))


@dataclass(frozen=True)
class Edges:
    """What lies before a shard's first conversation, whether its last one goes on, and whether they are the same."""

    before: Path | None
    goes_on: bool = False
    whole: bool = False


def shard_edges(sorted_turns: DataFrame) -> dict[int, Edges]:
    """How conversations run on from shard to shard; a few numbers for each shard reach the driver."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        shard = Shard.read(batches)
        if shard:
            end = shard.last_path()
            yield pa.RecordBatch.from_pylist([{
                "shard": next(b for b in batches if b.num_rows)["shard"][0].as_py(), "head": int(shard.conv[0]),
                "conv": end.conv, "nodes": end.nodes, "digest": [str(d) for d in end.digest]}])

    ends = sorted_turns.mapInArrow(work, "shard long, head long, conv long, nodes long, digest array<string>").collect()
    found: dict[int, Edges] = {}
    last, path = None, None
    for row in sorted(ends):
        goes_on, whole = path is not None and path.conv == row["head"], row["head"] == row["conv"]
        if goes_on:
            found[last] = replace(found[last], goes_on=True)
        found[row["shard"]] = Edges(path if goes_on else None, whole=whole)
        end = Path(row["conv"], row["nodes"], tuple(map(int, row["digest"])))
        path = path.followed_by(end) if goes_on and whole else end
        last = row["shard"]
    return found


LOCAL = ("shard int, first long, second long, depth long, members long, conv long, words long, parent_first long, "
         "parent_second long, has_child boolean, on_path boolean, ends string")


def local_nodes(shard: Shard, number: int, edges: Edges) -> pa.RecordBatch:
    """The distinct nodes of a shard, each with its members there and the conversations that end in it.

    A node that the first conversation reached in an earlier shard is added without members, as the top of
    what follows.
    """
    before, goes_on = edges.before, edges.goes_on
    top = 1 if before else 0
    first, second, depth = shard.first, shard.second, shard.depth
    if before:
        first, second = (np.r_[np.array([d], np.uint64), a] for d, a in zip(before.digest, (first, second)))
        depth = np.r_[before.nodes - 1, depth]
    table = NodeTable(first, second)
    slot = table.slots(first, second)
    rows = slot[top:]
    conv = np.full(len(table), np.iinfo(np.int64).max)
    np.minimum.at(conv, rows, shard.conv)
    members = np.bincount(rows, minlength=len(table))
    depths, words, parent = (np.zeros(len(table), np.int64) for _ in range(3))
    depths[slot], words[rows] = depth, shard.words
    parent[:] = -1
    child = np.flatnonzero(depth > 0)
    child = child[child > 0]
    parent[slot[child]] = slot[child - 1]
    has_child, on_path = np.zeros(len(table), bool), np.zeros(len(table), bool)
    has_child[parent[parent >= 0]] = True
    if goes_on:
        on_path[rows[shard.start[-1]:]] = True
    last = np.flatnonzero(np.r_[shard.conv[1:] != shard.conv[:-1], not goes_on])
    ends: dict[int, list[str]] = {}
    for node, name in zip(rows[last].tolist(), shard.conv[last].tolist()):
        ends.setdefault(node, []).append(str(name))
    missing = parent < 0
    parents = [pa.array(side[parent].view(np.int64), mask=missing) for side in (table.first, table.second)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(table), number), pa.int32()), pa.array(table.first.view(np.int64)),
         pa.array(table.second.view(np.int64)), pa.array(depths), pa.array(members), pa.array(conv, mask=members == 0),
         pa.array(words), *parents, pa.array(has_child), pa.array(on_path),
         pa.array([",".join(ends[k]) if k in ends else None for k in range(len(table))], pa.string())],
        ["shard", "first", "second", "depth", "members", "conv", "words", "parent_first", "parent_second", "has_child",
         "on_path", "ends"])


SUMS = ("first long, second long, depth long, n_convs long, conv long, parent_conv long, children long, leaves long, "
        "saved long, top_of int")


def subtree_sums(nodes: pa.Table, before: Path | None) -> pa.RecordBatch:
    """What a shard adds to each of its nodes' subtrees; ``top_of`` marks a top whose own parents are elsewhere."""
    column = {name: nodes[name].to_numpy() for name in ("shard", "depth", "n_convs", "conv", "words", "owner", "has_child")}
    first, second = (nodes[name].to_numpy().view(np.uint64) for name in NODE)
    table = NodeTable(first, second)
    at = table.slots(first, second)
    order = np.empty(len(at), np.int64)
    order[at] = np.arange(len(at))
    column = {name: values[order] for name, values in column.items()}
    # The root has no parent; zeros stand in, which are its own digest.
    parents = [nodes[name].fill_null(0).to_numpy().view(np.uint64)[order] for name in ("parent_first", "parent_second")]
    parent = np.where(column["depth"] > 0, table.slots(*parents), -1)
    own = column["owner"] == column["shard"]
    leaves = (own & ~column["has_child"]).astype(np.int64)
    saved = np.where(own, (column["n_convs"] - 1) * column["words"], 0)
    children, below = np.zeros(len(table), np.int64), np.flatnonzero(parent >= 0)
    np.add.at(children, parent[below], own[below])
    below = below[np.argsort(-column["depth"][below], kind="stable")]
    for level in np.split(below, np.flatnonzero(np.diff(column["depth"][below])) + 1):
        for sums in (leaves, saved):
            np.add.at(sums, parent[level], sums[level])
    top = np.full(len(table), -1)
    if before:
        slot = table.slots(*(np.array([d], np.uint64) for d in before.digest))
        top[slot] = np.where((parent[slot] < 0) & (column["depth"][slot] > 0), column["shard"][slot], -1)
    return pa.RecordBatch.from_arrays(
        [pa.array(table.first.view(np.int64)), pa.array(table.second.view(np.int64)), pa.array(column["depth"]),
         pa.array(column["n_convs"]), pa.array(column["conv"]), pa.array(column["conv"][parent], mask=parent < 0),
         pa.array(children), pa.array(leaves), pa.array(saved), pa.array(top.astype(np.int32), mask=top < 0)],
        ["first", "second", "depth", "n_convs", "conv", "parent_conv", "children", "leaves", "saved", "top_of"])


def sums_above(local: DataFrame, sums: DataFrame, edges: dict[int, Edges]) -> DataFrame:
    """What nodes of earlier shards still lack from conversations that go on in later ones."""
    tops = {r.top_of: (r.leaves, r.saved) for r in sums.where("top_of is not null").collect()}
    lacking, later, following = [], (0, 0), None
    for shard in sorted(edges, reverse=True):
        if edges[shard].goes_on:
            # What the next shard lacks comes from the same conversation only if that fills it.
            later = later if edges[following].whole else (0, 0)
            above = tuple(map(sum, zip(later, tops.get(following, (0, 0)))))
            # The last node here is the next shard's top, which has that shard's sums already.
            lacking.append((shard, edges[following].before.nodes - 1, *above, *later))
            later = above
        else:
            later = (0, 0)
        following = shard
    schema = "shard int, deepest long, leaves long, saved long, deepest_leaves long, deepest_saved long"
    amounts = F.broadcast(local.sparkSession.createDataFrame(lacking, schema))
    nodes = local.where("on_path").select("shard", *NODE, "depth").join(amounts, "shard")
    return nodes.select(*NODE, *(F.when(F.col("depth") == F.col("deepest"), F.col(f"deepest_{c}")).otherwise(F.col(c)).alias(c)
                                 for c in ("leaves", "saved")))


def digest_ends(local: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node in which conversations end: their ids in order, with commas between.

    Shards follow the order of ids, so their lists are hashed one after the other, a list at a time.
    """
    lists = local.where("ends is not null").select(*NODE, "shard", "ends").repartition(*NODE).sortWithinPartitions(
        *NODE, "shard")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for here, names in zip(zip(*(batch[name].to_pylist() for name in NODE)), batch["ends"]):
                if here == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256()
                digest.update(names.as_py().encode())
            yield ended(done)
        if node:
            yield ended([(*node, digest.hexdigest())])

    def ended(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            [*NODE, "ends_sha256"])

    return lists.mapInArrow(work, "first long, second long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node of the trie of conversations given by their ``turn_keys``.

    ``conversations`` lists further ones in a column ``conv``, such as those without any turn.  Turns stand by
    ``turn``, null first, equal ones by their hashes; repeated rows are repeated turns.  Rows without a
    conversation id belong to none and are left out.  No conversations have no trie, not even a root.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of the parent; ``n_convs``,
    members; ``n_children``; ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, words that members
    after the first repeat, over the subtree; ``ends_sha256``, a digest of the members that end here.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    turns = turns.where("conv is not null").withColumn("is_turn", F.lit(1))
    names = turns.select("conv") if conversations is None else turns.select("conv").union(
        conversations.select("conv").where("conv is not null"))
    none = F.lit(0).cast("long")
    roots = names.distinct().select(
        "conv", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), none.alias("hash"), none.alias("hash2"),
        none.alias("words"), F.lit(0).alias("is_turn"))
    rows = turns.unionByName(roots)
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / shard_rows))
    order = ["conv", "is_turn", F.col("turn").asc_nulls_first(), "hash", "hash2"]
    placed = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("shard"), "conv", "hash", "hash2", "words").checkpoint()
    edges = shard_edges(placed)

    def enumerate_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            number = batches[0]["shard"][0].as_py()
            yield local_nodes(Shard.read(batches, edges[number].before), number, edges[number])

    local = placed.mapInArrow(enumerate_nodes, LOCAL).checkpoint()
    whole = local.groupBy(*NODE).agg(
        F.max("depth").alias("depth"), F.sum("members").alias("n_convs"), F.min("conv").alias("conv"),
        F.max("words").alias("words"), F.min(F.when(F.col("members") > 0, F.col("shard"))).alias("owner"),
        F.max("has_child").alias("has_child"), F.max("parent_first").alias("parent_first"),
        F.max("parent_second").alias("parent_second"))
    known = local.select("shard", *NODE).join(whole, NODE).repartitionById(max(edges, default=0) + 1, F.col("shard"))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            nodes = pa.Table.from_batches(batches)
            yield subtree_sums(nodes, edges[nodes["shard"][0].as_py()].before)

    sums = known.mapInArrow(accumulate, SUMS).checkpoint()
    parts = sums.drop("top_of").unionByName(sums_above(local, sums, edges), allowMissingColumns=True)
    nodes = parts.groupBy(*NODE).agg(
        F.max("conv").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    return nodes.join(digest_ends(local), NODE, "left").drop(*NODE).fillna(NOTHING, "ends_sha256")

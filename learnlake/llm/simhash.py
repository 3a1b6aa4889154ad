"""Near-duplicate groups by SimHash fingerprints, compared exactly within a Hamming distance.

A vantage-point tree deals the fingerprints out: each node has a point and a distance, nearer
fingerprints go left, the others right.  By the triangle inequality, two fingerprints within ``radius``
can only be separated when the nearer one lies within ``radius`` of the border, so those go to both
sides and every close pair meets in some shard.  Inside a shard the same rule prunes the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.components import connected_components
from learnlake.llm.text import batch_column, free_name, words
from learnlake.session import checkpoint_dir

SEED = 42
SHARD_SIZE = 20_000
SAMPLE_PER_SHARD = 64
#: Beyond so many shards these grow instead; each is searched by splitting it further, whatever its size.
MOST_SHARDS = 4_096
LEAF_SIZE = 256
TRIES = 8


def shingles(text: str | None, size: int) -> list[bytes]:
    """Runs of ``size`` words joined by spaces, A-Z in lower case; all words of a shorter text as one run."""
    found = [w.lower() for w in words(text)]
    if len(found) < size:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*(found[i:] for i in range(size)))))


def fingerprints(texts: list[str | None], size: int) -> np.ndarray:
    """A 64-bit fingerprint per text: a bit is set if more than half of the shingle hashes have it."""
    runs = [shingles(t, size) for t in texts]
    counts = np.fromiter(map(len, runs), np.int64, len(runs))
    hashes = np.fromiter((h for run in runs for h in map(xxhash.xxh64_intdigest, run, repeat(SEED))),
                         np.uint64, int(counts.sum()))
    result = np.zeros(len(texts), np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        majority = 2 * ones > counts[some, None]
        result[some] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return result


def fingerprint_column(size: int):
    """Column function: the fingerprint as a signed long.  A null, empty or blank text has zero."""
    def make():
        return lambda texts: pa.array(fingerprints(texts, size).view(np.int64), pa.int64())

    return batch_column(make, "long", max_chars=1_000_000)


@dataclass
class VantageTree:
    """Nodes are (point, border, left, right); a negative child -1 - k is shard k."""

    radius: int
    nodes: list[tuple[int, int, int, int]] = field(default_factory=list)
    shards: int = 0

    @classmethod
    def grow(cls, sample: np.ndarray, shards: int, radius: int) -> VantageTree:
        """A tree with about ``shards`` shards of equal size, as far as the sample can tell."""
        tree = cls(radius)
        tree._grow(sample, max(1, len(sample) // max(1, shards)))
        return tree

    def _grow(self, points: np.ndarray, enough: int) -> int:
        split = best_split(points, self.radius) if len(points) > enough else None
        if split is None:
            self.shards += 1
            return -self.shards
        point, border, distance = split
        at = len(self.nodes)
        self.nodes.append((0, 0, 0, 0))
        left = self._grow(points[distance < border], enough)
        right = self._grow(points[distance >= border], enough)
        self.nodes[at] = (point, border, left, right)
        return at

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the points that belong there or lie near enough to its border."""
        waiting = [(0 if self.nodes else -1, points)]
        while waiting:
            at, points = waiting.pop()
            if not len(points):
                continue
            if at < 0:
                yield -1 - at, points
                continue
            point, border, left, right = self.nodes[at]
            distance = np.bitwise_count(points ^ np.uint64(point))
            waiting += [(left, points[distance < border]), (right, points[distance >= border - self.radius])]


def best_split(points: np.ndarray, radius: int) -> tuple[int, int, np.ndarray] | None:
    """The vantage point and median border that copy fewest points; None if none makes both sides smaller."""
    best, fewest = None, len(points)
    for point in points[:: max(1, len(points) // TRIES)][:TRIES]:
        distance = np.bitwise_count(points ^ point).astype(np.int64)
        border = int(np.median(distance))
        left, right = int((distance < border).sum()), int((distance >= border - radius).sum())
        if left and max(left, right) < fewest:
            best, fewest = (int(point), border, distance), max(left, right)
    return best if fewest <= 0.9 * len(points) else None


def close_pairs(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct fingerprints within ``radius``, each at least once.

    Points are split around vantage points until few are left to compare directly.  A dense crowd that no
    vantage point can split is searched by trying all neighbours of each point, which grows with the
    number of points and not with its square.
    """
    waiting = [points]
    while waiting:
        points = waiting.pop()
        split = best_split(points, radius) if len(points) > LEAF_SIZE else None
        if split is not None:
            _, border, distance = split
            waiting += [points[distance < border], points[distance >= border - radius]]
        elif len(points) <= 16 * LEAF_SIZE:
            for start in range(0, len(points), LEAF_SIZE):
                block = points[start:start + LEAF_SIZE]
                a, b = np.nonzero(np.bitwise_count(block[:, None] ^ points[None, start:]) <= radius)
                ahead = b > a
                yield block[a[ahead]], points[start:][b[ahead]]
        else:
            points = np.sort(points)
            for size in range(1, radius + 1):
                for bits in combinations(range(64), size):
                    near = points ^ np.uint64(sum(1 << b for b in bits))
                    at = np.minimum(np.searchsorted(points, near), len(points) - 1)
                    found = (points[at] == near) & (near > points)
                    yield points[found], near[found]


def shard_links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of close fingerprints to its smallest member: at most one per point."""
    points = np.unique(points)
    label = np.arange(len(points))
    for a, b in close_pairs(points, radius):
        a, b = np.searchsorted(points, a), np.searchsorted(points, b)
        while len(a):
            a, b = label[a], label[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    linked = label != np.arange(len(points))
    return points[linked], points[label[linked]]


def link_fingerprints(prints: DataFrame, radius: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Edges (a, b) between distinct values of ``fingerprint`` that connect all pairs within ``radius``.

    Only a sample of about ``SAMPLE_PER_SHARD`` fingerprints for each shard reaches the driver, to place the
    vantage points, and there are ``MOST_SHARDS`` at most; every fingerprint is then dealt out and searched.
    """
    count = prints.count()
    shards = min(MOST_SHARDS, math.ceil(count / shard_size))
    sample = np.empty(0, np.uint64)
    if shards > 1:
        every = max(1, count // (shards * SAMPLE_PER_SHARD))
        rows = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).select("fingerprint").collect()
        sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    tree = VantageTree.grow(sample, shards, radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, part in tree.route(points):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard), pa.int32()), pa.array(part.view(np.int64))],
                    ["shard", "fingerprint"])

    def search(group: pa.Table) -> pa.Table:
        a, b = shard_links(group.column("fingerprint").to_numpy().view(np.uint64), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row per document: id, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a component is all
    that links reach, named by its smallest id.  Texts without words have fingerprint zero and are linked
    like others.  Null ids are kept and never name a component unless it has no other.  Copies fall
    together by aggregation before anything is compared, so a group of any size costs one fingerprint.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.lit(0).alias("tie"), F.col(text_column).alias("text"))
    return group_rows(rows, shingle_words, max_bits, shard_size).select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def group_rows(rows: DataFrame, shingle_words: int, max_bits: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """(id, tie, fingerprint, root, component_id) for rows of (id, tie, text).

    ``root`` is a fingerprint that stands for the component, also where no row of it has an id.
    """
    checkpoint_dir(rows.sparkSession)
    prints = rows.select("id", "tie", fingerprint_column(shingle_words)(F.col("text")).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, max_bits, shard_size))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    return prints.join(labels, "fingerprint", "left")


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, with one row left of each near-duplicate group.

    The row with the smallest id stays, rows without an id coming last.  Unlike texts under one id are judged
    apart.  Null, empty and blank texts form one group.
    """
    text_hash, place = free_name(documents, "text_hash"), free_name(documents, "place")
    hashed = documents.withColumn(text_hash, F.xxhash64(text_column))
    rows = hashed.select(F.col(id_column).alias("id"), F.col(text_hash).alias("tie"), F.col(text_column).alias("text"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "tie")).alias("first")
    chosen = group_rows(rows, shingle_words, max_bits).groupBy("root").agg(first).select("first.id", "first.tie")
    found = hashed.join(chosen, hashed[id_column].eqNullSafe(chosen["id"]) & (hashed[text_hash] == chosen["tie"]),
                        "left_semi")
    # What is left twice now has the same id and text; Spark drops all but the first before it shuffles.
    same = Window.partitionBy(id_column, text_hash).orderBy(F.lit(0))
    return found.withColumn(place, F.row_number().over(same)).where(F.col(place) == 1).drop(text_hash, place)

"""Shuffle a table and write it in shards with equal numbers of rows.

The shuffle takes two passes.  The first scatters rows over buckets by a seeded hash, as many buckets as it
takes for each to fit in memory.  The second draws a Fisher-Yates permutation for each bucket and writes
the rows in that order.  Any order of the whole table is equally likely, and the same seed gives the same one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import free_name

BUCKET_BYTES = 32_000_000
#: Each bucket has a task of its own up to so many; from there on tasks take several, up to TASK_BYTES.
LONE_BUCKETS = 1_000
TASK_BYTES = 1_000_000_000


def fisher_yates(count: int, seed: list[int]) -> np.ndarray:
    """A random permutation of 0 .. count - 1: from the last place on, swap with a place up to there."""
    order = list(range(count))
    draws = np.random.default_rng(seed).integers(0, np.arange(1, count + 1)).tolist()
    for i in range(count - 1, 0, -1):
        j = draws[i]
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def row_bytes(df: DataFrame) -> Column:
    """About the size of a row: its texts, and 8 bytes for each other value."""
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(8 * (len(df.columns) - len(texts)))).cast("long")


def write_shards(df: DataFrame, folder: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet, one subfolder per shard, and return it as read from there.

    Numbers of rows differ by at most one between shards.  The last two columns are ``slot``, which counts
    the rows of a shard from 0 in their shuffled order, and ``shard``; where ``df`` has such columns, their
    names get an underscore.  Buckets follow a hash of the whole row, so equal texts under different ids are
    spread; rows equal in every column are interchangeable and share a bucket, which costs time but only
    the memory of a permutation.  An empty table gives an empty result.
    """
    total = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket, mix, place, slot_column, shard_column = (
        free_name(df, n) for n in ("bucket", "mix", "place", "slot", "shard"))
    scattered = df.withColumn(mix, F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])).withColumn(
        bucket, F.pmod(F.shiftright(mix, 8), F.lit(buckets)).cast("int"))
    sizes = np.zeros(buckets, np.int64)
    counts = scattered.groupBy(bucket).count().toArrow()
    sizes[counts[bucket].to_numpy()] = counts["count"].to_numpy()
    starts, rows = np.cumsum(sizes) - sizes, int(sizes.sum())

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, order, at = None, np.empty(0, np.int64), 0
        for batch in batches:
            numbers = batch.column(bucket).to_numpy()
            places = np.empty(len(numbers), np.int64)
            edges = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True])
            for a, b in zip(edges, edges[1:]):
                if numbers[a] != current:
                    current, at = int(numbers[a]), 0
                    order = fisher_yates(int(sizes[current]), [seed, current]) + starts[current]
                places[a:b] = order[at:at + b - a]
                at += b - a
            yield batch.append_column(place, pa.array(places))

    # Neighbouring buckets share a task: their rows go to the same shards, so few files are written.
    tasks = min(buckets, max(LONE_BUCKETS, total // TASK_BYTES))
    task = F.expr(f"cast(({bucket} * {tasks}L) div {buckets}L as int)")
    placed = (scattered.repartitionById(tasks, task).sortWithinPartitions(bucket, mix)
              .mapInArrow(permute, scattered.withColumn(place, F.lit(0).cast("long")).schema))
    # Shard s has the places from ceil(s * rows / shards) on.
    shard = F.expr(f"cast(({place} * {shards}L) div {max(rows, 1)}L as int)")
    first = F.expr(f"({shard_column} * {rows}L + {shards - 1}L) div {shards}L")
    out = (placed.withColumn(shard_column, shard).withColumn(slot_column, F.col(place) - first)
           .drop(bucket, mix, place))
    out.sortWithinPartitions(shard_column, slot_column).write.partitionBy(shard_column).parquet(folder)
    schema = out.drop(shard_column).schema.add(shard_column, "integer")
    return df.sparkSession.read.schema(schema).parquet(folder)

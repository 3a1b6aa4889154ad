"""Gap-free sequential ids in a fixed order, computed in parallel.

A single ``row_number()`` over an unpartitioned window runs in one task.  Instead the rows are
range-partitioned on the ordering, numbered by position inside each partition, and offset by the
row count of all earlier partitions.  The partitioned rows are first stored as Parquet beside the
checkpoints, so that the counts and the positions come from the same partitioning even when
executors are lost; sorted rows take little room there.  The table of per-partition counts has one
row per partition, so broadcasting it is bounded by the partition count, which follows the input size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.session import checkpoint_dir


# Bytes of stored input per partition: compressed, so a partition takes many times as much to group and sort.
TARGET_PARTITION_BYTES = 8 * 1024 * 1024
# Upper bound on range partitions (and so on the rows of the broadcast offset table).
MAX_RANGE_PARTITIONS = 200_000
# Rows take about so many times as much room in text files as in stored tables.
TEXT_EXPANSION = 4


def range_partitions(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES, text_bytes: int = 0) -> int:
    """Partitions for ``df``: the size of the tables it reads over ``target_bytes``, at least one per core.

    The estimate for ``df`` itself would not do, since it multiplies the sizes of joined tables.  For the
    same reason checkpointed frames, which keep such estimates, do not count.  ``text_bytes`` is the size of text
    files that tasks open themselves, which no plan knows.
    """
    floor = max(1, int(df.sparkSession.sparkContext.defaultParallelism))
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        read = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() != "LogicalRDD"]
        size = sum(int(str(leaf.stats().sizeInBytes())) for leaf in read)
    except Exception:  # no estimate available
        return floor
    if size >= 2 ** 62:
        # Spark's stand-in for an unknown size.
        return floor
    return int(min(MAX_RANGE_PARTITIONS, max(floor, -(-(size + text_bytes // TEXT_EXPANSION) // target_bytes))))


def assign_sequence(df: DataFrame, order: list[Column], id_col: str = "log_id", start_after: int = 0,
                    num_partitions: int | None = None,
                    reduce: Callable[[DataFrame], DataFrame] | None = None, text_bytes: int = 0) -> DataFrame:
    """Replace ``id_col`` with ids ``start_after + 1 ..`` without gaps, ascending by ``order``.

    ``order`` must be a total order over the rows for the ids to be reproducible; the result does
    not depend on how the input is partitioned.  ``reduce`` is applied before numbering, to rows that are
    already partitioned by ``order``: grouping them by the same columns takes no shuffle of its own.
    ``text_bytes`` is as for ``range_partitions``.
    """
    spark = df.sparkSession
    n = num_partitions or range_partitions(df, text_bytes=text_bytes)
    if num_partitions is None and n <= spark.sparkContext.defaultParallelism:
        # Small input: adaptive execution joins small partitions.  Of larger input it would join too many.
        ranged = df.repartitionByRange(*order)
    else:
        ranged = df.repartitionByRange(n, *order)
    if reduce:
        ranged = reduce(ranged)
    # The upper bits of this id are the partition, the lower 33 the position in it.
    positioned = ranged.sortWithinPartitions(*order).drop(id_col).withColumn("_mono", F.monotonically_increasing_id())
    path = f"{checkpoint_dir(spark)}/sequence-{uuid.uuid4().hex}"
    positioned.write.parquet(path)
    part = F.shiftright("_mono", 33)
    stable = spark.read.schema(positioned.schema).parquet(path).withColumns(
        {"_part": part, "_pos": F.col("_mono") - F.shiftleft(part, 33)}).drop("_mono")
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    columns = [c for c in df.columns if c != id_col]
    numbered = stable.join(F.broadcast(offsets), "_part").select(
        (F.lit(start_after).cast("long") + F.col("_before") + F.col("_pos") + F.lit(1)).alias(id_col),
        *columns,
    )
    return numbered.select(*[c for c in df.columns] if id_col in df.columns else [id_col, *columns])

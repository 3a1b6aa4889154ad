"""Gap-free numbering: same ids whatever the partitioning, continuing after a stored maximum."""

from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlake.operators.sequence import assign_sequence
from learnlake.session import checkpoint_dir, local_path


def _frame(spark, n=2000):
    df = spark.range(n).select(
        (F.col("id") % 7).cast("string").alias("a"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 13).alias("b"),
        F.col("id").alias("c"))
    return df.withColumn("log_id", F.lit(None).cast("long"))


def test_ids_are_gap_free_and_ordered(spark):
    df = _frame(spark)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    expected = df.select(F.row_number().over(Window.orderBy(*order)).alias("log_id"), "a", "b", "c")
    for parts in (1, 3, 16):
        got = assign_sequence(df.repartition(parts), order, "log_id", start_after=0, num_partitions=parts)
        assert sorted(map(tuple, got.select("log_id", "a", "b", "c").collect())) == \
            sorted(map(tuple, expected.collect()))


def test_ids_continue_after_stored_maximum(spark):
    df = _frame(spark, 50)
    got = assign_sequence(df, [F.col("c")], "log_id", start_after=100)
    assert sorted(r["log_id"] for r in got.collect()) == list(range(101, 151))


def test_empty_input(spark):
    df = _frame(spark, 0)
    assert assign_sequence(df, [F.col("c")], "log_id").count() == 0


def test_partition_count_follows_input_size(spark):
    from learnlake.operators.sequence import range_partitions

    small = _frame(spark, 10)
    assert range_partitions(small) == spark.sparkContext.defaultParallelism
    assert range_partitions(small, target_bytes=1) > 10


def test_partition_count_does_not_multiply_along_joins(spark):
    from learnlake.operators.sequence import range_partitions

    rows = spark.range(100_000)
    joined = rows.join(rows.withColumnRenamed("id", "other"), F.col("id") == F.col("other"))
    assert range_partitions(joined, target_bytes=100_000) <= 16
    kept = joined.checkpoint()
    assert range_partitions(rows.join(kept, "id"), target_bytes=100_000) <= 8


def test_rows_are_stored_small(spark):
    """Sorted rows are kept in columns and without the ids to be replaced, at about 10 bytes each."""
    def size():
        folder = Path(local_path(checkpoint_dir(spark)))
        return sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())

    df = spark.range(200_000).select("id", F.lit("one of many rows from the same file").alias("name"),
                                     F.xxhash64("id").alias("log_id"))
    before = size()
    assert assign_sequence(df, [F.col("id")]).agg(F.max("log_id")).first()[0] == 200_000
    assert size() - before > 0
    assert size() - before < 8 * 200_000 * 1.3

"""Erase students who ask for it from every layer of a lake.

The tables are written anew without these students, next to the old ones, which stay whole until the new ones
are complete.  A run that fails half way therefore loses nothing and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.jobs.context import Layers
from learnlake.operators.metrics import row_counts
from learnlake.operators.sequence import assign_sequence
from learnlake.plans.gold import fact_enrollment
from learnlake.session import new_run_dir
from learnlake.sources.storage import storage

RAW_TABLES = ["bronze_students", "bronze_enrollments", "bronze_activities", "leaderboard"]
SILVER_TABLES = ["silver_students", "silver_enrollments", "silver_activities"]
GOLD_TABLES = ["dim_student", "fact_enrollment", "fact_engagement_summary"]
#: Students erased if none are named.
EVERY = 50


def derived_tables(layers: Layers) -> dict[str, DataFrame]:
    """The silver and gold tables that hold students."""
    return {"silver_students": layers.silver_students, "silver_enrollments": layers.silver_enrollments,
            "silver_activities": layers.silver_activities, "dim_student": layers.dim_student,
            "fact_enrollment": layers.fact_enrollment, "fact_engagement_summary": layers.fact}


def store(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<name>.parquet``; a folder that has one already is refused."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def stored(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in names}


def store_layers(layers: Layers, folder: str) -> None:
    """Store all tables that hold students: raw and silver ones first, then the gold ones, made from the stored silver."""
    derived = {name: getattr(layers, name) for name in SILVER_TABLES}
    store({name: layers.table(name) for name in RAW_TABLES} | derived, folder)
    silver = stored(layers.spark, folder, SILVER_TABLES)
    after = Layers(layers.spark, layers.data_dir, layers.as_of)
    for name, df in (silver | {"activities": silver["silver_activities"]}).items():
        setattr(after, name, df)
    store({name: df for name, df in derived_tables(after).items() if name not in SILVER_TABLES}, folder)


def write_without(spark: SparkSession, folder: str, target: str, erased: Column) -> None:
    """Write the lake in ``folder`` to ``target`` without the rows for which ``erased`` is true.

    Where each student's rows stand for themselves, leaving some out takes no shuffle.  Two tables are built anew
    from what remains: activity ids count without gaps over all students, in the order they had, and of enrollments
    with one id, whoever's they are, the fact has only one.
    Rows for which ``erased`` is NULL, those without a student, are kept.
    """
    kept = ~F.coalesce(erased, F.lit(False))
    names = [*RAW_TABLES, "silver_students", "silver_enrollments", "dim_student", "fact_engagement_summary"]
    store({name: df.where(kept) for name, df in stored(spark, folder, names).items()}, target)
    enrollments = stored(spark, target, ["silver_enrollments"])["silver_enrollments"]
    activities = stored(spark, folder, ["silver_activities"])["silver_activities"].where(kept)
    store({"silver_activities": assign_sequence(activities, [F.col("log_id")]),
           "fact_enrollment": fact_enrollment(enrollments)}, target)


def erase_students(spark: SparkSession, data_dir: str, student_ids: list[int] | None = None) -> DataFrame:
    """Store all layers of a data folder, erase students from them, and report the rows erased and left per table.

    ``student_ids`` are by default all multiples of ``EVERY``.  The first copy of the lake, which this run made,
    is removed once the one without these students is complete; ``data_dir`` itself is only read.
    """
    layers, root = Layers(spark, data_dir), new_run_dir(spark, "erasure")
    full, rest = f"{root}/full", f"{root}/rest"
    store_layers(layers, full)
    names = [*RAW_TABLES, *SILVER_TABLES, *GOLD_TABLES]
    # A small table, counted before its source goes.
    before = {r.table_name: r.row_count for r in row_counts(stored(spark, full, names)).collect()}
    student = F.col("student_id")
    write_without(spark, full, rest, student % EVERY == 0 if student_ids is None else student.isin(student_ids))
    files, path = storage(full)
    files.delete_dir(path)
    had = F.create_map(*[F.lit(part) for pair in before.items() for part in pair])
    return row_counts(stored(spark, rest, names)).select(
        "table_name", (had[F.col("table_name")] - F.col("row_count")).alias("erased_rows"),
        F.col("row_count").alias("remaining_rows"))

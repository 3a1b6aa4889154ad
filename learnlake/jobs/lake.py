"""A lasting lake that raw files flow through: landed, loaded, and published as gold tables, run by run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.operators.joins import PAIR
from learnlake.plans import gold, ingest
from learnlake.plans.engagement import engagement_fact, recount_pairs, refresh_engagement, stored_pairs
from learnlake.plans.routing import route_files
from learnlake.plans.silver import silver_enrollments
from learnlake.schemas import RAW_SCHEMAS
from learnlake.sources.csv import read_listed
from learnlake.sources.tables import (folder_exists, publish_tables, read_folder, register_lasting, rewrite_batches,
                                      write_batch)

# For each entity: the routing category of its files and the name of its ledger.
ENTITIES = {"students": ("student", "student"), "courses": ("course", "course"),
            "enrollments": ("enrollment", "enrollment"), "activities": ("learning", "learning")}
# Names of the silver tables in the catalog.
SILVER_NAMES = {"students": "students", "courses": "courses", "enrollments": "enrollment", "activities": "learning"}


def land_files(spark: SparkSession, root: str, landing_dir: str, run_ts: dt.datetime) -> DataFrame | None:
    """Copy new landing files to the lake's bronze and archive folders; returns the log of all files ever landed.

    The log tells the owner of the landing folder which files may be removed.  Files that are still there at the
    next run are known by their path, size and time, and are not landed twice.
    """
    path = f"{root}/routing_log"
    known = read_folder(spark, path) if folder_exists(spark, path) else None
    run = 0 if known is None else known.agg(F.max("batch_id")).first()[0] + 1
    log = route_files(spark, landing_dir, f"{root}/bronze", f"{root}/archive", run_ts, routed=known)
    if not log.isEmpty():
        write_batch(log.withColumn("batch_id", F.lit(run)).repartition(1), path)
    return read_folder(spark, path) if folder_exists(spark, path) else None


def load_entity(spark: SparkSession, root: str, entity: str, landed: DataFrame | None, run_ts: dt.datetime,
                earlier: DataFrame | None = None) -> None:
    """Load an entity's files that its ledger lacks: landed ones, and those whose rows ``earlier`` holds.

    Only these landed files are opened, each read by its own header.  One whose header lacks a column of the
    entity is ledgered without rows.
    """
    category, ledger = ENTITIES[entity]
    table_path, ledger_path = f"{root}/silver/{entity}", f"{root}/ledger/{entity}"
    schema = RAW_SCHEMAS[entity]
    rows = spark.createDataFrame([], schema).withColumn("filename", F.lit("")) if earlier is None else earlier
    files = rows.select("filename", F.lit(None).cast("long").alias("file_size")).distinct()
    if landed is not None:
        mine = landed.where(F.col("category") == category).select(
            F.col("bronze_path").alias("path"), F.col("bronze_name").alias("filename"), "file_size")
        files = files.unionByName(mine.drop("path"))
        if folder_exists(spark, ledger_path):
            mine = mine.join(ingest.ledger_names(read_folder(spark, ledger_path, merge_schema=True), ledger), "filename", "left_anti")
        rows = rows.unionByName(read_listed(mine, schema, complete=True))
    if entity in ("students", "courses"):
        ingest.run_dimension_increment(spark, rows, table_path, ledger_path, ledger, run_ts, files)
    else:
        run = ingest.run_activity_increment if entity == "activities" else ingest.run_enrollment_increment
        run(spark, rows, table_path, ledger_path, run_ts, files, files)


def register_silver(spark: SparkSession, root: str, schema: str = "silver") -> dict[str, str]:
    """Give the lake's silver tables lasting names; returns the name of each entity's table."""
    register_lasting(spark, {name: f"{root}/silver/{entity}" for entity, name in SILVER_NAMES.items()}, schema,
                     snapshots=[SILVER_NAMES["students"], SILVER_NAMES["courses"]])
    return {entity: f"{schema}.{name}" for entity, name in SILVER_NAMES.items()}


def _refresh_engagement(spark: SparkSession, root: str) -> None:
    tables = {e: (f"{root}/silver/{e}", f"{root}/ledger/{e}") for e in ("activities", "enrollments")}
    refresh_engagement(spark, tables, f"{root}/engagement")


def publish_lake(spark: SparkSession, root: str, as_of: dt.date) -> dict[str, str]:
    """Bring the engagement fact up to date and publish the four gold tables; returns where they are."""
    silver = f"{root}/silver"
    _refresh_engagement(spark, root)
    return publish_tables({
        "dim_student": gold.dim_student(ingest.latest_snapshot(spark, f"{silver}/students")),
        "dim_course": gold.dim_course(ingest.latest_snapshot(spark, f"{silver}/courses")),
        "fact_enrollment": gold.fact_enrollment(read_folder(spark, f"{silver}/enrollments")),
        "fact_engagement_summary": engagement_fact(stored_pairs(spark, f"{root}/engagement"), as_of),
    }, f"{root}/gold")


def withdraw_files(spark: SparkSession, root: str, filenames: list[str], enrollments: DataFrame) -> None:
    """Take activity and enrollment files out of the lake, as if they had never arrived.

    Their rows leave the silver tables and their names the ledgers, so they may be loaded again.  Where a
    withdrawn enrollment had kept out a later one of the same pair, the later one takes its place; ``enrollments``
    holds the raw rows of all files for that.  The engagement of the pairs concerned is counted anew.
    """
    _refresh_engagement(spark, root)
    gone = F.col("filename").isin(filenames)
    tables = {e: f"{root}/silver/{e}" for e in ("activities", "enrollments")}
    pairs = {e: read_folder(spark, path).where(gone).select(*PAIR).distinct().checkpoint() for e, path in tables.items()}
    loaded = ingest.ledger_names(read_folder(spark, f"{root}/ledger/enrollments", merge_schema=True), "enrollment")
    raw, lost = enrollments.where(~gone), pairs["enrollments"].withColumnsRenamed({"student_id": "_s", "course_id": "_c"})
    waiting = ingest.rows_of_files(raw, loaded).join(
        lost, raw["student_id"].eqNullSafe(lost["_s"]) & raw["course_id"].eqNullSafe(lost["_c"]), "left_semi")
    rewrite_batches(spark, tables["enrollments"], gone, silver_enrollments(waiting))
    rewrite_batches(spark, tables["activities"], gone)
    for entity in tables:
        rewrite_batches(spark, f"{root}/ledger/{entity}", gone)
    recount_pairs(spark, *(read_folder(spark, path) for path in tables.values()), f"{root}/engagement",
                  pairs["activities"].union(pairs["enrollments"]))


def refresh_lake(spark: SparkSession, root: str, landing_dir: str, run_ts: dt.datetime, as_of: dt.date,
                 earlier: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Take newly landed raw files all the way to the published gold tables; returns where these are.

    ``earlier`` holds rows of files that were never in the landing folder, by entity, each with its ``filename``.
    A run without new files leaves every table and ledger as it was.
    """
    landed = land_files(spark, root, landing_dir, run_ts)
    for entity in ENTITIES:
        load_entity(spark, root, entity, landed, run_ts, (earlier or {}).get(entity))
    return publish_lake(spark, root, as_of)

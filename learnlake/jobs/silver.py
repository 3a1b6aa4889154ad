"""Jobs that load the silver tables from every bronze file and write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.jobs.context import RUN_TS, Layers
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.operators.metrics import row_counts
from learnlake.operators.cleaning import conform
from learnlake.operators.history import scd2_merge
from learnlake.plans import silver
from learnlake.plans.ingest import ledger_rows
from learnlake.schemas import SILVER_ACTIVITIES, SILVER_COURSES, SILVER_ENROLLMENTS, SILVER_STUDENTS
from learnlake.session import new_run_dir
from learnlake.sources.tables import append_evolving, initial_load, read_folder, write_batch


def load_silver_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 student history from every bronze student file applied in load order."""
    history = conform(Layers(spark, data_dir).silver_students, SILVER_STUDENTS)
    path = new_run_dir(spark, "silver_students")
    initial_load(history, path)
    return read_folder(spark, path)


def load_silver_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged course history from every bronze course file applied in load order."""
    history = conform(Layers(spark, data_dir).silver_courses, SILVER_COURSES)
    path = new_run_dir(spark, "silver_courses")
    initial_load(history, path)
    return read_folder(spark, path)


def merge_student_load_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student history under the literal merge rule (for comparison with the corrected history)."""
    return conform(silver.literal_student_history(Layers(spark, data_dir).bronze("students")), SILVER_STUDENTS)


def load_silver_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bronze enrollment files loaded into an empty table, one row per pair, with a ledger."""
    layers = Layers(spark, data_dir)
    rows = conform(layers.silver_enrollments, SILVER_ENROLLMENTS)
    root = new_run_dir(spark, "silver_enrollments")
    stored = _store_batch(rows, f"{root}/table", 1)
    files = layers.bronze("enrollments").select("filename").distinct()
    append_evolving(ledger_rows(stored, files, "enrollment", RUN_TS), f"{root}/ledger")
    return read_folder(spark, f"{root}/table").drop("batch_id").select(*SILVER_ENROLLMENTS.fieldNames())


def load_silver_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bronze activity files loaded into an empty table: dedupe, fill, parse, renumber; with a ledger."""
    layers = Layers(spark, data_dir)
    rows = conform(layers.silver_activities, SILVER_ACTIVITIES)
    root = new_run_dir(spark, "silver_activities")
    stored = _store_batch(rows, f"{root}/table", 1)
    files = layers.bronze("activities").select("filename").distinct()
    append_evolving(ledger_rows(stored, files, "learning", RUN_TS), f"{root}/ledger")
    return read_folder(spark, f"{root}/table").drop("batch_id").select(*SILVER_ACTIVITIES.fieldNames())


def _store_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    write_batch(rows.withColumn("batch_id", F.lit(batch_id)), path)
    return read_folder(rows.sparkSession, path).filter(F.col("batch_id") == batch_id).drop("batch_id")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four silver tables and the engagement fact."""
    layers = Layers(spark, data_dir)
    return row_counts({
        "silver_students": layers.silver_students,
        "silver_courses": layers.silver_courses,
        "silver_enrollments": layers.silver_enrollments,
        "silver_activities": layers.activities,
        "fact_engagement_summary": layers.fact,
    })



def _apply_newest(loads: DataFrame, bronze: DataFrame, build, key: str, tracked: list[str], dated: bool,
                  schema) -> DataFrame:
    newest = loads.select(F.max(F.struct("_stamp", "filename", "_load_time")).alias("m")).first()["m"]
    earlier = build(bronze.filter(F.col("filename") != F.lit(newest["filename"])))
    source = loads.filter(F.col("filename") == F.lit(newest["filename"])).select(key, *tracked)
    run_ts = newest["_load_time"] if dated else None
    return conform(scd2_merge(conform(earlier, schema), source, key, tracked, run_ts), schema)


def apply_latest_student_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student history of every load but the newest, with the newest applied as one incremental merge.

    Equals the history of all loads: the one-load merge and the one-pass build agree.
    """
    bronze = Layers(spark, data_dir).bronze("students")
    return _apply_newest(silver.student_loads(bronze), bronze, silver.student_history, "student_id",
                         silver.STUDENT_TRACKED, True, SILVER_STUDENTS)


def apply_latest_course_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course history of every load but the newest, with the newest applied as one incremental merge."""
    bronze = Layers(spark, data_dir).bronze("courses")
    return _apply_newest(silver.course_loads(bronze), bronze, silver.course_history, "course_id",
                         silver.COURSE_TRACKED, False, SILVER_COURSES)


# Reference SQL (DuckDB) for the jobs above.
LOAD_SILVER_STUDENTS_SQL = LAYERS_SQL + "SELECT * FROM silver_students"

LOAD_SILVER_COURSES_SQL = LAYERS_SQL + "SELECT * FROM silver_courses"

LOAD_SILVER_ENROLLMENTS_SQL = LAYERS_SQL + "SELECT * FROM silver_enrollments"

LOAD_SILVER_ACTIVITIES_SQL = LAYERS_SQL + "SELECT * FROM silver_activities"

LOAD_ROW_COUNTS_SQL = LAYERS_SQL + """
SELECT 'silver_students' AS table_name, count(*) AS row_count FROM silver_students
UNION ALL SELECT 'silver_courses', count(*) FROM silver_courses
UNION ALL SELECT 'silver_enrollments', count(*) FROM silver_enrollments
UNION ALL SELECT 'silver_activities', count(*) FROM silver_activities
UNION ALL SELECT 'fact_engagement_summary', count(*) FROM fact_engagement_summary"""

APPLY_LATEST_STUDENT_LOAD_SQL = LOAD_SILVER_STUDENTS_SQL

APPLY_LATEST_COURSE_LOAD_SQL = LOAD_SILVER_COURSES_SQL

# The literal rule walks each key's loads in order: a load opens a version when the key has no open
# one, closes the open one when a tracked value differs by plain inequality, and otherwise does
# nothing; NULL keys open a version on every load.
MERGE_STUDENT_LOAD_LITERAL_SQL = "WITH RECURSIVE" + LAYERS_SQL[len("WITH"):] + """,
seq AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY stamp, filename) AS i
  FROM student_loads WHERE student_id IS NOT NULL
),
walk AS (
  SELECT student_id, i, true AS is_open, name AS a_name, email AS a_email, signup_date AS a_signup,
         location AS a_location, 'insert' AS event
  FROM seq WHERE i = 1
  UNION ALL
  SELECT student_id, i,
         CASE WHEN NOT was_open THEN true WHEN ch THEN false ELSE true END,
         CASE WHEN NOT was_open THEN name ELSE a_name END,
         CASE WHEN NOT was_open THEN email ELSE a_email END,
         CASE WHEN NOT was_open THEN signup_date ELSE a_signup END,
         CASE WHEN NOT was_open THEN location ELSE a_location END,
         CASE WHEN NOT was_open THEN 'insert' WHEN ch THEN 'close' ELSE 'none' END
  FROM (SELECT s.student_id, s.i, w.is_open AS was_open, w.a_name, w.a_email, w.a_signup, w.a_location,
               s.name, s.email, s.signup_date, s.location,
               coalesce(w.a_name <> s.name, false) OR coalesce(w.a_email <> s.email, false)
               OR coalesce(w.a_signup <> s.signup_date, false)
               OR coalesce(w.a_location <> s.location, false) AS ch
        FROM walk w JOIN seq s ON s.student_id = w.student_id AND s.i = w.i + 1) x
),
events AS (
  SELECT w.student_id, w.event, q.name, q.email, q.signup_date, q.location, q.load_time,
         lead(q.load_time) OVER (PARTITION BY w.student_id ORDER BY w.i) AS closed_at
  FROM walk w JOIN seq q ON q.student_id = w.student_id AND q.i = w.i
  WHERE w.event <> 'none'
)
SELECT student_id, name, email, signup_date, location, load_time AS start_date,
       coalesce(closed_at, TIMESTAMP '9999-12-31 00:00:00') AS end_date, closed_at IS NULL AS is_current
FROM events WHERE event = 'insert'
UNION ALL
SELECT student_id, name, email, signup_date, location, load_time, TIMESTAMP '9999-12-31 00:00:00', true
FROM student_loads WHERE student_id IS NULL"""

"""Ingestion jobs: new-file detection, incremental loads with ledgers, routing, export, full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.jobs.context import RUN_TS, Layers
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.plans import gold, ingest, silver
from learnlake.plans.routing import route_files, route_plan
from learnlake.schemas import RAW_ACTIVITIES
from learnlake.session import new_run_dir
from learnlake.sources.csv import header_names, read_quoted_csv, rows_by_header, write_quoted_csv
from learnlake.sources.tables import publish_tables, read_folder


def csv_sizes(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Byte size of each bronze file written as headered CSV (one line per row)."""
    header = len(",".join(columns)) + 1
    line = F.octet_length(F.to_csv(F.struct(*[F.col(c) for c in columns]))) + F.lit(1)
    return bronze.groupBy("filename").agg((F.sum(line) + F.lit(header)).cast("long").alias("file_size"))


ACTIVITY_COLUMNS = ["log_id", "student_id", "course_id", "activity_type", "timestamp", "duration_min"]
ENROLLMENT_COLUMNS = ["enrollment_id", "student_id", "course_id", "enrollment_date"]


def new_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze activity files the ledger does not record yet."""
    g = Layers(spark, data_dir)
    return ingest.pending_files(g.bronze("activities"), g.table("file_ledger"), "learning")


def pending_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze activity rows of files not ledgered yet."""
    g = Layers(spark, data_dir)
    return ingest.pending_rows(g.bronze("activities"), g.table("file_ledger"), "learning").select(
        *ACTIVITY_COLUMNS, "filename")


def activity_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of a run that loads every pending activity file."""
    g = Layers(spark, data_dir)
    bronze = g.bronze("activities")
    pending = ingest.pending_files(bronze, g.table("file_ledger"), "learning")
    rows = ingest.rows_of_files(bronze, pending)
    return ingest.ledger_rows(silver.events_by_pair(rows), pending, "learning", RUN_TS,
                              csv_sizes(rows, ACTIVITY_COLUMNS)).drop("ledger")


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and stamped bronze name of every listed landing file."""
    return route_plan(Layers(spark, data_dir).table("landing_files"), RUN_TS)


def export_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows written as fully quoted CSV with a header, and read back under the same schema."""
    students = Layers(spark, data_dir).bronze("students")
    path = new_run_dir(spark, "students_csv")
    write_quoted_csv(students, path)
    return read_quoted_csv(spark, path, students.schema)


def _load_silver(spark: SparkSession, g: Layers, root: str) -> dict[str, DataFrame]:
    """Load the four silver tables with their ledgers; a run with no new file changes nothing."""
    students = ingest.run_dimension_increment(spark, g.bronze("students"), f"{root}/silver/students",
                                              f"{root}/ledger/students", "student", RUN_TS)
    courses = ingest.run_dimension_increment(spark, g.bronze("courses"), f"{root}/silver/courses",
                                             f"{root}/ledger/courses", "course", RUN_TS)
    ingest.run_enrollment_increment(spark, g.bronze("enrollments"), f"{root}/silver/enrollments",
                                    f"{root}/ledger/enrollments", RUN_TS)
    ingest.run_activity_increment(spark, g.bronze("activities"), f"{root}/silver/activities",
                                  f"{root}/ledger/activities", RUN_TS)
    return {
        "students": students,
        "courses": courses,
        "enrollments": read_folder(spark, f"{root}/silver/enrollments").drop("batch_id"),
        "activities": read_folder(spark, f"{root}/silver/activities", merge_schema=True).drop("batch_id"),
    }


def _build_and_publish(g: Layers, silver_tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    frames = {
        "dim_student": gold.dim_student(silver_tables["students"]),
        "dim_course": gold.dim_course(silver_tables["courses"]),
        "fact_enrollment": gold.fact_enrollment(silver_tables["enrollments"]),
        "fact_engagement_summary": gold.fact_engagement_summary(
            silver_tables["activities"], silver_tables["enrollments"], g.as_of),
    }
    return publish_tables(frames, f"{root}/gold")


def refresh_medallion(spark: SparkSession, data_dir: str, root: str | None = None,
                      landing_dir: str | None = None) -> DataFrame:
    """Route landing files, load silver, build and publish gold; returns the published engagement fact.

    ``root`` is the lake, a new one by default.  A refresh of an existing lake loads only new files, and
    with none it leaves every table and ledger as it was.  Files in ``landing_dir`` are copied to the lake's
    bronze and archive folders; without it only the routing plan of the listed files is logged.
    """
    g = Layers(spark, data_dir)
    root = root or new_run_dir(spark, "medallion")
    log = (route_files(spark, landing_dir, f"{root}/bronze", f"{root}/archive", RUN_TS) if landing_dir
           else route_plan(g.table("landing_files"), RUN_TS))
    log.write.mode("overwrite").parquet(f"{root}/routing_log")
    written = _build_and_publish(g, _load_silver(spark, g, root), root)
    return read_folder(spark, written["fact_engagement_summary"])


def landed_activities(files: DataFrame) -> DataFrame:
    """Raw activity rows of files given as (filename, lines), each read by its own header.

    Columns that a header lacks are NULL, further ones are kept as text.
    """
    headed = files.where(F.size("lines") > 1).withColumn("header", F.try_element_at("lines", F.lit(1)))
    named, width, names = header_names(headed)
    lines = named.select("filename", "names", F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    return rows_by_header(lines, RAW_ACTIVITIES, width, [n for n in names if n not in RAW_ACTIVITIES.fieldNames()])


def load_landed_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the waiting activity files from their text into an empty activity table, new columns included."""
    g, root = Layers(spark, data_dir), new_run_dir(spark, "landed_activities")
    plan = route_plan(g.table("landing_files"), RUN_TS).where(F.col("category") == "learning")
    files = plan.join(g.table("landing_contents"), "file_path", "left").select(F.col("bronze_name").alias("filename"), "lines")
    stored = ingest.run_activity_increment(spark, landed_activities(files), f"{root}/table", f"{root}/ledger", RUN_TS,
                                           files=files.select("filename"))
    return stored if "device" in stored.columns else stored.withColumn("device", F.lit(None).cast("string"))


# Reference SQL (DuckDB) for the jobs above.
NEW_ACTIVITY_FILES_SQL = """
SELECT DISTINCT filename FROM bronze_activities
WHERE filename NOT IN (SELECT filename FROM file_ledger WHERE ledger = 'learning')"""

PENDING_ACTIVITY_ROWS_SQL = """
SELECT log_id, student_id, course_id, activity_type, "timestamp", duration_min, filename FROM bronze_activities
WHERE filename NOT IN (SELECT filename FROM file_ledger WHERE ledger = 'learning')"""

ROUTE_LANDING_FILES_SQL = """
SELECT file_path,
       CASE WHEN contains(file_name, 'learning') THEN 'learning' WHEN contains(file_name, 'student') THEN 'student'
            WHEN contains(file_name, 'course') THEN 'course' WHEN contains(file_name, 'enroll') THEN 'enrollment'
            ELSE 'trash' END AS category,
       replace(file_name, '.csv', '') || '_20250701000000.csv' AS bronze_name
FROM landing_files"""

REFRESH_MEDALLION_SQL = LAYERS_SQL + "SELECT * FROM fact_engagement_summary"

EXPORT_QUOTED_CSV_SQL = """
SELECT student_id, name, email, signup_date, location, filename FROM bronze_students"""

_PENDING = """(SELECT DISTINCT filename FROM bronze_activities
              WHERE filename NOT IN (SELECT filename FROM file_ledger WHERE ledger = 'learning'))"""

ACTIVITY_FILE_AUDIT_COUNTS_SQL = f"""
SELECT p.filename, 'bronze/learning/' || p.filename AS input_file, coalesce(c.n, 0) AS records_processed
FROM {_PENDING} p
LEFT JOIN (SELECT filename, count(*) AS n
           FROM (SELECT DISTINCT student_id, course_id, activity_type, "timestamp", duration_min, filename
                 FROM bronze_activities)
           GROUP BY filename) c ON p.filename = c.filename"""

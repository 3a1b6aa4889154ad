"""Jobs that build the gold star schema and the metric tables over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.files import load_stamp
from learnlake.jobs.context import Layers
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.operators import joins, metrics
from learnlake.operators.history import upsert_leaderboard
from learnlake.plans import gold
from learnlake.session import new_run_dir
from learnlake.sources.lake import external_table, refresh, typed_view
from learnlake.sources.tables import append_evolving, overwrite, publish_tables, read_folder


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    overwrite(df, path)
    return read_folder(df.sparkSession, path).select(*df.columns)


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student dimension: one current row per student, written and read back."""
    return _write_and_read(Layers(spark, data_dir).dim_student, "dim_student")


def dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course dimension: one current row per course, written and read back."""
    return _write_and_read(Layers(spark, data_dir).dim_course, "dim_course")


def fact_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment fact: one current row per enrollment id, written and read back."""
    return _write_and_read(Layers(spark, data_dir).fact_enrollment, "fact_enrollment")


def fact_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per enrolled (student, course), written and read back."""
    return _write_and_read(Layers(spark, data_dir).fact, "fact_engagement_summary")


def fact_engagement_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-layer engagement with completion status (known students and courses, since launch)."""
    layers = Layers(spark, data_dir)
    return gold.fact_engagement_completion(layers.activities, layers.silver_enrollments, layers.dim_student,
                                           layers.dim_course, layers.as_of)


def fact_enrollments_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored enrollment that has an id."""
    return gold.fact_enrollments_view(Layers(spark, data_dir).silver_enrollments)


def unmatched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activity the engagement fact drops for lack of an enrollment, by first failing reason."""
    layers = Layers(spark, data_dir)
    acts = layers.activities.select("student_id", "course_id", "duration_min")
    pairs = gold.enrolled_pairs(layers.silver_enrollments)
    dropped = acts.join(pairs, joins.PAIR, "left_anti")
    known_s = layers.dim_student.select(F.col("student_id").alias("_s")).filter(F.col("_s").isNotNull())
    known_c = layers.dim_course.select(F.col("course_id").alias("_c")).filter(F.col("_c").isNotNull())
    tagged = dropped.join(known_s, dropped["student_id"] == known_s["_s"], "left") \
        .join(known_c, F.col("course_id") == known_c["_c"], "left")
    reason = (F.when(F.col("student_id").isNull() | F.col("course_id").isNull(), F.lit("missing_key"))
              .when(F.col("_s").isNull(), F.lit("unknown_student"))
              .when(F.col("_c").isNull(), F.lit("unknown_course"))
              .otherwise(F.lit("not_enrolled")))
    return tagged.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("activity_rows"), F.sum("duration_min").cast("long").alias("minutes"))


def enrolled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activity joined to its enrollment."""
    layers = Layers(spark, data_dir)
    return joins.enrolled_activity(layers.silver_activities, layers.silver_enrollments).select(
        "log_id", "student_id", "course_id", "timestamp", "duration_min", "enrollment_id", "enrollment_date")


def _enriched(layers: Layers) -> DataFrame:
    enrolled = layers.silver_activities.join(gold.enrolled_pairs(layers.silver_enrollments), joins.PAIR, "left_semi")
    return joins.enrich_activity(
        enrolled.select("log_id", "student_id", "course_id", "timestamp", "duration_min"),
        layers.dim_student.select("student_id", "name", "location"),
        layers.dim_course.select("course_id", "course_name", "category", "instructor", "course_duration"))


def enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled activity with current student and course attributes (unknown ones NULL)."""
    return _enriched(Layers(spark, data_dir)).select(
        "log_id", "student_id", "course_id", "timestamp", "duration_min", "name", "location", "course_name",
        "category", "instructor", "course_duration")


def activity_since_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activity at or after its current course's launch."""
    layers = Layers(spark, data_dir)
    return joins.activity_since_launch(
        layers.silver_activities.select("log_id", "student_id", "course_id", "timestamp", "duration_min"),
        layers.dim_course.select("course_id", "launch_date"))


def time_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes per student over enrolled activity."""
    layers = Layers(spark, data_dir)
    return metrics.time_per_student(layers.fact, layers.dim_student)


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes per activity row for each student and course."""
    layers = Layers(spark, data_dir)
    return metrics.avg_session_duration(layers.fact, layers.dim_student, layers.dim_course)


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and course: minutes, activity count and their product."""
    layers = Layers(spark, data_dir)
    return metrics.engagement_score(layers.fact, layers.dim_student, layers.dim_course)


def inactivity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and course: last activity, days since it and the at-risk flag."""
    layers = Layers(spark, data_dir)
    return metrics.inactivity_status(layers.fact, layers.dim_student, layers.dim_course)


def completion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolled student and course: minutes since launch against the course length."""
    layers = Layers(spark, data_dir)
    return gold.completion_status(layers.activities, layers.silver_enrollments, layers.dim_course)


def longest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current courses tied for the longest duration."""
    return joins.longest_courses(Layers(spark, data_dir).dim_course).select(
        "course_id", "course_name", "course_duration")


def courses_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current courses per category."""
    return metrics.courses_per_category(Layers(spark, data_dir).dim_course)


def courses_per_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current courses per instructor, largest first."""
    return metrics.courses_per_instructor(Layers(spark, data_dir).dim_course)


def update_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-student watch time into the stored leaderboard and write the new state."""
    layers = Layers(spark, data_dir)
    return _write_and_read(upsert_leaderboard(layers.table("leaderboard"), layers.fact), "leaderboard")


GOLD_TABLES = ["dim_student", "dim_course", "fact_enrollment", "fact_engagement_summary"]


def publish_gold(layers: Layers, root: str, fmt: str = "parquet", options: dict | None = None) -> dict[str, str]:
    frames = {"dim_student": layers.dim_student, "dim_course": layers.dim_course,
              "fact_enrollment": layers.fact_enrollment, "fact_engagement_summary": layers.fact}
    return publish_tables(frames, root, fmt, options)


def publish_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four gold tables in the serving folder and count what reads back."""
    written = publish_gold(Layers(spark, data_dir), new_run_dir(spark, "serving"))
    counts = [read_folder(spark, written[name]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in GOLD_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def typed_lake_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activity as one variant value per row, read back through the typed activity view.

    The silver rows are written in two appends, the earliest-landed file first and every later file
    second; the view is refreshed after the second so the new files become visible.
    """
    rows = Layers(spark, data_dir).silver_activities
    path = new_run_dir(spark, "lake_activities")
    first_stamp = rows.select(F.min(load_stamp("filename"))).scalar()
    first = load_stamp("filename") == first_stamp
    append_evolving(rows.filter(first), path)
    external_table(spark, path).count()
    append_evolving(rows.filter(~first), path)
    refresh(spark, path)
    return typed_view(external_table(spark, path))


# Reference SQL (DuckDB) for the jobs above.
DIM_STUDENT_SQL = LAYERS_SQL + "SELECT * FROM dim_student"

DIM_COURSE_SQL = LAYERS_SQL + "SELECT * FROM dim_course"

FACT_ENROLLMENT_SQL = LAYERS_SQL + "SELECT * FROM fact_enrollment"

FACT_ENGAGEMENT_SUMMARY_SQL = LAYERS_SQL + "SELECT * FROM fact_engagement_summary"

FACT_ENGAGEMENT_COMPLETION_SQL = LAYERS_SQL + """
SELECT student_id, course_id, name, course_name, CAST(total AS DECIMAL(38,2)) AS total_time_spent, activity_count,
       CAST(total * activity_count AS DECIMAL(38,2)) AS engagement_score, last_activity, days_inactive,
       CASE WHEN days_inactive > 365 THEN 'At-Risk' ELSE 'Active' END AS status,
       CASE WHEN total >= course_duration THEN 'Completed' ELSE 'In-Progress' END AS completion_status
FROM (SELECT a.student_id, a.course_id, s.name, c.course_name, c.course_duration,
             CAST(sum(a.duration_min) AS BIGINT) AS total, count(*) AS activity_count,
             max(a."timestamp") AS last_activity,
             CAST(date_diff('day', CAST(max(a."timestamp") AS DATE), DATE '2025-07-01') AS INTEGER) AS days_inactive
      FROM silver_activities a
      JOIN silver_enrollments e ON a.student_id = e.student_id AND a.course_id = e.course_id
      JOIN dim_student s ON a.student_id = s.student_id
      JOIN dim_course c ON a.course_id = c.course_id
      WHERE a."timestamp" >= CAST(c.launch_date AS TIMESTAMP)
      GROUP BY a.student_id, a.course_id, s.name, c.course_name, c.course_duration)"""

FACT_ENROLLMENTS_VIEW_SQL = LAYERS_SQL + """
SELECT enrollment_id, student_id, course_id, enrollment_date FROM silver_enrollments WHERE enrollment_id IS NOT NULL"""

UNMATCHED_ACTIVITY_SQL = LAYERS_SQL + """
SELECT reason, count(*) AS activity_rows, CAST(sum(duration_min) AS BIGINT) AS minutes
FROM (SELECT a.duration_min,
             CASE WHEN a.student_id IS NULL OR a.course_id IS NULL THEN 'missing_key'
                  WHEN a.student_id NOT IN (SELECT student_id FROM dim_student WHERE student_id IS NOT NULL)
                    THEN 'unknown_student'
                  WHEN a.course_id NOT IN (SELECT course_id FROM dim_course WHERE course_id IS NOT NULL)
                    THEN 'unknown_course'
                  ELSE 'not_enrolled' END AS reason
      FROM silver_activities a
      WHERE NOT EXISTS (SELECT 1 FROM silver_enrollments e
                        WHERE e.student_id = a.student_id AND e.course_id = a.course_id))
GROUP BY reason"""

ENROLLED_ACTIVITY_SQL = LAYERS_SQL + """
SELECT a.log_id, a.student_id, a.course_id, a."timestamp", a.duration_min, e.enrollment_id, e.enrollment_date
FROM silver_activities a JOIN silver_enrollments e ON a.student_id = e.student_id AND a.course_id = e.course_id"""

ENRICHED_ACTIVITY_SQL = LAYERS_SQL + "SELECT * FROM enriched_activity"

ACTIVITY_SINCE_LAUNCH_SQL = LAYERS_SQL + """
SELECT a.log_id, a.student_id, a.course_id, a."timestamp", a.duration_min, c.launch_date
FROM silver_activities a JOIN dim_course c ON a.course_id = c.course_id
WHERE a."timestamp" >= CAST(c.launch_date AS TIMESTAMP)"""

TIME_PER_STUDENT_SQL = LAYERS_SQL + """
SELECT student_id, name, CAST(sum(duration_min) AS BIGINT) AS total_time_spent
FROM enriched_activity GROUP BY student_id, name"""

AVG_SESSION_DURATION_SQL = LAYERS_SQL + """
SELECT student_id, name, course_id, course_name, CAST(sum(duration_min) AS DOUBLE) / count(*) AS avg_session_duration
FROM enriched_activity GROUP BY student_id, name, course_id, course_name"""

ENGAGEMENT_SCORE_SQL = LAYERS_SQL + """
SELECT student_id, name, course_id, course_name, CAST(sum(duration_min) AS BIGINT) AS total_time_spent,
       count(*) AS activity_count, CAST(sum(duration_min) AS BIGINT) * count(*) AS engagement_score
FROM enriched_activity GROUP BY student_id, name, course_id, course_name"""

INACTIVITY_STATUS_SQL = LAYERS_SQL + """
SELECT student_id, name, course_id, course_name, last_activity, days_inactive,
       CASE WHEN days_inactive > 365 THEN 'At-Risk' ELSE 'Active' END AS status
FROM (SELECT student_id, name, course_id, course_name, max("timestamp") AS last_activity,
             CAST(date_diff('day', CAST(max("timestamp") AS DATE), DATE '2025-07-01') AS INTEGER) AS days_inactive
      FROM enriched_activity GROUP BY student_id, name, course_id, course_name)"""

COMPLETION_STATUS_SQL = LAYERS_SQL + """
SELECT student_id, course_id, total_time_spent, course_duration,
       CASE WHEN total_time_spent >= course_duration THEN 'Completed' ELSE 'In-Progress' END AS completion_status
FROM (SELECT a.student_id, a.course_id, CAST(sum(a.duration_min) AS BIGINT) AS total_time_spent,
             any_value(c.course_duration) AS course_duration
      FROM silver_activities a JOIN dim_course c ON a.course_id = c.course_id
      WHERE a."timestamp" >= CAST(c.launch_date AS TIMESTAMP)
        AND EXISTS (SELECT 1 FROM silver_enrollments e WHERE e.student_id = a.student_id AND e.course_id = a.course_id)
      GROUP BY a.student_id, a.course_id)"""

LONGEST_COURSES_SQL = LAYERS_SQL + """
SELECT course_id, course_name, course_duration FROM dim_course
WHERE course_duration = (SELECT max(course_duration) FROM dim_course)"""

COURSES_PER_CATEGORY_SQL = LAYERS_SQL + "SELECT category, count(*) AS course_count FROM dim_course GROUP BY category"

COURSES_PER_INSTRUCTOR_SQL = LAYERS_SQL + """
SELECT instructor, count(*) AS course_count FROM dim_course GROUP BY instructor"""

UPDATE_LEADERBOARD_SQL = LAYERS_SQL + """,
source AS (SELECT student_id, CAST(sum(total_time_spent) AS DOUBLE) AS total FROM fact_engagement_summary
           GROUP BY student_id)
SELECT coalesce(l.student_id, s.student_id) AS student_id,
       CASE WHEN s.student_id IS NOT NULL THEN s.total ELSE l.total_watch_time END AS total_watch_time
FROM leaderboard l FULL OUTER JOIN source s ON l.student_id = s.student_id"""

PUBLISH_GOLD_TABLES_SQL = LAYERS_SQL + """
SELECT 'dim_student' AS table_name, count(*) AS row_count FROM dim_student
UNION ALL SELECT 'dim_course', count(*) FROM dim_course
UNION ALL SELECT 'fact_enrollment', count(*) FROM fact_enrollment
UNION ALL SELECT 'fact_engagement_summary', count(*) FROM fact_engagement_summary"""

TYPED_LAKE_VIEWS_SQL = LAYERS_SQL + """
SELECT log_id, student_id, course_id, activity_type, "timestamp" AS activity_timestamp,
       CAST(duration_min AS DECIMAL(10,2)) AS duration_min
FROM silver_activities WHERE log_id IS NOT NULL"""

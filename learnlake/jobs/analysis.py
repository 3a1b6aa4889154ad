"""Analyses over the silver and gold layers: completion, retention, file quality, history at an instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.dates import (ACTIVITY_TIMESTAMP_FORMATS, ENROLLMENT_DATE_FORMATS, SIGNUP_DATE_FORMATS,
                                       parse_date, parse_iso_date, parse_timestamp, utc_date, utc_timestamp)
from learnlake.functions.files import load_stamp
from learnlake.jobs.context import RUN_TS, Layers
from learnlake.jobs.gold import publish_gold
from learnlake.jobs.layers_sql import (ACTIVITY_TIMESTAMP_CASE, ENROLLMENT_DATE_CASE, LAUNCH_DATE_CASE, LAYERS_SQL,
                                       SIGNUP_DATE_CASE, STAMP)
from learnlake.operators.joins import PAIR
from learnlake.operators.metrics import COMPLETED, completion_of, with_inactivity
from learnlake.operators.reach import course_reach
from learnlake.plans import gold, ingest, reports
from learnlake.plans.engagement import engagement_fact, refresh_engagement, stored_pairs
from learnlake.schemas import MONEY
from learnlake.session import new_run_dir
from learnlake.sources.tables import (folder_exists, overwrite, publish_tables, read_folder, stored_list,
                                      write_batch)

HISTORY_INSTANT = dt.datetime(2025, 1, 1)


def student_history_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = HISTORY_INSTANT) -> DataFrame:
    """Each student's attributes as they were at an instant (UTC)."""
    at = utc_timestamp(instant)
    history = Layers(spark, data_dir).silver_students
    return history.where((F.col("start_date") <= at) & (at < F.col("end_date"))).drop("is_current")


def instructor_leaderboard_nulls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 instructors by mean engagement score, idle instructors first."""
    g = Layers(spark, data_dir)
    return reports.top_instructors_by_average(g.fact, g.dim_course, nulls_first=True)


def course_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current course: students enrolled, started and completed, and the share that completed."""
    g = Layers(spark, data_dir)
    completion = gold.fact_engagement_completion(g.activities, g.silver_enrollments, g.dim_student, g.dim_course, g.as_of)
    measured = completion.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("started"), F.count_if(F.col("completion_status") == COMPLETED).alias("completed"))
    enrolled = gold.enrolled_pairs(g.silver_enrollments).join(g.dim_student.select("student_id"), "student_id", "left_semi") \
        .groupBy("course_id").agg(F.count_distinct("student_id").alias("enrolled"))
    joined = g.dim_course.join(enrolled, "course_id", "left").join(measured, "course_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("enrolled", "started", "completed")}
    return joined.select("course_id", "course_name", "category", "instructor", *counts.values()).withColumn(
        "completion_rate", F.try_divide(F.col("completed").cast("double"), F.col("enrolled")))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first enrollment: how many of its students learn so many months later."""
    g = Layers(spark, data_dir)
    first = g.silver_enrollments.where("student_id is not null and enrollment_date is not null").groupBy("student_id") \
        .agg(F.trunc(F.min("enrollment_date"), "month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_students"))
    # One row per student, course and month is all that meets the enrollments.
    months = g.activities.where("student_id is not null and timestamp is not null").select(
        *PAIR, F.trunc(utc_date("timestamp"), "month").alias("month")).distinct()
    active = months.join(gold.enrolled_pairs(g.silver_enrollments), PAIR, "left_semi").join(first, "student_id")
    since = F.months_between("month", "cohort_month").cast("int")
    counted = active.where(F.col("month") >= F.col("cohort_month")).groupBy(
        "cohort_month", since.alias("months_since")).agg(F.count_distinct("student_id").alias("active_students"))
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_students", "active_students",
        (F.col("active_students") / F.col("cohort_students")).alias("retention"))


def _file_faults(bronze: DataFrame, entity: str, ids: list[str], date: str, parsed: Column) -> DataFrame:
    """Faults per file; equal rows are counted together first, so repeats cost nothing later."""
    groups = bronze.groupBy(*bronze.columns).count()
    missing = F.greatest(*[F.col(c).isNull() for c in ids]) if len(ids) > 1 else F.col(ids[0]).isNull()
    unreadable = F.col(date).isNotNull() & parsed.isNull()

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return groups.groupBy("filename").agg(
        F.sum("count").alias("row_count"), rows(missing).alias("missing_key_rows"),
        (F.sum("count") - F.count(F.lit(1))).alias("repeated_rows"), rows(unreadable).alias("unreadable_date_rows"),
    ).select(F.lit(entity).alias("entity"), "*")


def bronze_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: rows with missing keys, repeats and dates that cannot be read."""
    g = Layers(spark, data_dir)
    parts = [
        _file_faults(g.bronze("students"), "students", ["student_id"], "signup_date",
                     parse_date("signup_date", SIGNUP_DATE_FORMATS)),
        _file_faults(g.bronze("courses"), "courses", ["course_id"], "launch_date", parse_iso_date("launch_date")),
        _file_faults(g.bronze("enrollments"), "enrollments", PAIR, "enrollment_date",
                     parse_date("enrollment_date", ENROLLMENT_DATE_FORMATS)),
        _file_faults(g.bronze("activities").drop("log_id"), "activities", PAIR, "timestamp",
                     parse_timestamp("timestamp", ACTIVITY_TIMESTAMP_FORMATS)),
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def engagement_completion_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement joined to every student and course version, which repeats activity once per match.

    Versions that agree in what the result groups by are counted instead of joined one by one, so the join
    yields one row per activity and group, weighted with the number of matches.
    """
    g = Layers(spark, data_dir)
    names = g.silver_students.where("student_id is not null").groupBy("student_id", "name").agg(
        F.count(F.lit(1)).alias("_students"))
    titles = g.silver_courses.where("course_id is not null").groupBy("course_id", "course_name", "course_duration").agg(
        F.collect_list("launch_date").alias("_launches"))
    pairs = gold.enrolled_pairs(gold.fact_enrollments_view(g.silver_enrollments))
    launched = F.size(F.filter("_launches", lambda d: utc_date("timestamp") >= d))
    rows = g.activities.join(pairs, PAIR, "left_semi").join(names, "student_id").join(titles, "course_id") \
        .withColumn("_matches", launched * F.col("_students")).where("_matches > 0")
    total, count = F.sum(F.col("duration_min") * F.col("_matches")).cast("long"), F.sum("_matches")
    grouped = rows.groupBy(*PAIR, "name", "course_name", "course_duration").agg(
        total.alias("_total"), count.alias("activity_count"), F.max("timestamp").alias("last_activity"),
        F.count(F.lit(1)).alias("distinct_activities"))
    return with_inactivity(grouped, g.as_of).select(
        *PAIR, "name", "course_name", F.col("_total").cast(MONEY).alias("total_time_spent"), "activity_count",
        (F.col("_total") * F.col("activity_count")).cast(MONEY).alias("engagement_score"), "last_activity",
        "days_inactive", "status",
        completion_of(F.col("_total"), F.col("course_duration")).alias("completion_status"), "distinct_activities")


def publish_reports(spark: SparkSession, data_dir: str, student_id: int | None = None,
                    instructor: str | None = None, root: str | None = None) -> DataFrame:
    """Publish the gold tables once, write nine report tables from them, and count what reads back.

    ``root`` is the serving folder, a new one by default; a second run replaces its tables.  ``student_id``
    and ``instructor`` narrow the student and instructor reports; leaderboards stay whole.
    """
    root = root or new_run_dir(spark, "reports")
    stored = {name: read_folder(spark, path) for name, path in publish_gold(Layers(spark, data_dir), f"{root}/gold").items()}
    students, courses = stored["dim_student"], stored["dim_course"]
    enrollments, fact = stored["fact_enrollment"], stored["fact_engagement_summary"]
    # Four reports count distinct students: their sets are stored once and merged for each.
    overwrite(course_reach(fact), f"{root}/gold/course_reach")
    reach = read_folder(spark, f"{root}/gold/course_reach")
    profile = reports.student_profile(students, enrollments, courses, fact, student_id)
    tables = {
        "student_profile": profile,
        "student_engagement": reports.student_engagement(fact, students, courses, student_id),
        "student_kpis": reports.student_kpis(profile),
        "instructor_profile": reports.instructor_profile(fact, courses, instructor, reach),
        "instructor_courses": reports.instructor_courses(fact, courses, instructor, reach),
        "top_students_by_total": reports.top_students_by_total(fact, students),
        "top_students_by_average": reports.top_students_by_average(fact, students),
        "top_instructors_by_total": reports.top_instructors_by_total(fact, courses, reach=reach),
        "top_instructors_by_average": reports.top_instructors_by_average(fact, courses, reach=reach),
    }
    result = None
    for name, path in publish_tables(tables, f"{root}/reports").items():
        table = read_folder(spark, path)
        minutes = "total_time_spent" if "total_time_spent" in table.columns else "total_time"
        row = table.agg(F.count(F.lit(1)).alias("row_count"),
                        F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("total_minutes"))
        row = row.select(F.lit(name).alias("report"), "*")
        result = row if result is None else result.union(row)
    return result


def quarters_between(first: str, last: str) -> list[dt.date]:
    """The day after each calendar quarter from the one that holds one load stamp to that of another."""
    quarter, end = (int(s[:4]) * 4 + (int(s[4:6]) - 1) // 3 for s in (first, last))
    return [dt.date(q // 4, q % 4 * 3 + 1, 1) for q in range(quarter + 1, end + 2)]


def _stored_by_quarter(bronze: dict[str, DataFrame], files: DataFrame, quarters: list[dt.date]) -> str:
    """Store raw rows by the first of ``quarters`` that begins after their file's stamp; returns the folder."""
    root = new_run_dir(files.sparkSession, "arrived")
    ends = [F.when(F.col("stamp") < F.lit(q.strftime("%Y%m%d000000")), F.lit(q.isoformat())) for q in quarters]
    dated = files.select("filename", F.coalesce(*ends).alias("quarter")).dropna()
    for entity, rows in bronze.items():
        overwrite(rows.join(dated, "filename"), f"{root}/{entity}", ["quarter"])
    return root


def engagement_snapshots(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The engagement fact as it stood after each calendar quarter, from one lake refreshed quarter by quarter.

    ``root`` is the lake, a new one by default.  Each refresh loads only the files that its ledgers lack and adds
    their activity to the totals stored so far.  The raw rows are first stored by quarter, so that a refresh reads
    those of its own quarter alone.
    """
    g, root = Layers(spark, data_dir), root or new_run_dir(spark, "snapshots")
    bronze = {entity: g.bronze(entity) for entity in ("enrollments", "activities")}
    names = bronze["activities"].select("filename").union(bronze["enrollments"].select("filename")).distinct()
    files = stored_list(names.withColumn("stamp", load_stamp("filename")))
    first, last = files.where("stamp <> ''").agg(F.min("stamp"), F.max("stamp")).first()
    quarters = quarters_between(first, last) if first else []
    arrived = _stored_by_quarter(bronze, files, quarters) if quarters else ""
    loads = {"enrollments": ingest.run_enrollment_increment, "activities": ingest.run_activity_increment}
    tables = {entity: (f"{root}/{entity}", f"{root}/ledger/{entity}") for entity in loads}
    for as_of in quarters:
        for entity, load in loads.items():
            if folder_exists(spark, rows := f"{arrived}/{entity}/quarter={as_of}"):
                load(spark, spark.read.schema(bronze[entity].schema).parquet(rows), *tables[entity], RUN_TS)
        refresh_engagement(spark, tables, f"{root}/engagement")
        pairs = stored_pairs(spark, f"{root}/engagement")
        if pairs is not None:
            write_batch(engagement_fact(pairs, as_of).withColumn("as_of", F.lit(as_of)), f"{root}/snapshots", "as_of")
    if not folder_exists(spark, f"{root}/snapshots"):
        return g.fact.limit(0).select(F.lit(None).cast("date").alias("as_of"), "*")
    return read_folder(spark, f"{root}/snapshots").select(F.col("as_of").cast("date").alias("as_of"), *g.fact.columns)


# Reference SQL (DuckDB) for the jobs above.
ENGAGEMENT_SNAPSHOTS_SQL = LAYERS_SQL + f""",
stamps AS (
  SELECT try_strptime(nullif({STAMP}, ''), '%Y%m%d%H%M%S') AS t
  FROM (SELECT filename FROM bronze_activities UNION ALL SELECT filename FROM bronze_enrollments)
),
quarters AS (
  SELECT CAST(unnest(generate_series(date_trunc('quarter', min(t)) + INTERVAL 3 MONTH,
                                     date_trunc('quarter', max(t)) + INTERVAL 3 MONTH, INTERVAL 3 MONTH)) AS DATE) AS as_of
  FROM stamps
),
pairs AS (
  SELECT student_id, course_id, min({STAMP}) AS since FROM bronze_enrollments GROUP BY student_id, course_id
)
SELECT *, CASE WHEN days_inactive > 365 THEN 'At-Risk' ELSE 'Active' END AS status
FROM (SELECT as_of, a.student_id, a.course_id, CAST(sum(duration_min) AS BIGINT) AS total_time_spent,
             count(*) AS activity_count, total_time_spent * activity_count AS engagement_score,
             max("timestamp") AS last_activity,
             CAST(date_diff('day', CAST(max("timestamp") AS DATE), as_of) AS INTEGER) AS days_inactive
      FROM quarters JOIN silver_activities a ON {STAMP} < strftime(as_of, '%Y%m%d000000')
      JOIN pairs p ON a.student_id = p.student_id AND a.course_id = p.course_id
                   AND p.since < strftime(as_of, '%Y%m%d000000')
      GROUP BY as_of, a.student_id, a.course_id)"""

STUDENT_HISTORY_AS_OF_SQL = LAYERS_SQL + """
SELECT student_id, name, email, signup_date, location, start_date, end_date FROM silver_students
WHERE start_date <= TIMESTAMP '2025-01-01 00:00:00' AND end_date > TIMESTAMP '2025-01-01 00:00:00'"""

INSTRUCTOR_LEADERBOARD_NULLS_FIRST_SQL = LAYERS_SQL + """
SELECT c.instructor, count(DISTINCT c.course_id) AS total_courses, count(DISTINCT f.student_id) AS total_students,
       avg(f.engagement_score) AS avg_engagement_score, CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent
FROM dim_course c LEFT JOIN fact_engagement_summary f ON c.course_id = f.course_id
GROUP BY c.instructor
ORDER BY avg_engagement_score DESC NULLS FIRST, c.instructor ASC NULLS LAST LIMIT 10"""

_COMPLETION_SQL = """
completion AS (
  SELECT a.student_id, a.course_id, sum(a.duration_min) >= c.course_duration AS completed
  FROM silver_activities a
  JOIN silver_enrollments e ON a.student_id = e.student_id AND a.course_id = e.course_id
  JOIN dim_student s ON a.student_id = s.student_id
  JOIN dim_course c ON a.course_id = c.course_id
  WHERE a."timestamp" >= c.launch_date
  GROUP BY a.student_id, a.course_id, c.course_duration
)"""

COURSE_COMPLETION_RATES_SQL = LAYERS_SQL + "," + _COMPLETION_SQL + """
SELECT course_id, course_name, category, instructor, enrolled, started, completed, completed / nullif(enrolled, 0) AS completion_rate
FROM (SELECT c.*,
        (SELECT count(DISTINCT e.student_id) FROM silver_enrollments e JOIN dim_student s ON e.student_id = s.student_id
         WHERE e.course_id = c.course_id) AS enrolled,
        (SELECT count(*) FROM completion f WHERE f.course_id = c.course_id) AS started,
        (SELECT count(*) FROM completion f WHERE f.course_id = c.course_id AND f.completed) AS completed
      FROM dim_course c)"""

COHORT_RETENTION_SQL = LAYERS_SQL + """,
cohorts AS (
  SELECT student_id, CAST(date_trunc('month', min(enrollment_date)) AS DATE) AS cohort_month
  FROM silver_enrollments WHERE student_id IS NOT NULL AND enrollment_date IS NOT NULL GROUP BY student_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, "timestamp") AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts x WHERE x.cohort_month = c.cohort_month) AS cohort_students,
       count(DISTINCT student_id) AS active_students, active_students / cohort_students AS retention
FROM cohorts c JOIN enriched_activity USING (student_id)
WHERE "timestamp" >= cohort_month
GROUP BY 1, 2, 3"""


def _faults_sql(entity: str, columns: str, missing: str, date: str, parsed: str) -> str:
    return f"""
SELECT '{entity}' AS entity, filename, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN {missing} THEN n ELSE 0 END) AS BIGINT) AS missing_key_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN "{date}" IS NOT NULL AND {parsed} IS NULL THEN n ELSE 0 END) AS BIGINT) AS unreadable_date_rows
FROM (SELECT {columns}, filename, count(*) AS n FROM bronze_{entity} GROUP BY ALL) GROUP BY filename"""


BRONZE_FILE_QUALITY_SQL = " UNION ALL ".join([
    _faults_sql("students", "student_id, name, email, signup_date, location", "student_id IS NULL", "signup_date",
                SIGNUP_DATE_CASE),
    _faults_sql("courses", "course_id, course_name, category, instructor, launch_date, course_duration",
                "course_id IS NULL", "launch_date", LAUNCH_DATE_CASE),
    _faults_sql("enrollments", "enrollment_id, student_id, course_id, enrollment_date",
                "student_id IS NULL OR course_id IS NULL", "enrollment_date", ENROLLMENT_DATE_CASE),
    _faults_sql("activities", 'student_id, course_id, activity_type, "timestamp", duration_min',
                "student_id IS NULL OR course_id IS NULL", "timestamp", ACTIVITY_TIMESTAMP_CASE)])

ENGAGEMENT_COMPLETION_LITERAL_SQL = LAYERS_SQL + """
SELECT student_id, course_id, name, course_name, CAST(total AS DECIMAL(38,2)) AS total_time_spent, activity_count,
       CAST(total * activity_count AS DECIMAL(38,2)) AS engagement_score, last_activity, days_inactive,
       CASE WHEN days_inactive > 365 THEN 'At-Risk' ELSE 'Active' END AS status,
       CASE WHEN total >= course_duration THEN 'Completed' ELSE 'In-Progress' END AS completion_status,
       distinct_activities
FROM (SELECT a.student_id, a.course_id, s.name, c.course_name, c.course_duration,
             CAST(sum(a.duration_min) AS BIGINT) AS total, count(*) AS activity_count,
             max(a."timestamp") AS last_activity, count(DISTINCT a.log_id) AS distinct_activities,
             CAST(date_diff('day', CAST(max(a."timestamp") AS DATE), DATE '2025-07-01') AS INTEGER) AS days_inactive
      FROM silver_activities a
      JOIN silver_enrollments e ON a.student_id = e.student_id AND a.course_id = e.course_id
                                AND e.enrollment_id IS NOT NULL
      JOIN silver_students s ON a.student_id = s.student_id
      JOIN silver_courses c ON a.course_id = c.course_id
      WHERE a."timestamp" >= c.launch_date
      GROUP BY a.student_id, a.course_id, s.name, c.course_name, c.course_duration)"""

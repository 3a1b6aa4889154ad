"""Report jobs: leaderboards, directories, profiles, KPIs and dashboards over the gold model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlake.jobs.context import Layers
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.operators.dedupe import distinct_history
from learnlake.plans import reports
from learnlake.plans.sql_functions import register_report_functions, report_sql
from learnlake.session import checkpoint_dir
from learnlake.sources.tables import register_tables

# Student followed by the history reports (the shared account that is active in every load).
HISTORY_STUDENT = 2
# Instructor chosen by the by-name report; the apostrophe must pass as an ordinary character.
REPORT_INSTRUCTOR = "Maren O'Tullan"


def top_students_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 (name, location) groups by summed engagement score."""
    g = Layers(spark, data_dir)
    return reports.top_students_by_total(g.fact, g.dim_student)


def top_students_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 student names by mean engagement score per enrolled course."""
    g = Layers(spark, data_dir)
    return reports.top_students_by_average(g.fact, g.dim_student)


def top_instructors_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 instructors by summed engagement score of their current courses."""
    g = Layers(spark, data_dir)
    return reports.top_instructors_by_total(g.fact, g.dim_course)


def top_instructors_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 instructors by mean engagement score, idle courses kept."""
    g = Layers(spark, data_dir)
    return reports.top_instructors_by_average(g.fact, g.dim_course)


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current students by name, then id."""
    return reports.student_directory(Layers(spark, data_dir).dim_student)


def instructor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instructors of current courses, sorted."""
    return reports.instructor_directory(Layers(spark, data_dir).dim_course)


def approx_instructor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per instructor over current courses (within 5%)."""
    g = Layers(spark, data_dir)
    return reports.approx_instructor_reach(g.fact, g.dim_course)


def approx_course_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students with any stored activity per course (within 5%)."""
    return reports.approx_course_reach(Layers(spark, data_dir).activities)


def resolve_student_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current display name with its lowest student id."""
    return reports.resolve_student(Layers(spark, data_dir).dim_student)


def student_time_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per student by course name and category."""
    g = Layers(spark, data_dir)
    return reports.student_time_by_course(g.fact, g.dim_student, g.dim_course)


def instructor_time_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per instructor by course name and category."""
    g = Layers(spark, data_dir)
    return reports.instructor_time_by_course(g.fact, g.dim_course)


def student_activity_history(spark: SparkSession, data_dir: str, student_id: int = HISTORY_STUDENT) -> DataFrame:
    """Distinct (course, time, activity type) records of the followed student."""
    return distinct_history(Layers(spark, data_dir).activities, student_id,
                            ["course_id", "timestamp", "activity_type"])


def student_enrollment_history(spark: SparkSession, data_dir: str, student_id: int = HISTORY_STUDENT) -> DataFrame:
    """Distinct (course, enrollment date) records of the followed student."""
    return distinct_history(Layers(spark, data_dir).silver_enrollments, student_id,
                            ["course_id", "enrollment_date"])


def _profile(g: Layers) -> DataFrame:
    return reports.student_profile(g.dim_student, g.fact_enrollment, g.dim_course, g.fact)


def _engagement(g: Layers) -> DataFrame:
    return reports.student_engagement(g.fact, g.dim_student, g.dim_course)


def student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per enrollment of every current student, with engagement details."""
    return _profile(Layers(spark, data_dir))


def student_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per course with engagement for every current student."""
    return _engagement(Layers(spark, data_dir))


def instructor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor and course name: students, exact mean score, minutes, activities."""
    g = Layers(spark, data_dir)
    return reports.instructor_profile(g.fact, g.dim_course)


def instructor_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor and course name, idle courses kept: students, mean score, minutes."""
    g = Layers(spark, data_dir)
    return reports.instructor_courses(g.fact, g.dim_course)


def student_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current student: contact details, totals and mean score (missing values as 0)."""
    return reports.student_kpis(_profile(Layers(spark, data_dir)))


def student_status_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current student: 'At-Risk' only when every profile row is at risk."""
    return reports.student_status_all(_profile(Layers(spark, data_dir)))


def student_status_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current student: the more frequent status over engaged courses."""
    g = Layers(spark, data_dir)
    return reports.student_status_mode(g.dim_student, _engagement(g))


def student_category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current student and category: mean engagement score."""
    return reports.student_category_engagement(_profile(Layers(spark, data_dir)))


def instructor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor: course names, summed course student counts, mean of course means."""
    g = Layers(spark, data_dir)
    return reports.instructor_kpis(reports.instructor_courses(g.fact, g.dim_course))


def instructor_category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor and category: unweighted mean of course mean scores."""
    g = Layers(spark, data_dir)
    return reports.instructor_category_engagement(reports.instructor_courses(g.fact, g.dim_course))


def student_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current student: KPIs with both status summaries."""
    g = Layers(spark, data_dir)
    checkpoint_dir(spark)
    g.fact = g.fact.checkpoint()  # two parts of the dashboard read it
    return reports.student_dashboard(g.dim_student, _profile(g), _engagement(g))


def instructor_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instructor: KPIs with reach and minutes over current courses."""
    g = Layers(spark, data_dir)
    return reports.instructor_dashboard(g.fact, g.dim_course)


def _register(g: Layers) -> None:
    register_tables(g.spark, {
        "student_profile": _profile(g), "instructor_profile": reports.instructor_profile(g.fact, g.dim_course),
        "instructor_courses": reports.instructor_courses(g.fact, g.dim_course),
        "top_students_by_average": reports.top_students_by_average(g.fact, g.dim_student),
        "top_instructors_by_total": reports.top_instructors_by_total(g.fact, g.dim_course)})


def report_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the report table functions and call each from SQL; returns the instructor leaderboard.

    The other three calls run in full as a check: a student profile, an instructor profile and the
    student leaderboard, each through a bound argument where it takes one.
    """
    g = Layers(spark, data_dir)
    _register(g)
    register_report_functions(spark)
    for query, params in [("SELECT * FROM get_student_profile(:sid)", {"sid": HISTORY_STUDENT}),
                          ("SELECT * FROM get_instructor_profile(:name)", {"name": REPORT_INSTRUCTOR}),
                          ("SELECT * FROM get_top_students()", {})]:
        report_sql(spark, query, **params).count()
    return report_sql(spark, "SELECT * FROM get_instructor_leaderboard()")


def instructor_report_by_name(spark: SparkSession, data_dir: str,
                              instructor: str = REPORT_INSTRUCTOR) -> DataFrame:
    """The course report of one instructor, the name bound as a parameter."""
    g = Layers(spark, data_dir)
    _register(g)
    return report_sql(spark, "SELECT * FROM instructor_courses WHERE instructor = :instructor",
                      instructor=instructor)


# Reference SQL (DuckDB) for the jobs above.
TOP_STUDENTS_BY_TOTAL_SQL = LAYERS_SQL + """
SELECT s.name, s.location, CAST(sum(f.engagement_score) AS BIGINT) AS total_score,
       CAST(sum(f.total_time_spent) AS BIGINT) AS total_time, CAST(sum(f.activity_count) AS BIGINT) AS activities
FROM fact_engagement_summary f JOIN dim_student s ON f.student_id = s.student_id
GROUP BY s.name, s.location
ORDER BY total_score DESC, s.name ASC NULLS LAST, s.location ASC NULLS LAST LIMIT 10"""

TOP_STUDENTS_BY_AVERAGE_SQL = LAYERS_SQL + """
SELECT s.name AS student_name, CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent,
       round(CAST(sum(f.engagement_score) AS DECIMAL(38,0)) / count(*), 6)::DECIMAL(38,6) AS avg_engagement_score,
       CAST(sum(f.activity_count) AS BIGINT) AS activity_count
FROM fact_engagement_summary f JOIN dim_student s ON f.student_id = s.student_id
GROUP BY s.name
ORDER BY avg_engagement_score DESC, student_name ASC NULLS LAST LIMIT 10"""

TOP_INSTRUCTORS_BY_TOTAL_SQL = LAYERS_SQL + """
SELECT c.instructor, count(DISTINCT f.student_id) AS total_students,
       CAST(sum(f.engagement_score) AS DECIMAL(38,6)) AS total_score,
       CAST(sum(f.total_time_spent) AS BIGINT) AS total_time, CAST(sum(f.activity_count) AS BIGINT) AS activities
FROM fact_engagement_summary f JOIN dim_course c ON f.course_id = c.course_id
GROUP BY c.instructor
ORDER BY total_score DESC, c.instructor ASC NULLS LAST LIMIT 10"""

TOP_INSTRUCTORS_BY_AVERAGE_SQL = LAYERS_SQL + """
SELECT c.instructor, count(DISTINCT c.course_id) AS total_courses, count(DISTINCT f.student_id) AS total_students,
       avg(f.engagement_score) AS avg_engagement_score, CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent
FROM dim_course c LEFT JOIN fact_engagement_summary f ON c.course_id = f.course_id
GROUP BY c.instructor
ORDER BY avg_engagement_score DESC NULLS LAST, c.instructor ASC NULLS LAST LIMIT 10"""

STUDENT_DIRECTORY_SQL = LAYERS_SQL + """
SELECT student_id, name FROM dim_student ORDER BY name ASC NULLS LAST, student_id ASC NULLS LAST"""

INSTRUCTOR_DIRECTORY_SQL = LAYERS_SQL + """
SELECT DISTINCT instructor FROM dim_course ORDER BY instructor ASC NULLS LAST"""

RESOLVE_STUDENT_BY_NAME_SQL = LAYERS_SQL + """
SELECT name, min(student_id) AS student_id FROM dim_student WHERE name IS NOT NULL GROUP BY name"""

STUDENT_TIME_BY_COURSE_SQL = LAYERS_SQL + """
SELECT f.student_id, c.course_name, c.category, CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent
FROM fact_engagement_summary f JOIN dim_student s ON f.student_id = s.student_id
JOIN dim_course c ON f.course_id = c.course_id
GROUP BY f.student_id, c.course_name, c.category"""

INSTRUCTOR_TIME_BY_COURSE_SQL = LAYERS_SQL + """
SELECT c.instructor, c.course_name, c.category, CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent
FROM fact_engagement_summary f JOIN dim_course c ON f.course_id = c.course_id
GROUP BY c.instructor, c.course_name, c.category"""

STUDENT_ACTIVITY_HISTORY_SQL = LAYERS_SQL + """
SELECT DISTINCT course_id, "timestamp", activity_type FROM silver_activities WHERE student_id = 2"""

STUDENT_ENROLLMENT_HISTORY_SQL = LAYERS_SQL + """
SELECT DISTINCT course_id, enrollment_date FROM silver_enrollments WHERE student_id = 2"""

STUDENT_PROFILE_SQL = LAYERS_SQL + "SELECT * FROM student_profile"

STUDENT_ENGAGEMENT_SQL = LAYERS_SQL + "SELECT * FROM student_engagement"

INSTRUCTOR_PROFILE_SQL = LAYERS_SQL + """
SELECT c.instructor, c.course_name, c.category, count(DISTINCT f.student_id) AS total_students,
       round(CAST(sum(f.engagement_score) AS DECIMAL(38,0)) / count(*), 6)::DECIMAL(38,6) AS avg_engagement_score,
       CAST(sum(f.total_time_spent) AS BIGINT) AS total_time_spent, CAST(sum(f.activity_count) AS BIGINT) AS activity_count
FROM fact_engagement_summary f JOIN dim_course c ON f.course_id = c.course_id
GROUP BY c.instructor, c.course_name, c.category"""

INSTRUCTOR_COURSES_SQL = LAYERS_SQL + "SELECT * FROM instructor_courses"

STUDENT_KPIS_SQL = LAYERS_SQL + """
SELECT student_id, any_value(email) AS email, any_value(location) AS location,
       CAST(sum(coalesce(total_time_spent, 0)) AS BIGINT) AS total_time,
       CAST(sum(coalesce(activity_count, 0)) AS BIGINT) AS total_activities,
       avg(CAST(coalesce(engagement_score, 0) AS DOUBLE)) AS avg_score
FROM student_profile GROUP BY student_id"""

STUDENT_STATUS_ALL_SQL = LAYERS_SQL + """
SELECT student_id, CASE WHEN bool_and(coalesce(status = 'At-Risk', false)) THEN 'At-Risk' ELSE 'Active' END AS status
FROM student_profile GROUP BY student_id"""

STUDENT_STATUS_MODE_SQL = LAYERS_SQL + """
SELECT s.student_id,
       CASE WHEN coalesce(m.at_risk, 0) > coalesce(m.active, 0) THEN 'At-Risk' ELSE 'Active' END AS status
FROM dim_student s
LEFT JOIN (SELECT student_id, count(*) FILTER (WHERE status = 'At-Risk') AS at_risk,
                  count(*) FILTER (WHERE status = 'Active') AS active
           FROM student_engagement GROUP BY student_id) m ON s.student_id = m.student_id"""

STUDENT_CATEGORY_ENGAGEMENT_SQL = LAYERS_SQL + """
SELECT student_id, category, avg(CAST(engagement_score AS DOUBLE)) AS avg_score
FROM student_profile WHERE engagement_score IS NOT NULL AND category IS NOT NULL
GROUP BY student_id, category"""

INSTRUCTOR_KPIS_SQL = LAYERS_SQL + """
SELECT instructor, count(DISTINCT course_name) AS total_courses, CAST(sum(total_students) AS BIGINT) AS total_students,
       avg(avg_engagement_score) AS avg_score_skip_null,
       avg(coalesce(avg_engagement_score, 0)) AS avg_score_null_as_zero
FROM instructor_courses GROUP BY instructor"""

INSTRUCTOR_CATEGORY_ENGAGEMENT_SQL = LAYERS_SQL + """
SELECT instructor, category, avg(avg_engagement_score) AS avg_score
FROM instructor_courses WHERE avg_engagement_score IS NOT NULL AND category IS NOT NULL
GROUP BY instructor, category"""

STUDENT_DASHBOARD_SQL = LAYERS_SQL + """
SELECT p.student_id, p.name, p.total_time, p.total_activities, p.avg_score, p.status_all,
       CASE WHEN coalesce(m.at_risk, 0) > coalesce(m.active, 0) THEN 'At-Risk' ELSE 'Active' END AS status_mode
FROM (SELECT student_id, any_value(name) AS name,
             CAST(sum(coalesce(total_time_spent, 0)) AS BIGINT) AS total_time,
             CAST(sum(coalesce(activity_count, 0)) AS BIGINT) AS total_activities,
             avg(CAST(coalesce(engagement_score, 0) AS DOUBLE)) AS avg_score,
             CASE WHEN bool_and(coalesce(status = 'At-Risk', false)) THEN 'At-Risk' ELSE 'Active' END AS status_all
      FROM student_profile GROUP BY student_id) p
LEFT JOIN (SELECT student_id, count(*) FILTER (WHERE status = 'At-Risk') AS at_risk,
                  count(*) FILTER (WHERE status = 'Active') AS active
           FROM student_engagement GROUP BY student_id) m ON p.student_id = m.student_id"""

INSTRUCTOR_DASHBOARD_SQL = LAYERS_SQL + """,
kpis AS (SELECT instructor, count(DISTINCT course_name) AS total_courses,
                CAST(sum(total_students) AS BIGINT) AS total_students,
                avg(avg_engagement_score) AS avg_score_skip_null,
                avg(coalesce(avg_engagement_score, 0)) AS avg_score_null_as_zero
         FROM instructor_courses GROUP BY instructor),
reach AS (SELECT c.instructor, count(DISTINCT f.student_id) AS reach,
                 CAST(sum(f.total_time_spent) AS BIGINT) AS total_time
          FROM dim_course c LEFT JOIN fact_engagement_summary f ON c.course_id = f.course_id
          GROUP BY c.instructor)
SELECT k.instructor, k.total_courses, k.total_students, k.avg_score_skip_null, k.avg_score_null_as_zero,
       r.reach, r.total_time
FROM kpis k LEFT JOIN reach r ON k.instructor IS NOT DISTINCT FROM r.instructor"""

INSTRUCTOR_REPORT_BY_NAME_SQL = LAYERS_SQL + """
SELECT * FROM instructor_courses WHERE instructor = 'Maren O''Tullan'"""

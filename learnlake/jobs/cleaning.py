"""Jobs exposing the cleaning steps one at a time, over the whole bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.dates import (ACTIVITY_TIMESTAMP_FORMATS, ENROLLMENT_DATE_FORMATS, SIGNUP_DATE_FORMATS,
                                       parse_date, parse_iso_date, parse_timestamp)
from learnlake.jobs.context import Layers
from learnlake.jobs.layers_sql import (ACTIVITY_TIMESTAMP_CASE, ENROLLMENT_DATE_CASE, LAUNCH_DATE_CASE,
                                       LAYERS_SQL, SIGNUP_DATE_CASE, STAMP)
from learnlake.operators.cleaning import fill_defaults
from learnlake.operators.dedupe import dedupe_enrollment_pairs as pick_enrollment_pairs
from learnlake.operators.dedupe import latest_rows
from learnlake.plans import silver


def _distinct_parsed(df: DataFrame, column: str, parser) -> DataFrame:
    raw = df.select(F.col(column).alias("raw")).distinct()
    return raw.select("raw", parser(F.col("raw")).alias("parsed"))


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct signup date text with the date it parses to."""
    return _distinct_parsed(Layers(spark, data_dir).bronze("students"), "signup_date",
                            lambda c: parse_date(c, SIGNUP_DATE_FORMATS))


def parse_enrollment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct enrollment date text with the date it parses to."""
    return _distinct_parsed(Layers(spark, data_dir).bronze("enrollments"), "enrollment_date",
                            lambda c: parse_date(c, ENROLLMENT_DATE_FORMATS))


def parse_activity_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct activity timestamp text with the UTC instant it parses to."""
    return _distinct_parsed(Layers(spark, data_dir).bronze("activities"), "timestamp",
                            lambda c: parse_timestamp(c, ACTIVITY_TIMESTAMP_FORMATS))


def parse_launch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct course launch date text with its ISO date, if it is one."""
    return _distinct_parsed(Layers(spark, data_dir).bronze("courses"), "launch_date", parse_iso_date)


def dedupe_activities_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows with repeats inside each file removed."""
    return silver.events_by_pair(Layers(spark, data_dir).bronze("activities"))


def dedupe_enrollment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw enrollment per (student, course): lowest id, earliest file, smallest date text."""
    bronze = Layers(spark, data_dir).bronze("enrollments").select(
        "enrollment_id", "student_id", "course_id", "enrollment_date", "filename")
    return pick_enrollment_pairs(bronze)


def latest_student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per student, from the newest file."""
    bronze = Layers(spark, data_dir).bronze("students").select(
        "student_id", "name", "email", "signup_date", "location", "filename")
    return latest_rows(bronze, "student_id", ["name", "email", "signup_date", "location"])


def assign_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated raw activity rows numbered 1..N in the fixed raw-value order."""
    return silver.number_activities(Layers(spark, data_dir).bronze("activities"), start_after=0)


def fill_activity_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw activity row with missing duration and type filled."""
    bronze = Layers(spark, data_dir).bronze("activities").select(
        "log_id", "student_id", "course_id", "activity_type", "timestamp", "duration_min", "filename")
    return fill_defaults(bronze)


# Reference SQL (DuckDB) for the jobs above.

PARSE_SIGNUP_DATES_SQL = f"""
SELECT signup_date AS raw, {SIGNUP_DATE_CASE} AS parsed FROM (SELECT DISTINCT signup_date FROM bronze_students)"""

PARSE_ENROLLMENT_DATES_SQL = f"""
SELECT enrollment_date AS raw, {ENROLLMENT_DATE_CASE} AS parsed
FROM (SELECT DISTINCT enrollment_date FROM bronze_enrollments)"""

PARSE_ACTIVITY_TIMESTAMPS_SQL = f"""
SELECT "timestamp" AS raw, {ACTIVITY_TIMESTAMP_CASE} AS parsed FROM (SELECT DISTINCT "timestamp" FROM bronze_activities)"""

PARSE_LAUNCH_DATES_SQL = f"""
SELECT launch_date AS raw, {LAUNCH_DATE_CASE} AS parsed FROM (SELECT DISTINCT launch_date FROM bronze_courses)"""

DEDUPE_ACTIVITIES_WITHIN_FILE_SQL = LAYERS_SQL + """
SELECT log_id, student_id, course_id, activity_type, "timestamp", duration_min, filename FROM activity_events"""

DEDUPE_ENROLLMENT_PAIRS_SQL = f"""
SELECT enrollment_id, student_id, course_id, enrollment_date, filename
FROM (SELECT *, row_number() OVER (PARTITION BY student_id, course_id
                  ORDER BY enrollment_id NULLS LAST, {STAMP}, filename, enrollment_date NULLS LAST) AS rn
      FROM bronze_enrollments)
WHERE rn = 1"""

LATEST_STUDENT_ROWS_SQL = f"""
SELECT student_id, name, email, signup_date, location, filename
FROM (SELECT *, row_number() OVER (PARTITION BY student_id
                  ORDER BY {STAMP} DESC, filename DESC, name DESC NULLS LAST, email DESC NULLS LAST,
                           signup_date DESC NULLS LAST, location DESC NULLS LAST) AS rn
      FROM bronze_students)
WHERE rn = 1"""

ASSIGN_LOG_IDS_SQL = LAYERS_SQL + """
SELECT log_id, student_id, course_id, activity_type, "timestamp", duration_min, filename FROM numbered_events"""

FILL_ACTIVITY_DEFAULTS_SQL = """
SELECT log_id, student_id, course_id, coalesce(activity_type, 'unknown') AS activity_type, "timestamp",
       coalesce(duration_min, 0) AS duration_min, filename
FROM bronze_activities"""

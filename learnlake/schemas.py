"""Schemas of the raw drops, the silver tables and the gold star schema.

Ids are BIGINT throughout; dates and timestamps of raw rows stay text until parsed.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw CSV rows as landed (before lineage columns are added).
RAW_STUDENTS = _schema(("student_id", LongType()), ("name", StringType()), ("email", StringType()),
                       ("signup_date", StringType()), ("location", StringType()))
RAW_COURSES = _schema(("course_id", LongType()), ("course_name", StringType()), ("category", StringType()),
                      ("instructor", StringType()), ("launch_date", StringType()),
                      ("course_duration", IntegerType()))
RAW_ENROLLMENTS = _schema(("enrollment_id", LongType()), ("student_id", LongType()), ("course_id", LongType()),
                          ("enrollment_date", StringType()))
RAW_ACTIVITIES = _schema(("log_id", LongType()), ("student_id", LongType()), ("course_id", LongType()),
                         ("activity_type", StringType()), ("timestamp", StringType()),
                         ("duration_min", IntegerType()))

RAW_SCHEMAS = {
    "students": RAW_STUDENTS,
    "courses": RAW_COURSES,
    "enrollments": RAW_ENROLLMENTS,
    "activities": RAW_ACTIVITIES,
}

def _with_filename(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("filename", StringType(), True)])


# Delivered tables: each bronze row carries the stamped name of its bronze file.
DELIVERED_SCHEMAS = {
    "bronze_students": _with_filename(RAW_STUDENTS),
    "bronze_courses": _with_filename(RAW_COURSES),
    "bronze_enrollments": _with_filename(RAW_ENROLLMENTS),
    "bronze_activities": _with_filename(RAW_ACTIVITIES),
    "landing_files": _schema(("file_path", StringType()), ("file_name", StringType()), ("file_size", LongType()),
                             ("modified_at", TimestampType())),
    "file_ledger": _schema(("filename", StringType()), ("input_file", StringType()),
                           ("processed_at", TimestampType()), ("file_size", LongType()),
                           ("records_processed", LongType()), ("ledger", StringType())),
    "leaderboard": _schema(("student_id", LongType()), ("total_watch_time", DoubleType())),
}

# Silver tables.
SILVER_STUDENTS = _schema(("student_id", LongType()), ("name", StringType()), ("email", StringType()),
                          ("signup_date", DateType()), ("location", StringType()),
                          ("start_date", TimestampType()), ("end_date", TimestampType()),
                          ("is_current", BooleanType()))
SILVER_COURSES = _schema(("course_id", LongType()), ("course_name", StringType()), ("category", StringType()),
                         ("instructor", StringType()), ("launch_date", DateType()),
                         ("course_duration", IntegerType()), ("is_current", BooleanType()))
SILVER_ENROLLMENTS = _schema(("enrollment_id", LongType()), ("student_id", LongType()), ("course_id", LongType()),
                             ("enrollment_date", DateType()), ("filename", StringType()),
                             ("is_current", BooleanType()))
SILVER_ACTIVITIES = _schema(("log_id", LongType()), ("student_id", LongType()), ("course_id", LongType()),
                            ("activity_type", StringType()), ("timestamp", TimestampType()),
                            ("duration_min", IntegerType()), ("filename", StringType()))
LEDGER = _schema(("filename", StringType()), ("input_file", StringType()), ("processed_at", TimestampType()),
                 ("file_size", LongType()), ("records_processed", LongType()))

# Gold star schema.
DIM_STUDENT = _schema(("student_id", LongType()), ("name", StringType()), ("email", StringType()),
                      ("signup_date", DateType()), ("location", StringType()),
                      ("student_is_current", BooleanType()))
DIM_COURSE = _schema(("course_id", LongType()), ("course_name", StringType()), ("category", StringType()),
                     ("instructor", StringType()), ("launch_date", DateType()),
                     ("course_duration", IntegerType()), ("course_is_current", BooleanType()))
FACT_ENROLLMENT = _schema(("enrollment_id", LongType()), ("student_id", LongType()), ("course_id", LongType()),
                          ("enrollment_date", DateType()), ("enroll_is_current", BooleanType()))
FACT_ENGAGEMENT_SUMMARY = _schema(("student_id", LongType()), ("course_id", LongType()),
                                  ("total_time_spent", LongType()), ("activity_count", LongType()),
                                  ("engagement_score", LongType()), ("last_activity", TimestampType()),
                                  ("days_inactive", IntegerType()), ("status", StringType()))
LEADERBOARD = _schema(("student_id", LongType()), ("total_watch_time", DoubleType()))

MONEY = DecimalType(38, 2)
MEAN = DecimalType(38, 6)

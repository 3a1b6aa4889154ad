"""Gold star schema: two dimensions and two facts, plus the view-layer facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.operators.cleaning import current_rows, require_key
from learnlake.operators.dedupe import nulls_last, pick_one
from learnlake.operators.joins import PAIR, activity_since_launch
from learnlake.operators.metrics import completion_of, engagement_measures, with_inactivity
from learnlake.schemas import MONEY


def dim_student(students: DataFrame) -> DataFrame:
    """Current student rows with ``student_is_current``."""
    return current_rows(students).select(
        "student_id", "name", "email", "signup_date", "location", F.col("is_current").alias("student_is_current"))


def dim_course(courses: DataFrame) -> DataFrame:
    """Current course rows with ``course_is_current``."""
    return current_rows(courses).select(
        "course_id", "course_name", "category", "instructor", "launch_date", "course_duration",
        F.col("is_current").alias("course_is_current"))


def fact_enrollment(enrollments: DataFrame) -> DataFrame:
    """One current row per enrollment id; shared ids keep the smallest student, then course."""
    current = current_rows(enrollments).select(
        "enrollment_id", "student_id", "course_id", "enrollment_date")
    picked = pick_one(current, ["enrollment_id"], [*nulls_last("student_id"), *nulls_last("course_id")])
    return picked.withColumn("enroll_is_current", F.lit(True))


def fact_enrollments_view(enrollments: DataFrame) -> DataFrame:
    """Every stored enrollment that has an id, four columns, no dedup."""
    return require_key(enrollments, "enrollment_id").select(
        "enrollment_id", "student_id", "course_id", "enrollment_date")


def enrolled_pairs(enrollments: DataFrame) -> DataFrame:
    return enrollments.select(*PAIR).filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())


def fact_engagement_summary(activities: DataFrame, enrollments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per enrolled (student, course) with activity: minutes, count, score, last activity, status.

    Enrollments hold one row per pair, so each activity matches at most one enrollment and the
    aggregate can run before the join: activity is reduced map-side per pair (a hot course or
    student is combined before any shuffle) and only the per-pair totals meet the enrollments.
    """
    per_pair = activities.filter(F.col("student_id").isNotNull() & F.col("course_id").isNotNull()) \
        .groupBy(*PAIR).agg(*engagement_measures())
    enrolled = per_pair.join(enrolled_pairs(enrollments), PAIR, "left_semi")
    return with_inactivity(enrolled, as_of).select(
        "student_id", "course_id", "total_time_spent", "activity_count", "engagement_score",
        "last_activity", "days_inactive", "status")


def fact_engagement_completion(activities: DataFrame, enrollments: DataFrame, students: DataFrame,
                               courses: DataFrame, as_of: dt.date) -> DataFrame:
    """View-layer engagement: known students and courses, activity since launch, completion status.

    The course dimension is joined once; its name and length ride along in the per-pair aggregate
    (they depend on the course id alone).
    """
    launched = activity_since_launch(
        activities.select("student_id", "course_id", "timestamp", "duration_min"),
        courses.select("course_id", "launch_date", "course_name", "course_duration"))
    per_pair = launched.filter(F.col("student_id").isNotNull()) \
        .groupBy(*PAIR, "course_name", "course_duration").agg(*engagement_measures())
    enrolled = per_pair.join(enrolled_pairs(enrollments), PAIR, "left_semi")
    named = enrolled.join(students.select("student_id", "name"), "student_id", "inner")
    out = with_inactivity(named, as_of)
    return out.select(
        "student_id", "course_id", "name", "course_name",
        F.col("total_time_spent").cast(MONEY).alias("total_time_spent"), "activity_count",
        F.col("engagement_score").cast(MONEY).alias("engagement_score"),
        "last_activity", "days_inactive", "status",
        completion_of(F.col("total_time_spent"), F.col("course_duration")).alias("completion_status"))


def completion_status(activities: DataFrame, enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Minutes since launch per enrolled pair against the course length."""
    launched = activity_since_launch(
        activities.select("student_id", "course_id", "timestamp", "duration_min"),
        courses.select("course_id", "launch_date", "course_duration"))
    per_pair = launched.filter(F.col("student_id").isNotNull()).groupBy(*PAIR, "course_duration").agg(
        F.sum("duration_min").cast("long").alias("total_time_spent"))
    enrolled = per_pair.join(enrolled_pairs(enrollments), PAIR, "left_semi")
    return enrolled.select("student_id", "course_id", "total_time_spent", "course_duration",
                           completion_of(F.col("total_time_spent"), F.col("course_duration"))
                           .alias("completion_status"))

"""Aggregates over activity and the engagement fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from learnlake.functions.dates import days_since

AT_RISK = "At-Risk"
ACTIVE = "Active"
COMPLETED = "Completed"
IN_PROGRESS = "In-Progress"
INACTIVITY_DAYS = 365


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as a load check."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def courses_per_category(courses: DataFrame) -> DataFrame:
    return courses.groupBy("category").agg(F.count(F.lit(1)).alias("course_count"))


def courses_per_instructor(courses: DataFrame) -> DataFrame:
    return courses.groupBy("instructor").agg(F.count(F.lit(1)).alias("course_count")) \
        .orderBy(F.desc("course_count"), F.asc_nulls_last("instructor"))


def total_minutes(col: str = "duration_min") -> Column:
    return F.sum(col).cast("long")


def status_of(days: Column, threshold: int = INACTIVITY_DAYS) -> Column:
    """'At-Risk' past the threshold; 'Active' otherwise, also for NULL days."""
    return F.when(days > F.lit(threshold), F.lit(AT_RISK)).otherwise(F.lit(ACTIVE))


def engagement_measures(minutes: str = "duration_min", ts: str = "timestamp") -> list[Column]:
    """Total time, activity count, their product and the last activity, in one aggregate."""
    total = F.sum(minutes).cast("long")
    count = F.count(F.lit(1))
    return [total.alias("total_time_spent"), count.alias("activity_count"),
            (total * count).alias("engagement_score"), F.max(ts).alias("last_activity")]


def with_inactivity(df: DataFrame, as_of: dt.date, threshold: int = INACTIVITY_DAYS) -> DataFrame:
    """Add days since the last activity and the status derived from it."""
    days = days_since("last_activity", as_of)
    return df.withColumns({"days_inactive": days, "status": status_of(days, threshold)})


def _named(pairs: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Per-pair measures with the names of known students and courses."""
    return pairs.join(students.select("student_id", "name"), "student_id", "left").join(
        courses.select("course_id", "course_name"), "course_id", "left")


PAIR_NAMES = ["student_id", "name", "course_id", "course_name"]


def time_per_student(fact: DataFrame, students: DataFrame) -> DataFrame:
    """Total minutes per student, from the engagement fact."""
    total = fact.groupBy("student_id").agg(total_minutes("total_time_spent").alias("total_time_spent"))
    return total.join(students.select("student_id", "name"), "student_id", "left").select(
        "student_id", "name", "total_time_spent")


def avg_session_duration(fact: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Mean minutes per activity row of each student and course."""
    return _named(fact, students, courses).select(
        *PAIR_NAMES, F.try_divide(F.col("total_time_spent").cast("double"), F.col("activity_count").cast("double"))
        .alias("avg_session_duration"))


def engagement_score(fact: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Minutes, activity count and their product of each student and course."""
    return _named(fact, students, courses).select(*PAIR_NAMES, "total_time_spent", "activity_count", "engagement_score")


def inactivity_status(fact: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Last activity, days since it and the at-risk flag of each student and course."""
    return _named(fact, students, courses).select(*PAIR_NAMES, "last_activity", "days_inactive", "status")


def completion_of(total: Column, duration: Column) -> Column:
    """'Completed' when minutes reach the course length (equality counts); else 'In-Progress'."""
    return F.when(total >= duration, F.lit(COMPLETED)).otherwise(F.lit(IN_PROGRESS))


def decimal_mean(col: str, scale: int = 6) -> Column:
    """Exact mean of an integer column, rounded half up to ``scale`` places."""
    total = F.sum(F.col(col).cast(DecimalType(38, 0)))
    return F.round(total / F.count(col), scale).cast(DecimalType(38, scale))

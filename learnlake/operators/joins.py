"""Joins between activity, enrollments, dimensions and file lists.

No join here forces a broadcast: dimensions grow with the platform, so the plan is left to
Catalyst and adaptive execution, which switches a join to broadcast only after measuring the
materialised side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["student_id", "course_id"]


def enrolled_activity(activities: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Activity that has an enrollment for its (student, course); NULL keys never match.

    An activity appears once per matching enrollment row.
    """
    e = enrollments.select(*PAIR, "enrollment_id", "enrollment_date")
    return activities.join(e, PAIR, "inner")


def enrich_activity(df: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Left joins to both dimensions: an unknown student or course gives NULL attributes."""
    return df.join(students, "student_id", "left").join(courses, "course_id", "left")


def activity_since_launch(activities: DataFrame, courses: DataFrame) -> DataFrame:
    """Activity joined to its course where the timestamp is at or after launch (00:00 UTC).

    Every column of ``courses`` but its key is added.  NULL timestamps, launch dates or course ids
    drop the row.  The theta part compares epoch seconds, so it does not depend on the session
    time zone.
    """
    c = courses.withColumnRenamed("course_id", "_cid")
    cond = (activities["course_id"] == c["_cid"]) & (
        F.unix_seconds(activities["timestamp"]) >= F.unix_date(c["launch_date"]).cast("long") * 86400)
    return activities.join(c, cond, "inner").drop("_cid")


def star_join(fact: DataFrame, *dims: tuple[DataFrame, str]) -> DataFrame:
    """Inner join of a fact to dimensions given as (frame, key) pairs; orphans drop."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def students_with_enrollments(students: DataFrame, enrollments: DataFrame, courses: DataFrame,
                              fact: DataFrame) -> DataFrame:
    """Students, their enrollments, those courses and the matching fact rows, all left joins."""
    e = enrollments.select(F.col("student_id").cast("long").alias("student_id"),
                           F.col("course_id").cast("long").alias("course_id"),
                           *[c for c in enrollments.columns if c not in PAIR])
    f = fact.withColumnsRenamed({"student_id": "_f_student", "course_id": "_f_course"})
    out = students.join(e, "student_id", "left").join(courses, "course_id", "left")
    out = out.join(f, (out["student_id"] == f["_f_student"]) & (out["course_id"] == f["_f_course"]), "left")
    return out.drop("_f_student", "_f_course")


def new_files(manifest: DataFrame, ledger: DataFrame, name_col: str = "filename") -> DataFrame:
    """Files of the manifest whose name the ledger does not hold (exact, case-sensitive)."""
    return manifest.join(ledger.select(name_col).distinct(), name_col, "left_anti")


def rows_of_files(df: DataFrame, files: DataFrame, name_col: str = "filename") -> DataFrame:
    """Rows of ``df`` that come from the listed files, repeats kept."""
    return df.join(files.select(name_col), name_col, "left_semi")


def longest_courses(courses: DataFrame) -> DataFrame:
    """Courses tied for the largest non-NULL duration (uncorrelated scalar subquery)."""
    longest = courses.select(F.max("course_duration")).scalar()
    return courses.filter(F.col("course_duration") == longest)

"""Exact sets of students as bitmaps, which merge: stored per course once, combined for any group of courses.

Counting distinct students anew for each report sends every (group, student) pair through a shuffle.  A bitmap
holds 32,768 consecutive ids in 4 KB, is built before the shuffle, and counts no student twice after merging.
It pays for ids that were handed out in sequence, as students' are; the result is exact for any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def course_reach(fact: DataFrame) -> DataFrame:
    """The students of each course: one row (``course_id``, ``bucket``, ``students``) per block of ids; NULL is none."""
    known = fact.where("student_id is not null")
    return known.groupBy("course_id", F.bitmap_bucket_number("student_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("student_id")).alias("students"))


def distinct_students(reach: DataFrame, courses: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct students for each group of courses that the columns ``keys`` of ``courses`` make."""
    merged = reach.join(courses.select("course_id", *keys), "course_id").groupBy(*keys, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("students")).alias("n"))
    return merged.groupBy(*keys).agg(F.sum("n").alias("distinct_students"))

"""Silver tables: cleaned, deduplicated and versioned entities built from bronze rows.

Each bronze file is one load; the 14-digit UTC stamp in its name gives the load order (then the
name).  The builders here compute, in one distributed pass, what applying the loads one after the
other would store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.functions.dates import (ACTIVITY_TIMESTAMP_FORMATS, ENROLLMENT_DATE_FORMATS, SIGNUP_DATE_FORMATS,
                                       parse_date, parse_iso_date, parse_timestamp)
from learnlake.functions.files import load_stamp, load_time
from learnlake.operators.cleaning import fill_defaults
from learnlake.operators.dedupe import dedupe_within_file, first_load_enrollments, reduce_within_load
from learnlake.operators.history import literal_versions, versions_from_loads
from learnlake.operators.joins import PAIR
from learnlake.operators.sequence import assign_sequence, range_partitions

STUDENT_TRACKED = ["name", "email", "signup_date", "location"]
COURSE_TRACKED = ["course_name", "category", "instructor", "launch_date", "course_duration"]
LOAD_ORDER = ["_stamp", "filename"]

# Order in which stored activity rows are numbered: raw values, NULL first, binary string order.
ACTIVITY_ORDER_COLUMNS = ["filename", "student_id", "course_id", "activity_type", "timestamp", "duration_min"]

# Bytes of stored input per partition of events by pair: totals and joins per pair share a task's memory with them.
PAIR_PARTITION_BYTES = 8 * 1024 * 1024


def _with_load(df: DataFrame) -> DataFrame:
    return df.withColumns({"_stamp": load_stamp("filename"), "_load_time": load_time("filename")})


def student_loads(bronze: DataFrame) -> DataFrame:
    """One row per (load, student) with the parsed signup date and the load's stamp and time."""
    reduced = reduce_within_load(bronze.select("student_id", *STUDENT_TRACKED, "filename"),
                                 "student_id", STUDENT_TRACKED)
    return _with_load(reduced.withColumn("signup_date", parse_date("signup_date", SIGNUP_DATE_FORMATS)))


def student_history(bronze: DataFrame) -> DataFrame:
    """Type 2 history of students: one row per version, abutting validity ranges."""
    return versions_from_loads(student_loads(bronze), "student_id", STUDENT_TRACKED, LOAD_ORDER, "_load_time")


def literal_student_history(bronze: DataFrame) -> DataFrame:
    """Student history under the literal merge rule (changed keys closed without a new version)."""
    return literal_versions(student_loads(bronze), "student_id", STUDENT_TRACKED, LOAD_ORDER, "_load_time")


def course_loads(bronze: DataFrame) -> DataFrame:
    """One row per (load, course) with the parsed launch date and the load's stamp."""
    reduced = reduce_within_load(bronze.select("course_id", *COURSE_TRACKED, "filename"),
                                 "course_id", COURSE_TRACKED)
    return _with_load(reduced.withColumn("launch_date", parse_iso_date("launch_date")))


def course_history(bronze: DataFrame) -> DataFrame:
    """Flag-only history of courses: every version, exactly one current row per key."""
    return versions_from_loads(course_loads(bronze), "course_id", COURSE_TRACKED, LOAD_ORDER)


def silver_enrollments(bronze: DataFrame, stored_pairs: DataFrame | None = None) -> DataFrame:
    """One enrollment per (student, course), NULL matching NULL, as sequential loads keep it.

    The survivor comes from the earliest-loaded file, then has the lowest id and the smallest date
    text.  Pairs in ``stored_pairs`` (already in the table) are skipped.
    """
    rows = bronze.select("enrollment_id", "student_id", "course_id", "enrollment_date", "filename")
    picked = first_load_enrollments(rows)
    if stored_pairs is not None:
        # Stored pairs that recur in this load: a semi join from the stored side, so a small load can
        # be broadcast against the whole table instead of shuffling the table; then the anti join
        # runs against that small set only.
        batch = picked.select(F.col("student_id").alias("_bs"), F.col("course_id").alias("_bc"))
        stored = stored_pairs.select(F.col("student_id").alias("_s"), F.col("course_id").alias("_c"))
        recurring = stored.join(batch, stored["_s"].eqNullSafe(batch["_bs"]) & stored["_c"].eqNullSafe(batch["_bc"]),
                                "left_semi")
        picked = picked.join(recurring, picked["student_id"].eqNullSafe(recurring["_s"])
                             & picked["course_id"].eqNullSafe(recurring["_c"]), "left_anti")
    return picked.select(
        "enrollment_id", "student_id", "course_id",
        parse_date("enrollment_date", ENROLLMENT_DATE_FORMATS).alias("enrollment_date"),
        "filename", F.lit(True).alias("is_current"))


ACTIVITY_COLUMNS = ["log_id", "student_id", "course_id", "activity_type", "timestamp", "duration_min", "filename"]


def _activity_columns(df: DataFrame) -> list[str]:
    """The fixed columns, then any that newer files bring along."""
    return ACTIVITY_COLUMNS + [c for c in df.columns if c not in ACTIVITY_COLUMNS]


def activity_events(bronze: DataFrame) -> DataFrame:
    """Raw activity rows with repeats inside a file removed (values compared raw, log id ignored)."""
    return dedupe_within_file(bronze.select(*_activity_columns(bronze)))


def events_by_pair(bronze: DataFrame) -> DataFrame:
    """``activity_events``, partitioned by student and course, so that totals per pair take no further shuffle.

    Nearly all events are unique: removing repeats before the shuffle as well would keep most rows of a large file
    in the memory of one task and save next to nothing.
    """
    rows = bronze.select(*_activity_columns(bronze))
    n = range_partitions(rows, PAIR_PARTITION_BYTES)
    # With one partition for each core or fewer, adaptive execution chooses the number.
    few = n <= rows.sparkSession.sparkContext.defaultParallelism
    return activity_events(rows.repartition(*PAIR) if few else rows.repartition(n, *PAIR))


def clean_activities(events: DataFrame) -> DataFrame:
    """Fill defaults and parse timestamps; no trimming or case change."""
    filled = fill_defaults(events)
    return filled.withColumn("timestamp", parse_timestamp("timestamp", ACTIVITY_TIMESTAMP_FORMATS)) \
        .select(*_activity_columns(events))


def number_activities(bronze: DataFrame, start_after: int = 0, text_bytes: int = 0) -> DataFrame:
    """Activity events with a gap-free ``log_id`` from ``start_after + 1`` in the fixed raw-value order.

    Repeats have equal values in all ordering columns, so they are removed after the one shuffle that
    numbering needs.  ``text_bytes`` is the size of the text files among the input.
    """
    order = [F.col(c).asc_nulls_first() for c in ACTIVITY_ORDER_COLUMNS]
    return assign_sequence(bronze.select(*_activity_columns(bronze)), order, "log_id", start_after,
                           reduce=activity_events, text_bytes=text_bytes)


def silver_activities(bronze: DataFrame, start_after: int = 0, text_bytes: int = 0) -> DataFrame:
    """Dedupe within files, renumber, fill defaults and parse timestamps."""
    return clean_activities(number_activities(bronze, start_after, text_bytes))


def unnumbered_activities(bronze: DataFrame) -> DataFrame:
    """Silver activity rows without renumbering, for aggregates that never read ``log_id``."""
    return clean_activities(events_by_pair(bronze))

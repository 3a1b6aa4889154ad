"""Deduplication.

Picking one row per key is done with a ``min``/``max`` over a struct whose leading fields are the
ordering: the aggregate runs partially on the map side, so a key holding a large share of the rows
is reduced before the shuffle instead of being sorted in one task as a window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.functions.files import load_stamp


def nulls_last(col: Column | str) -> list[Column]:
    """Ordering fields that sort NULL after every value, for use in ``pick_one``."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def pick_one(df: DataFrame, keys: list[str], order: list[Column], largest: bool = False) -> DataFrame:
    """One row per key (NULL is a key): the smallest (or largest) row by ``order``.

    Struct comparison puts NULL first, so ``order`` fields are NULL-smallest unless wrapped with
    ``nulls_last``.  Ties on the whole ordering keep an arbitrary row of the tie.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(k) for k in keys], *[F.col("_pick")[c].alias(c) for c in others]) \
        .select(*df.columns)


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column], largest: bool = False) -> DataFrame:
    """One row per id with an explicit survivor order."""
    return pick_one(df, keys, order, largest)


def latest_rows(df: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """One row per key from the file with the newest landing stamp; ties by ``compare``, largest wins."""
    order = [load_stamp("filename"), F.col("filename"), *[F.col(c) for c in compare]]
    return pick_one(df, [key], order, largest=True)


def reduce_within_load(df: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """One row per (file, key): the largest by ``compare`` (NULL smallest, binary order)."""
    return pick_one(df, ["filename", key], [F.col(c) for c in compare], largest=True)


def dedupe_enrollment_pairs(df: DataFrame) -> DataFrame:
    """One enrollment per (student, course): lowest id, then earliest stamp, smallest date text, file name."""
    order = [*nulls_last("enrollment_id"), load_stamp("filename"), *nulls_last("enrollment_date"), F.col("filename")]
    return pick_one(df, ["student_id", "course_id"], order)


def first_load_enrollments(df: DataFrame) -> DataFrame:
    """One enrollment per pair as sequential loads store it: earliest-loaded file first,
    then lowest id, then smallest date text (NULL last in both)."""
    order = [load_stamp("filename"), F.col("filename"), *nulls_last("enrollment_id"),
             *nulls_last("enrollment_date")]
    return pick_one(df, ["student_id", "course_id"], order)


ACTIVITY_EVENT_COLUMNS = ["student_id", "course_id", "activity_type", "timestamp", "duration_min", "filename"]


def dedupe_within_file(df: DataFrame) -> DataFrame:
    """One row per raw event within a file; ``log_id`` is ignored and one of the group's ids is kept.
    Further columns keep their smallest value, NULL last.

    The timestamp compares as raw text, so one instant written two ways stays twice, and the same
    event in another file stays as well.
    """
    extra = [c for c in df.columns if c not in ACTIVITY_EVENT_COLUMNS and c != "log_id"]
    return df.groupBy(*ACTIVITY_EVENT_COLUMNS).agg(
        F.min("log_id").alias("log_id"), *[F.min(c).alias(c) for c in extra]
    ).select(*df.columns)


def distinct_history(df: DataFrame, student_id: int, columns: list[str]) -> DataFrame:
    """A student's distinct rows over the given columns (NULL counts as a value)."""
    return df.filter(F.col("student_id") == F.lit(student_id)).select(*columns).distinct()

"""Answers made ahead of the question: an engagement cube, course recommendations and the risk of dropping out."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions.dates import utc_date, utc_timestamp
from learnlake.operators.joins import PAIR
from learnlake.plans.gold import enrolled_pairs
from learnlake.session import checkpoint_dir

CUBE_DIMENSIONS = ["month", "category", "instructor", "location"]


def engagement_cube(activities: DataFrame, enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Minutes, activities and distinct students for every combination of values of every set of dimensions.

    Activity shrinks to one row per pair and month before it meets the dimensions.  Each set of dimensions is then
    grouped by student first, so distinct students are counted as rows, exactly and without a hot group.
    """
    monthly = activities.groupBy(*PAIR, F.trunc(utc_date("timestamp"), "month").alias("month")).agg(
        F.sum("duration_min").alias("minutes"), F.count(F.lit(1)).alias("activities"))
    rows = monthly.join(enrolled_pairs(enrollments), PAIR, "left_semi").join(
        students.select("student_id", "location"), "student_id", "left").join(
        courses.select("course_id", "category", "instructor"), "course_id", "left")
    sets = [[*chosen, "student_id"] for size in range(5) for chosen in combinations(CUBE_DIMENSIONS, size)]
    named = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS))
    per_student = rows.groupingSets([[F.col(c) for c in s] for s in sets], *CUBE_DIMENSIONS, "student_id").agg(
        named.alias("dimensions"), F.sum("minutes").alias("minutes"), F.sum("activities").alias("activities"))
    return per_student.groupBy("dimensions", *CUBE_DIMENSIONS).agg(
        F.sum("minutes").cast("long").alias("total_minutes"), F.sum("activities").cast("long").alias("activity_count"),
        F.count(F.lit(1)).alias("student_count"))


RECOMMENDED = 5
#: Sets of courses that a task scores together, and numbers that it holds of the table of closeness.
SETS_TOGETHER = 50_000
CLOSENESS_HELD = 16_000_000
#: Scores worked out at once.
SCORES_AT_ONCE = 4_000_000


def best_of(k: int):
    """Arrow function: of sets of courses and the closeness of courses, the ``k`` best further courses of each set.

    Courses within a rounding of the last of them come along, so that ties can be settled afterwards.
    """
    def work(sets: pa.Table, close: pa.Table) -> pa.Table:
        lists = sets["courses"].combine_chunks().cast(pa.list_(pa.field("element", pa.int64())))
        a, b = close["a"].to_numpy(), close["b"].to_numpy()
        rows, columns = np.unique(a), np.unique(b)
        # The last row is that of courses without a close one.
        table = np.zeros((len(rows) + 1, len(columns)))
        table[np.searchsorted(rows, a), np.searchsorted(columns, b)] = close["closeness"].to_numpy()
        flat, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        ends = np.r_[0, np.cumsum(sizes)]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        step = max(1, SCORES_AT_ONCE // max(1, len(columns) * int(sizes.max(initial=1))))
        for first in range(0, len(sizes) if len(columns) else 0, step):
            bounds = ends[first:first + step + 1]
            own = flat[bounds[0]:bounds[-1]]
            row = np.minimum(np.searchsorted(rows, own), len(rows) - 1)
            scores = np.add.reduceat(table[np.where(rows[row] == own, row, len(rows))], bounds[:-1] - bounds[0])
            column = np.minimum(np.searchsorted(columns, own), len(columns) - 1)
            has = columns[column] == own
            scores[np.repeat(np.arange(len(scores)), np.diff(bounds))[has], column[has]] = 0
            least = np.partition(scores, -k, axis=1)[:, -k] if len(columns) > k else np.zeros(len(scores))
            at, best = np.nonzero((scores > 0) & (scores >= least[:, None] - 2e-6))
            found.append((at + first, columns[best], scores[at, best]))
        at, best, score = map(np.concatenate, zip(*found))
        return pa.table({"courses": lists.take(pa.array(at)), "b": best, "score": score})

    return work


def recommend_courses(enrollments: DataFrame, students: DataFrame, courses: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """For every student the ``k`` courses most often taken together with those the student has.

    Two courses are as close as the students they share, over the geometric mean of the students of each; a
    course's score is its closeness to all courses of the student.  Most students have the same few courses as many
    others, so everything is worked out once for each distinct set of courses.  Scores are sums of rows of the
    table of closeness, which tasks work out for many sets at once; a table of many courses is dealt in parts.
    """
    checkpoint_dir(enrollments.sparkSession)
    taken = enrolled_pairs(enrollments).distinct().join(students.select("student_id"), "student_id", "left_semi").join(
        courses.select("course_id"), "course_id", "left_semi")
    per_student = taken.groupBy("student_id").agg(
        F.array_sort(F.collect_set(F.col("course_id").cast("long"))).alias("courses")).checkpoint()
    sets = per_student.groupBy("courses").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    together = sets.select("courses", "n", F.explode("courses").alias("a")).select(
        "n", "a", F.explode("courses").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    alone = together.where("a = b")
    close = together.where("a <> b").join(alone.select("a", F.col("n").alias("n_a")), "a").join(
        alone.select("b", F.col("n").alias("n_b")), "b").select(
        "a", "b", (F.col("n") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("closeness"))
    shares, parts = -(-sets.count() // SETS_TOGETHER) or 1, -(-alone.count() ** 2 // CLOSENESS_HELD) or 1
    shares = max(shares, enrollments.sparkSession.sparkContext.defaultParallelism)

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = sets.select("courses", F.pmod(F.xxhash64("courses"), F.lit(shares)).cast("int").alias("share"),
                        all_of(parts).alias("part"))
    tables = close.select("*", F.pmod(F.xxhash64("b"), F.lit(parts)).cast("int").alias("part"), all_of(shares).alias("share"))
    scored = dealt.groupBy("share", "part").cogroup(tables.groupBy("share", "part")).applyInArrow(
        best_of(k), "courses array<long>, b long, score double")
    best = Window.partitionBy("courses").orderBy(F.desc("score"), "b")
    ranked = scored.withColumn("score", F.round("score", 6)).where("score > 0").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return per_student.join(ranked, "courses").join(
        courses.select(F.col("course_id").alias("b"), "course_name"), "b").select(
        "student_id", "rank", F.col("b").alias("course_id"), "course_name", "score")


# A student has dropped out of a course after so many days without activity there.
DROPOUT_DAYS = 90
# The past is looked at from so many earlier instants, each DROPOUT_DAYS before the next.
LOOKS_BACK = 4
# Weight of the rate among students inactive for as long, in cases, when a group is small.
PRIOR_CASES = 10
LONGEST_INACTIVE = 12


def _situation(rows: DataFrame, number: int, at: dt.datetime) -> list[Column]:
    """A pair's activity as seen from an instant: days since the last one, number per quarter, and what came after."""
    seconds = F.unix_seconds("timestamp") - int(at.replace(tzinfo=dt.timezone.utc).timestamp())
    before, after = seconds < 0, (seconds >= 0) & (seconds < DROPOUT_DAYS * 86400)
    return [F.max(F.when(before, seconds)).alias(f"last_{number}"), F.min(F.when(before, seconds)).alias(f"first_{number}"),
            F.count_if(before).alias(f"seen_{number}"), F.count_if(after).alias(f"after_{number}")]


def dropout_risk(activities: DataFrame, enrollments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """For every enrolled pair with activity before ``as_of``: how likely it is to have none in the 90 days after.

    The likelihood is the share of dropouts among pairs that were in the same situation at earlier instants: as long
    inactive and as busy before.  Only activity before ``as_of`` is learned from.  ``dropped_out`` is what
    happened.  Situations are few whatever the number of pairs.
    """
    instants = [as_of - dt.timedelta(days=DROPOUT_DAYS * k) for k in range(LOOKS_BACK + 1)]
    timed = activities.where("timestamp is not null").where(
        F.col("timestamp") < utc_timestamp(as_of + dt.timedelta(days=DROPOUT_DAYS)))
    looks = [c for k, at in enumerate(instants) for c in _situation(timed, k, at)]
    pairs = timed.groupBy(*PAIR).agg(*looks).join(enrolled_pairs(enrollments), PAIR, "left_semi")
    quarters = DROPOUT_DAYS * 86400
    seen = F.explode(F.array(*(F.struct(F.lit(k).alias("look"), *(F.col(f"{c}_{k}").alias(c) for c in ("last", "first", "seen", "after")))
                               for k in range(LOOKS_BACK + 1)))).alias("s")
    cases = pairs.select(*PAIR, seen).select(*PAIR, "s.*").where("seen > 0").select(
        *PAIR, "look", (F.col("after") == 0).alias("dropped_out"),
        F.least(F.floor(-F.col("last") / (30 * 86400)), F.lit(LONGEST_INACTIVE)).alias("inactive"),
        F.round(F.log2(F.col("seen") / F.greatest(-F.col("first") / quarters, F.lit(1.0)))).cast("int").alias("busy"))
    past = cases.where("look > 0").groupBy("inactive", "busy").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("dropped_out").alias("dropped"))
    by_time = past.groupBy("inactive").agg(
        ((F.sum("dropped") + 1) / (F.sum("n") + 2)).alias("rate"))
    risk = (F.coalesce("dropped", F.lit(0)) + PRIOR_CASES * F.coalesce("rate", F.lit(0.5))) / (
        F.coalesce("n", F.lit(0)) + PRIOR_CASES)
    return cases.where("look = 0").join(past, ["inactive", "busy"], "left").join(by_time, "inactive", "left").select(
        *PAIR, risk.alias("dropout_risk"), "dropped_out")

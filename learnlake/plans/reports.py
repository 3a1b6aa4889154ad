"""Leaderboards, directories, profiles and KPI reports over the gold star schema.

Every report is computed for all students or instructors at once as a grouped Spark job; a caller
narrows it with a filter, which Catalyst pushes down.  Leaderboards are ``orderBy().limit(k)``,
which plans as a distributed top-k (``TakeOrderedAndProject``), never a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.functions.numbers import kpi_number
from learnlake.operators.cleaning import lookup, require_key
from learnlake.operators.joins import star_join, students_with_enrollments
from learnlake.operators.metrics import ACTIVE, AT_RISK, decimal_mean
from learnlake.operators.reach import distinct_students
from learnlake.schemas import MEAN

LEADERBOARD_SIZE = 10

# Size of the distinct-count sketch as a power of two: exact for small groups, about 0.8% off for large ones.
REACH_SKETCH = 14


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _for_all(groups: DataFrame, measured: DataFrame, keys: list[str]) -> DataFrame:
    """``groups`` with the measures of equal keys (NULL equals NULL), or NULL where there are none.

    Measures are aggregated from the fact alone before they meet the groups, so courses without engagement
    cost no outer join of the fact, and a popular course is combined before any shuffle.
    """
    right = measured.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in measured.columns if c not in keys])
    same = [groups[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return groups.join(right, same, "left").drop(*[f"_{k}" for k in keys])


def _per_group(fact: DataFrame, courses: DataFrame, keys: list[str], measures: list[Column],
               reach: DataFrame | None) -> DataFrame:
    """Measures of each group of courses with engagement, and its distinct students as ``total_students``.

    With ``reach`` (see ``operators/reach.py``) students are counted by merging stored sets, and the fact needs a
    single aggregate that combines before its shuffle.
    """
    groups = fact.join(courses.select("course_id", *keys), "course_id").groupBy(*keys)
    if reach is None:
        return groups.agg(F.count_distinct("student_id").alias("total_students"), *measures)
    counted = _for_all(groups.agg(*measures), distinct_students(reach, courses, keys), keys)
    return counted.withColumn("total_students", _zero("distinct_students")).drop("distinct_students")


def top_students_by_total(fact: DataFrame, students: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Student groups (display name, location) by summed engagement score."""
    joined = fact.join(students.select("student_id", "name", "location"), "student_id", "inner")
    return joined.groupBy("name", "location").agg(
        kpi_number(F.sum("engagement_score")).alias("total_score"),
        kpi_number(F.sum("total_time_spent")).alias("total_time"),
        kpi_number(F.sum("activity_count")).alias("activities"),
    ).orderBy(F.desc("total_score"), _asc("name"), _asc("location")).limit(k)


def top_students_by_average(fact: DataFrame, students: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Student names by mean engagement score per enrolled course (namesakes merge)."""
    joined = fact.join(students.select("student_id", "name"), "student_id", "inner")
    return joined.groupBy(F.col("name").alias("student_name")).agg(
        kpi_number(F.sum("total_time_spent")).alias("total_time_spent"),
        decimal_mean("engagement_score").alias("avg_engagement_score"),
        kpi_number(F.sum("activity_count")).alias("activity_count"),
    ).orderBy(F.desc("avg_engagement_score"), _asc("student_name")).limit(k)


def top_instructors_by_total(fact: DataFrame, courses: DataFrame, k: int = LEADERBOARD_SIZE,
                             reach: DataFrame | None = None) -> DataFrame:
    """Instructors by summed engagement score of their current courses."""
    measures = [F.sum("engagement_score").cast(MEAN).alias("total_score"),
                kpi_number(F.sum("total_time_spent")).alias("total_time"),
                kpi_number(F.sum("activity_count")).alias("activities")]
    return _per_group(fact, courses, ["instructor"], measures, reach).select(
        "instructor", "total_students", "total_score", "total_time", "activities").orderBy(F.desc("total_score"), _asc("instructor")).limit(k)


def top_instructors_by_average(fact: DataFrame, courses: DataFrame, k: int = LEADERBOARD_SIZE,
                               nulls_first: bool = False, reach: DataFrame | None = None) -> DataFrame:
    """Instructors by mean engagement score, idle courses kept (their instructors rank last)."""
    measures = [F.avg("engagement_score").alias("avg_engagement_score"),
                kpi_number(F.sum("total_time_spent")).alias("total_time_spent")]
    measured = _per_group(fact, courses, ["instructor"], measures, reach)
    groups = courses.groupBy("instructor").agg(F.count_distinct("course_id").alias("total_courses"))
    avg_order = F.col("avg_engagement_score").desc_nulls_first() if nulls_first \
        else F.col("avg_engagement_score").desc_nulls_last()
    return _for_all(groups, measured, ["instructor"]).select(
        "instructor", "total_courses", _zero("total_students").alias("total_students"), "avg_engagement_score",
        "total_time_spent").orderBy(avg_order, _asc("instructor")).limit(k)


def student_directory(students: DataFrame) -> DataFrame:
    """Current students by name, then id."""
    return students.select("student_id", "name").orderBy(_asc("name"), _asc("student_id"))


def instructor_directory(courses: DataFrame) -> DataFrame:
    """Distinct instructors of current courses, sorted."""
    return courses.select("instructor").distinct().orderBy(_asc("instructor"))


def _reach(student: str = "student_id") -> Column:
    """Aggregate: estimated distinct values, 0 when there is none but NULL."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(student, REACH_SKETCH)), F.lit(0)).alias("approx_students")


def approx_instructor_reach(fact: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimated distinct students per instructor, idle instructors at 0."""
    measured = fact.join(courses.select("course_id", "instructor"), "course_id").groupBy("instructor").agg(_reach())
    return _for_all(courses.select("instructor").distinct(), measured, ["instructor"]).select(
        "instructor", _zero("approx_students").alias("approx_students"))


def approx_course_reach(activities: DataFrame) -> DataFrame:
    """Estimated distinct students with any stored activity per course."""
    return activities.filter(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        _reach())


def resolve_student(students: DataFrame, name: str | None = None) -> DataFrame:
    """Each display name with the lowest student id carrying it."""
    named = require_key(students, "name") if name is None else lookup(students, name=name)
    return named.groupBy("name").agg(F.min("student_id").alias("student_id"))


def student_time_by_course(fact: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    joined = star_join(fact, (students.select("student_id"), "student_id"),
                       (courses.select("course_id", "course_name", "category"), "course_id"))
    return joined.groupBy("student_id", "course_name", "category").agg(
        kpi_number(F.sum("total_time_spent")).alias("total_time_spent"))


def instructor_time_by_course(fact: DataFrame, courses: DataFrame) -> DataFrame:
    joined = fact.join(courses.select("course_id", "instructor", "course_name", "category"), "course_id", "inner")
    return joined.groupBy("instructor", "course_name", "category").agg(
        kpi_number(F.sum("total_time_spent")).alias("total_time_spent"))


PROFILE_COLUMNS = ["student_id", "name", "email", "location", "signup_date", "course_name", "category", "instructor",
                   "course_duration", "enrollment_id", "enrollment_date", "total_time_spent", "activity_count",
                   "engagement_score", "last_activity", "days_inactive", "status"]


def student_profile(students: DataFrame, enrollments: DataFrame, courses: DataFrame, fact: DataFrame,
                    student_id: int | None = None) -> DataFrame:
    """One row per enrollment of every current student (one row for a student without any)."""
    s = students.select("student_id", "name", "email", "location", "signup_date")
    if student_id is not None:
        s = lookup(s, student_id=student_id)
    return students_with_enrollments(
        s, enrollments.select("student_id", "course_id", "enrollment_id", "enrollment_date"),
        courses.select("course_id", "course_name", "category", "instructor", "course_duration"), fact,
    ).select(*PROFILE_COLUMNS)


ENGAGEMENT_COLUMNS = ["student_id", "name", "email", "location", "course_id", "course_name", "category", "instructor",
                      "course_duration", "total_time_spent", "activity_count", "engagement_score", "days_inactive",
                      "status"]


def student_engagement(fact: DataFrame, students: DataFrame, courses: DataFrame,
                       student_id: int | None = None) -> DataFrame:
    """One row per course with engagement for every current student."""
    f = fact if student_id is None else lookup(fact, student_id=student_id)
    return star_join(
        f, (students.select("student_id", "name", "email", "location"), "student_id"),
        (courses.select("course_id", "course_name", "category", "instructor", "course_duration"), "course_id")).select(*ENGAGEMENT_COLUMNS)


def instructor_profile(fact: DataFrame, courses: DataFrame, instructor: str | None = None,
                       reach: DataFrame | None = None) -> DataFrame:
    """Per instructor and course name: students, exact mean score, minutes, activities (active courses)."""
    c = courses.select("course_id", "instructor", "course_name", "category")
    if instructor is not None:
        c = lookup(c, instructor=instructor)
    keys = ["instructor", "course_name", "category"]
    measures = [decimal_mean("engagement_score").alias("avg_engagement_score"),
                kpi_number(F.sum("total_time_spent")).alias("total_time_spent"),
                kpi_number(F.sum("activity_count")).alias("activity_count")]
    return _per_group(fact, c, keys, measures, reach).select(
        *keys, "total_students", "avg_engagement_score", "total_time_spent", "activity_count")


def instructor_courses(fact: DataFrame, courses: DataFrame, instructor: str | None = None,
                       reach: DataFrame | None = None) -> DataFrame:
    """Per instructor and course name, keeping courses without engagement (0 students, NULL measures)."""
    c = courses.select("course_id", "instructor", "course_name", "category")
    if instructor is not None:
        c = lookup(c, instructor=instructor)
    keys = ["instructor", "course_name", "category"]
    measures = [F.avg("engagement_score").alias("avg_engagement_score"),
                kpi_number(F.sum("total_time_spent")).alias("total_time_spent"),
                kpi_number(F.sum("activity_count")).alias("activity_count")]
    return _for_all(c.select(*keys).distinct(), _per_group(fact, c, keys, measures, reach), keys).select(
        *keys, _zero("total_students").alias("total_students"), "avg_engagement_score", "total_time_spent", "activity_count")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def student_kpis(profile: DataFrame) -> DataFrame:
    """Per student: contact details, totals and mean score with NULL read as 0."""
    return profile.groupBy("student_id").agg(
        F.first("email").alias("email"), F.first("location").alias("location"),
        kpi_number(F.sum(_zero("total_time_spent"))).alias("total_time"),
        kpi_number(F.sum(_zero("activity_count"))).alias("total_activities"),
        F.avg(_zero("engagement_score").cast("double")).alias("avg_score"))


def status_all(status: Column, label: str = AT_RISK) -> Column:
    """Aggregate: ``label`` when every row carries it (NULL does not), else 'Active'."""
    return F.when(F.bool_and(F.coalesce(status == F.lit(label), F.lit(False))), F.lit(label)).otherwise(F.lit(ACTIVE))


def student_status_all(profile: DataFrame, label: str = AT_RISK) -> DataFrame:
    return profile.groupBy("student_id").agg(status_all(F.col("status"), label).alias("status"))


def status_mode(status: Column) -> Column:
    """Aggregate: the more frequent of 'At-Risk' and 'Active'; 'Active' on a tie or with none."""
    at_risk = F.count_if(status == F.lit(AT_RISK))
    active = F.count_if(status == F.lit(ACTIVE))
    return F.when(at_risk > active, F.lit(AT_RISK)).otherwise(F.lit(ACTIVE))


def student_status_mode(students: DataFrame, engagement: DataFrame) -> DataFrame:
    counted = engagement.groupBy("student_id").agg(status_mode(F.col("status")).alias("_mode"))
    return students.select("student_id").join(counted, "student_id", "left").select(
        "student_id", F.coalesce(F.col("_mode"), F.lit(ACTIVE)).alias("status"))


def student_category_engagement(profile: DataFrame) -> DataFrame:
    return profile.filter(F.col("engagement_score").isNotNull() & F.col("category").isNotNull()) \
        .groupBy("student_id", "category").agg(F.avg(F.col("engagement_score").cast("double")).alias("avg_score"))


def instructor_kpis(courses_report: DataFrame) -> DataFrame:
    """Per instructor: distinct course names, summed per-course students, mean of course means two ways."""
    return courses_report.groupBy("instructor").agg(
        F.count_distinct("course_name").alias("total_courses"),
        kpi_number(F.sum("total_students")).alias("total_students"),
        F.avg("avg_engagement_score").alias("avg_score_skip_null"),
        F.avg(F.coalesce(F.col("avg_engagement_score"), F.lit(0.0))).alias("avg_score_null_as_zero"))


def instructor_category_engagement(courses_report: DataFrame) -> DataFrame:
    return courses_report.filter(F.col("avg_engagement_score").isNotNull() & F.col("category").isNotNull()) \
        .groupBy("instructor", "category").agg(F.avg("avg_engagement_score").alias("avg_score"))


def student_dashboard(students: DataFrame, profile: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per current student: KPIs with both status summaries, in one aggregate over the profile."""
    per_student = profile.groupBy("student_id", "name").agg(
        kpi_number(F.sum(_zero("total_time_spent"))).alias("total_time"),
        kpi_number(F.sum(_zero("activity_count"))).alias("total_activities"),
        F.avg(_zero("engagement_score").cast("double")).alias("avg_score"),
        status_all(F.col("status")).alias("status_all"))
    mode = engagement.groupBy("student_id").agg(status_mode(F.col("status")).alias("_mode"))
    return per_student.join(mode, "student_id", "left").select(
        "student_id", "name", "total_time", "total_activities", "avg_score", "status_all",
        F.coalesce(F.col("_mode"), F.lit(ACTIVE)).alias("status_mode"))


def instructor_dashboard(fact: DataFrame, courses: DataFrame) -> DataFrame:
    """Per instructor: KPIs of the course report with reach and minutes over current courses."""
    kpis = instructor_kpis(instructor_courses(fact, courses))
    reach = fact.join(courses.select("course_id", "instructor"), "course_id").groupBy("instructor").agg(
        F.count_distinct("student_id").alias("reach"),
        kpi_number(F.sum("total_time_spent")).alias("total_time"))
    return _for_all(kpis, reach, ["instructor"]).select(
        "instructor", "total_courses", "total_students", "avg_score_skip_null",
        "avg_score_null_as_zero", _zero("reach").alias("reach"), "total_time")

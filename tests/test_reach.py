"""Merged sets of students count as exactly as a distinct count, whatever the ids."""

import random

from pyspark.sql import functions as F

from learnlake.jobs.context import Layers
from learnlake.operators.reach import course_reach, distinct_students
from learnlake.plans import reports


def test_merged_sets_equal_a_distinct_count(spark):
    rng = random.Random(6)
    # Made-up ids: dense, sparse, negative, extreme and missing.
    ids = [None, 0, -1, -32768, -32769, 32767, 32768, 2**40, -2**40, 2**63 - 1, -2**63, *range(1, 60)]
    fact = spark.createDataFrame([(rng.choice(ids), rng.randrange(8)) for _ in range(600)] + [(None, 9)], "student_id long, course_id long")
    courses = spark.createDataFrame([(c, [None, "Ann", "Bob"][c % 3]) for c in range(10)], "course_id long, instructor string")
    got = distinct_students(course_reach(fact), courses, ["instructor"]).collect()
    want = fact.join(courses, "course_id").groupBy("instructor").agg(F.count_distinct("student_id")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, want)))


def test_reports_are_the_same_with_stored_sets(spark, small_dir):
    g = Layers(spark, small_dir)
    fact, reach = g.fact.checkpoint(), course_reach(g.fact)
    for report in (reports.top_instructors_by_total, reports.top_instructors_by_average, reports.instructor_profile,
                   reports.instructor_courses):
        with_sets, without = report(fact, g.dim_course, reach=reach), report(fact, g.dim_course)
        assert with_sets.schema.names == without.schema.names
        assert sorted(map(str, with_sets.collect())) == sorted(map(str, without.collect()))

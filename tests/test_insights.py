"""The dropout prediction beats a constant guess and never looks ahead; cube totals add up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from learnlake.jobs import insights as jobs
from learnlake.jobs.context import Layers
from learnlake.plans import insights


def test_dropout_risk_is_better_than_a_constant(spark, data_root):
    rows = jobs.dropout_risk(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) > 1000 and len({(r.student_id, r.course_id) for r in rows}) == len(rows)
    assert all(0 <= r.dropout_risk <= 1 for r in rows)
    share = sum(r.dropped_out for r in rows) / len(rows)
    error = sum((r.dropout_risk - r.dropped_out) ** 2 for r in rows) / len(rows)
    assert error < 0.85 * share * (1 - share)


def test_later_activity_does_not_change_the_risk(spark, small_dir):
    g, as_of = Layers(spark, small_dir), dt.datetime(2025, 1, 1)
    whole = insights.dropout_risk(g.activities, g.silver_enrollments, as_of)
    earlier = insights.dropout_risk(g.activities.where(F.col("timestamp") < "2025-01-01"), g.silver_enrollments, as_of)
    risks = [{(r.student_id, r.course_id): r.dropout_risk for r in df.collect()} for df in (whole, earlier)]
    assert risks[0] == risks[1] and all(r.dropped_out for r in earlier.collect())


def test_no_activity_has_no_risk(spark, small_dir):
    g = Layers(spark, small_dir)
    assert insights.dropout_risk(g.activities.where("false"), g.silver_enrollments, dt.datetime(2025, 1, 1)).count() == 0


def test_every_set_of_dimensions_adds_up_to_the_grand_total(spark, small_dir):
    sums = jobs.engagement_cube(spark, small_dir).groupBy("dimensions").agg(F.sum("total_minutes"), F.sum("activity_count")).collect()
    assert len(sums) == 16 and len({tuple(r)[1:] for r in sums}) == 1


def test_recommendations_do_not_depend_on_how_the_courses_are_dealt(spark, small_dir, monkeypatch):
    whole = sorted(map(tuple, jobs.recommend_courses(spark, small_dir).collect()))
    monkeypatch.setattr(insights, "CLOSENESS_HELD", 500)
    monkeypatch.setattr(insights, "SETS_TOGETHER", 20)
    monkeypatch.setattr(insights, "SCORES_AT_ONCE", 100)
    assert whole and sorted(map(tuple, jobs.recommend_courses(spark, small_dir).collect())) == whole


def test_sets_of_courses_do_not_meet_every_course_as_rows(spark, small_dir):
    """The plan joins no set of courses with the pairs of courses, which would give a row for each combination."""
    plan = jobs.recommend_courses(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "array_contains" not in plan

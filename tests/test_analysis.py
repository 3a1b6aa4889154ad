"""Options of the analyses and reports, estimates, and the shape of their plans."""

import datetime as dt

from oracle import duckdb_rows
from pyspark.sql import functions as F
import pytest

from learnlake.jobs import analysis, gold, reports
from learnlake.jobs.context import AS_OF_CONF
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.plans import ingest
from learnlake.plans import reports as plans


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_reports_equal_the_report_jobs(spark, small_dir, tmp_path):
    counted = {r.report: (r.row_count, r.total_minutes) for r in analysis.publish_reports(spark, small_dir, root=str(tmp_path)).collect()}
    assert len(counted) == 9
    for name, (count, minutes) in counted.items():
        expected = getattr(reports, name)(spark, small_dir)
        stored = spark.read.parquet(f"{tmp_path}/reports/{name}")
        if not name.startswith("top_"):
            assert rows(stored.select(expected.columns)) == rows(expected)
        total = "total_time_spent" if "total_time_spent" in expected.columns else "total_time"
        assert (expected.count(), expected.agg(F.sum(total)).first()[0] or 0) == (count, minutes)


def test_reports_of_one_person_and_another_date(spark, small_dir, tmp_path):
    analysis.publish_reports(spark, small_dir, student_id=3, instructor="none", root=str(tmp_path))
    assert {r.student_id for r in spark.read.parquet(f"{tmp_path}/reports/student_profile").collect()} == {3}
    assert spark.read.parquet(f"{tmp_path}/reports/instructor_courses").count() == 0
    assert spark.read.parquet(f"{tmp_path}/reports/top_students_by_total").count() == 10
    spark.conf.set(AS_OF_CONF, "2026-07-01")
    try:
        later = gold.inactivity_status(spark, small_dir).agg(F.min("days_inactive")).first()[0]
    finally:
        spark.conf.unset(AS_OF_CONF)
    assert later - gold.inactivity_status(spark, small_dir).agg(F.min("days_inactive")).first()[0] == 365


def test_history_before_between_and_after_loads(spark, small_dir):
    assert analysis.student_history_as_of(spark, small_dir, dt.datetime(1999, 1, 1)).count() == 0
    now = analysis.student_history_as_of(spark, small_dir, dt.datetime(2099, 1, 1))
    current = gold.dim_student(spark, small_dir)
    columns = ["student_id", "name", "email", "signup_date", "location"]
    assert rows(now.select(columns)) == rows(current.select(columns))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_estimates_stay_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = dict(duckdb_rows(folder, LAYERS_SQL + """
        SELECT course_id, count(DISTINCT student_id) FROM silver_activities WHERE course_id IS NOT NULL GROUP BY 1""")[1])
    got = {r.course_id: r.approx_students for r in reports.approx_course_reach(spark, folder).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_estimates_of_many_small_groups(spark):
    # Made-up groups of 10 to 20 students.
    df = spark.range(20_000).selectExpr("id as course_id", "explode(sequence(1, 10 + id % 11)) as k").selectExpr(
        "course_id", "course_id * 31 + k as student_id")
    off = plans.approx_course_reach(df).where("abs(approx_students - (10 + course_id % 11)) > 0.05 * (10 + course_id % 11)")
    assert off.count() == 0


def test_a_popular_course_is_not_shuffled_by_its_id(spark, tmp_path):
    # Made-up fact, larger than what is broadcast, and a small course table.
    spark.range(200_000).selectExpr("id as student_id", "if(id % 3 = 0, 1, id % 50) as course_id", "id as engagement_score",
                                    "id as total_time_spent", "1L as activity_count").write.parquet(f"{tmp_path}/fact")
    spark.range(50).selectExpr("id as course_id", "concat('i', id % 7) as instructor", "'c' as course_name",
                               "'d' as category").write.parquet(f"{tmp_path}/courses")
    fact, courses = spark.read.parquet(f"{tmp_path}/fact"), spark.read.parquet(f"{tmp_path}/courses")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        for report in (plans.top_instructors_by_average, plans.approx_instructor_reach, plans.instructor_courses,
                       plans.instructor_dashboard):
            plan = report(fact, courses)._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(course_id" not in plan, report.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_metrics_scan_activities_once_without_a_sort(spark, small_dir):
    for job in (gold.time_per_student, gold.engagement_score, gold.avg_session_duration, gold.inactivity_status):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("duration_min") and "Sort [" not in plan
        assert sum("Relation [" in line and "duration_min" in line for line in plan.splitlines()) == 1


def test_each_quarter_loads_its_own_rows_alone(spark, tmp_path, monkeypatch):
    # Made up for the test: one event in each of three quarters and one without a stamp, which counts as the earliest.
    stamps = ["20240110000000", "20240410000000", "20241010000000", ""]
    rows = [(k, 7, 3, "video", "2024-01-03 10:00:00", 5, f"student_learning_{stamp}.csv") for k, stamp in enumerate(stamps)]
    spark.createDataFrame(rows, "log_id long, student_id long, course_id long, activity_type string, timestamp string, "
                                "duration_min int, filename string").write.parquet(f"{tmp_path}/bronze_activities.parquet")
    spark.createDataFrame([(1, 7, 3, "2024-01-01", "enrollments_20240410000000.csv")],
                          "enrollment_id long, student_id long, course_id long, enrollment_date string, filename string") \
        .write.parquet(f"{tmp_path}/bronze_enrollments.parquet")
    given, load = [], ingest.run_activity_increment
    monkeypatch.setattr(ingest, "run_activity_increment", lambda s, rows, *args: given.append(rows.count()) or load(s, rows, *args))
    root = f"{tmp_path}/lake"
    found = sorted((str(r.as_of), r.activity_count, r.total_time_spent)
                   for r in analysis.engagement_snapshots(spark, str(tmp_path), root).collect())
    assert given == [2, 1, 1]
    assert found == [("2024-07-01", 3, 15), ("2024-10-01", 3, 15), ("2025-01-01", 4, 20)]

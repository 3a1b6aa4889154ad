"""Jobs whose result is not fixed row for row: estimates, arbitrary survivors, run-dependent columns."""

import pytest

from oracle import duckdb_rows, normalise

from learnlake.jobs import cleaning, ingest, reports
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.plans.sql_functions import report_sql


def test_approximate_reach_within_five_percent(spark, small_dir):
    exact = dict(duckdb_rows(small_dir, LAYERS_SQL + """
        SELECT course_id, count(DISTINCT student_id) FROM silver_activities WHERE course_id IS NOT NULL
        GROUP BY course_id""")[1])
    got = {r["course_id"]: r["approx_students"] for r in reports.approx_course_reach(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_approximate_instructor_reach_within_five_percent(spark, small_dir):
    exact = dict(duckdb_rows(small_dir, LAYERS_SQL + """
        SELECT c.instructor, count(DISTINCT f.student_id) FROM dim_course c
        LEFT JOIN fact_engagement_summary f ON c.course_id = f.course_id GROUP BY c.instructor""")[1])
    got = {r["instructor"]: r["approx_students"] for r in reports.approx_instructor_reach(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_dedupe_within_file_keeps_one_row_per_raw_event(spark, small_dir):
    out = cleaning.dedupe_activities_within_file(spark, small_dir)
    cols = ["student_id", "course_id", "activity_type", "timestamp", "duration_min", "filename"]
    _, expected = duckdb_rows(small_dir, f"SELECT DISTINCT {', '.join(chr(34) + c + chr(34) for c in cols)} "
                                         "FROM bronze_activities")
    assert normalise([tuple(r) for r in out.select(cols).collect()]) == normalise(expected)
    # The kept log id belongs to one of the group's rows.
    raw = spark.read.parquet(f"{small_dir}/bronze_activities.parquet").alias("r")
    same = [out[c].eqNullSafe(raw[c]) for c in ["log_id", *cols]]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert out.join(raw, cond, "left_anti").count() == 0


def test_activity_file_audit_counts(spark, small_dir):
    out = ingest.activity_file_audit(spark, small_dir)
    _, expected = duckdb_rows(small_dir, ingest.ACTIVITY_FILE_AUDIT_COUNTS_SQL)
    got = [tuple(r) for r in out.select("filename", "input_file", "records_processed").collect()]
    assert normalise(got) == normalise(expected)
    assert all(r["file_size"] > 0 and r["processed_at"] is not None for r in out.collect())


def test_report_table_functions_agree_with_dataframe_reports(spark, small_dir):
    via_sql = [tuple(r) for r in reports.report_table_functions(spark, small_dir).collect()]
    via_df = [tuple(r) for r in reports.top_instructors_by_total(spark, small_dir).collect()]
    assert via_sql == via_df
    profile = spark.sql("SELECT * FROM get_student_profile(:sid)", args={"sid": 2}).collect()
    expected = reports.student_profile(spark, small_dir).filter("student_id = 2").collect()
    assert sorted(map(tuple, profile), key=str) == sorted(map(tuple, expected), key=str)


@pytest.mark.parametrize("name", ["O'Neil", "Maren O'Tullan", "nobody"])
def test_bound_instructor_names(spark, small_dir, name):
    reports.instructor_report_by_name(spark, small_dir)
    rows = report_sql(spark, "SELECT * FROM instructor_courses WHERE instructor = :i", i=name).collect()
    assert all(r["instructor"] == name for r in rows)

"""A hand-sized star schema whose expected results were worked out by hand."""

import datetime as dt

import pytest

from learnlake.plans import gold, reports

AS_OF = dt.date(2025, 6, 15)
T = dt.datetime


@pytest.fixture(scope="module")
def model(spark):
    # Students, courses, enrollments and activity made up for the test; all rows current.
    students = spark.createDataFrame(
        [(1, "Ada", "a@x", None, "Oslo", True), (2, "Ada", "b@x", None, "Oslo", True),
         (3, "Bo", "c@x", None, "Lima", True), (4, "Cy", "d@x", None, "Pune", True)],
        "student_id bigint, name string, email string, signup_date date, location string, is_current boolean")
    courses = spark.createDataFrame(
        [(10, "SQL", "Data", "Kim", dt.date(2024, 1, 1), 60, True),
         (20, "Yoga", "Health", "Kim", dt.date(2024, 6, 1), 30, True),
         (30, "Tax", "Business", "O'Neil", dt.date(2024, 1, 1), 90, True)],
        "course_id bigint, course_name string, category string, instructor string, launch_date date, "
        "course_duration int, is_current boolean")
    enrollments = spark.createDataFrame(
        [(1, 1, 10), (2, 1, 20), (3, 2, 10), (4, 3, 20), (5, 3, 30), (6, 9, 10)],
        "enrollment_id bigint, student_id bigint, course_id bigint").selectExpr(
        "*", "CAST(NULL AS DATE) AS enrollment_date", "true AS is_current")
    activities = spark.createDataFrame(
        [(1, 1, 10, T(2024, 2, 1, 10), 20), (2, 1, 10, T(2024, 6, 15, 23, 59), 40),
         (3, 1, 20, T(2024, 5, 31, 9), 25), (4, 1, 20, T(2024, 6, 14, 9), 10),
         (5, 2, 10, T(2025, 6, 1, 8), 50), (6, 3, 20, None, 0), (7, 3, 10, T(2025, 1, 1, 8), 99),
         (8, 9, 10, T(2025, 6, 15, 12), 5)],
        "log_id bigint, student_id bigint, course_id bigint, timestamp timestamp, duration_min int")
    dim_s, dim_c = gold.dim_student(students), gold.dim_course(courses)
    fact = gold.fact_engagement_summary(activities, enrollments, AS_OF)
    return {"students": dim_s, "courses": dim_c, "enrollments": enrollments, "activities": activities,
            "fact": fact, "fact_enrollment": gold.fact_enrollment(enrollments)}


def test_engagement_summary(model):
    got = {(r["student_id"], r["course_id"]): (r["total_time_spent"], r["activity_count"], r["engagement_score"],
                                               r["days_inactive"], r["status"]) for r in model["fact"].collect()}
    assert got == {(1, 10): (60, 2, 120, 365, "Active"), (1, 20): (35, 2, 70, 366, "At-Risk"),
                   (2, 10): (50, 1, 50, 14, "Active"), (3, 20): (0, 1, 0, None, "Active"),
                   (9, 10): (5, 1, 5, 0, "Active")}


def test_engagement_completion(model):
    out = gold.fact_engagement_completion(model["activities"], model["enrollments"], model["students"],
                                          model["courses"], AS_OF)
    got = {(r["student_id"], r["course_id"]): (float(r["total_time_spent"]), r["activity_count"],
                                               r["completion_status"]) for r in out.collect()}
    assert got == {(1, 10): (60.0, 2, "Completed"), (1, 20): (10.0, 1, "In-Progress"),
                   (2, 10): (50.0, 1, "In-Progress")}


def test_leaderboards(model):
    f, s, c = model["fact"], model["students"], model["courses"]
    assert [tuple(r) for r in reports.top_students_by_total(f, s).collect()] == \
        [("Ada", "Oslo", 240, 145, 5), ("Bo", "Lima", 0, 0, 1)]
    t2 = [(r[0], r[1], float(r[2]), r[3]) for r in reports.top_students_by_average(f, s).collect()]
    assert t2 == [("Ada", 145, 80.0, 5), ("Bo", 0, 0.0, 1)]
    t3 = [(r[0], r[1], float(r[2]), r[3], r[4]) for r in reports.top_instructors_by_total(f, c).collect()]
    assert t3 == [("Kim", 4, 245.0, 150, 7)]
    assert [tuple(r) for r in reports.top_instructors_by_average(f, c).collect()] == \
        [("Kim", 2, 4, 49.0, 150), ("O'Neil", 1, 0, None, None)]


def test_instructor_reports(model):
    f, c = model["fact"], model["courses"]
    r3 = {r["course_name"]: (r["total_students"], float(r["avg_engagement_score"]), r["total_time_spent"],
                             r["activity_count"]) for r in reports.instructor_profile(f, c).collect()}
    assert r3 == {"SQL": (3, 58.333333, 115, 4), "Yoga": (2, 35.0, 35, 3)}
    r4 = {r["course_name"]: (r["total_students"], r["avg_engagement_score"], r["total_time_spent"])
          for r in reports.instructor_courses(f, c).collect()}
    assert r4["Tax"] == (0, None, None) and len(r4) == 3
    kpis = {r["instructor"]: r for r in reports.instructor_kpis(reports.instructor_courses(f, c)).collect()}
    assert kpis["Kim"]["total_courses"] == 2 and kpis["Kim"]["total_students"] == 5
    assert round(kpis["Kim"]["avg_score_skip_null"], 2) == 46.67


def test_student_reports(model):
    f, s, c, e = model["fact"], model["students"], model["courses"], model["fact_enrollment"]
    profile = reports.student_profile(s, e, c, f)
    assert profile.count() == 6
    assert profile.filter("student_id = 4").count() == 1
    engagement = reports.student_engagement(f, s, c)
    assert engagement.count() == 4
    status_all = {r["student_id"]: r["status"] for r in reports.student_status_all(profile).collect()}
    status_mode = {r["student_id"]: r["status"] for r in reports.student_status_mode(s, engagement).collect()}
    assert status_all[1] == "Active" and status_mode[1] == "Active"
    kpis = {r["student_id"]: (r["total_time"], r["total_activities"]) for r in reports.student_kpis(profile).collect()}
    assert kpis[1] == (95, 4) and kpis[4] == (0, 0)

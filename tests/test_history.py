"""Dimension history: the one-pass window build equals applying loads one by one."""

import datetime as dt

from pyspark.sql import functions as F

from learnlake.operators.history import literal_versions, scd2_merge, upsert_leaderboard, versions_from_loads
from learnlake.plans import silver
from learnlake.schemas import SILVER_STUDENTS

T = dt.datetime
TRACKED = ["name", "email", "signup_date", "location"]


def _loads():
    # Made-up student drops: load 2 moves student 1, repeats 2, gives 3 an email, omits 4, adds 5;
    # load 3 repeats 1's old town, blanks 2's email, and carries a NULL key twice.
    rows = [
        (1, "Ada", "a@x", "2024-01-02", "Oslo", "students_20240101000000.csv"),
        (2, "Bo", "b@x", "02-01-2024", "Lima", "students_20240101000000.csv"),
        (3, "Cy", None, None, "Pune", "students_20240101000000.csv"),
        (4, "Di", "d@x", "3/1/2024", "Rome", "students_20240101000000.csv"),
        (1, "Ada", "a@x", "2024-01-02", "Bergen", "students_20240201000000.csv"),
        (2, "Bo", "b@x", "02-01-2024", "Lima", "students_20240201000000.csv"),
        (3, "Cy", "c@x", None, "Pune", "students_20240201000000.csv"),
        (5, "Ed", "e@x", "2024-02-01", "Kyiv", "students_20240201000000.csv"),
        (1, "Ada", "a@x", "2024-01-02", "Oslo", "students_20240301000000.csv"),
        (2, "Bo", None, "02-01-2024", "Lima", "students_20240301000000.csv"),
        (None, "Nn", "n@x", None, None, "students_20240301000000.csv"),
        (None, "Nn", "n@x", None, None, "students_20240301000000.csv"),
        (3, "Cy", "c@x", None, "Pune", "students_20240301000000.csv"),
    ]
    return rows


def _bronze(spark):
    return spark.createDataFrame(_loads(), "student_id bigint, name string, email string, signup_date string, "
                                           "location string, filename string")


def _sequential(spark, bronze, insert_changed=True, null_safe=True):
    loads = silver.student_loads(bronze)
    files = [r["filename"] for r in loads.select("filename", "_stamp").distinct().orderBy("_stamp", "filename")
             .collect()]
    target = None
    for f in files:
        one = loads.filter(F.col("filename") == f)
        run_ts = one.select("_load_time").first()[0]
        src = one.select("student_id", *TRACKED)
        if target is None:
            target = src.withColumns({"start_date": F.lit(run_ts).cast("timestamp"),
                                      "end_date": F.lit(T(9999, 12, 31)).cast("timestamp"),
                                      "is_current": F.lit(True)}).select(*SILVER_STUDENTS.fieldNames())
        else:
            target = scd2_merge(target, src, "student_id", TRACKED, run_ts, insert_changed, null_safe)
        target = spark.createDataFrame(target.collect(), target.schema)
    return target


def _rows(df):
    return sorted([tuple(r) for r in df.select(*SILVER_STUDENTS.fieldNames()).collect()],
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_window_history_equals_sequential_merges(spark):
    bronze = _bronze(spark)
    assert _rows(silver.student_history(bronze)) == _rows(_sequential(spark, bronze))


def test_history_properties(spark):
    hist = silver.student_history(_bronze(spark))
    rows = hist.collect()
    current = [r for r in rows if r["is_current"]]
    assert len(current) == len({r["student_id"] for r in rows})
    by_key = {}
    for r in rows:
        by_key.setdefault(r["student_id"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["start_date"])
        for a, b in zip(versions, versions[1:]):
            assert a["end_date"] == b["start_date"]
    # Student 1 moved and moved back: three versions. Student 2 lost its email: two.
    assert len(by_key[1]) == 3 and len(by_key[2]) == 2 and len(by_key[3]) == 2


def test_reapplying_a_load_changes_nothing(spark):
    bronze = _bronze(spark)
    hist = silver.student_history(bronze)
    last = silver.student_loads(bronze).filter(F.col("filename") == "students_20240301000000.csv")
    again = scd2_merge(hist, last.select("student_id", *TRACKED), "student_id", TRACKED, T(2024, 4, 1))
    assert _rows(again) == _rows(hist)


def test_literal_replay_equals_sequential_literal_merges(spark):
    bronze = _bronze(spark)
    replayed = literal_versions(silver.student_loads(bronze), "student_id", TRACKED, ["_stamp", "filename"],
                                "_load_time")
    expected = _sequential(spark, bronze, insert_changed=False, null_safe=False)
    assert _rows(replayed) == _rows(expected)
    current = [r for r in replayed.collect() if r["is_current"]]
    # Student 1 was closed in load 2 without a new version and came back in load 3.
    assert sum(1 for r in current if r["student_id"] == 1) == 1
    # Student 3's NULL-to-value email change was not seen as a change.
    assert sum(1 for r in replayed.collect() if r["student_id"] == 3) == 1


def test_course_flag_history(spark):
    courses = spark.createDataFrame([
        (10, "SQL", "Data", "Kim", "2024-01-01", 60, "courses_20240101000000.csv"),
        (10, "SQL", "Data", "Lee", "2024-01-01", 60, "courses_20240201000000.csv"),
        (20, "Yoga", "Health", "Kim", "2024-06-01", 30, "courses_20240201000000.csv"),
    ], "course_id bigint, course_name string, category string, instructor string, launch_date string, "
       "course_duration int, filename string")
    rows = {(r["course_id"], r["instructor"]): r["is_current"] for r in silver.course_history(courses).collect()}
    assert rows == {(10, "Kim"): False, (10, "Lee"): True, (20, "Kim"): True}


def test_leaderboard_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0), (4, None)], "student_id bigint, total_watch_time double")
    fact = spark.createDataFrame([(2, 10), (2, 15), (3, 5)], "student_id bigint, total_time_spent bigint")
    got = {r["student_id"]: r["total_watch_time"] for r in upsert_leaderboard(target, fact).collect()}
    assert got == {1: 10.0, 2: 25.0, 3: 5.0, 4: None}


def test_versions_from_loads_generic(spark):
    loads = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "b", 3), (None, "x", 1), (None, "x", 2)],
                                  "k bigint, v string, seq int")
    out = sorted((r["k"], r["v"], r["is_current"]) for r in
                 versions_from_loads(loads, "k", ["v"], ["seq"]).collect() if r["k"] is not None)
    assert out == [(1, "a", False), (1, "b", True)]


def test_extending_history_with_new_loads_equals_building_it_whole(spark):
    from learnlake.operators.history import extend_history

    bronze = _bronze(spark)
    first = bronze.filter(F.col("filename") == "students_20240101000000.csv")
    rest = silver.student_loads(bronze).filter(F.col("filename") != "students_20240101000000.csv")
    extended = extend_history(silver.student_history(first), rest, "student_id", TRACKED, ["_stamp", "filename"],
                              "_load_time")
    assert _rows(extended) == _rows(silver.student_history(bronze))
    # Nothing new: the table stays as it is.
    unchanged = extend_history(silver.student_history(bronze), rest.limit(0), "student_id", TRACKED,
                               ["_stamp", "filename"], "_load_time")
    assert _rows(unchanged) == _rows(silver.student_history(bronze))

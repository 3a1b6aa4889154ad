"""Parsing and file-name rules on hand-written inputs."""

import datetime as dt

from learnlake.functions.dates import (ACTIVITY_TIMESTAMP_FORMATS, ENROLLMENT_DATE_FORMATS, SIGNUP_DATE_FORMATS,
                                       days_since, parse_date, parse_iso_date, parse_timestamp)
from learnlake.functions.files import classify_filename, load_stamp, path_basename, stamp_filename

D = dt.date
DATES = [
    ("2024-04-03", D(2024, 4, 3), D(2024, 4, 3)),
    ("03-04-2024", D(2024, 4, 3), D(2024, 4, 3)),
    ("03/04/2024", D(2024, 4, 3), D(2024, 4, 3)),
    ("3/4/2024", D(2024, 4, 3), None),
    ("3-4-2024", None, None),
    ("31-02-2024", None, None),
    ("04/13/2024", None, None),
    (" 2024-04-03", None, None),
    ("2024/04/03", None, None),
    ("2024-04-03\n", None, None),
    (None, None, None),
]

T = dt.datetime
TIMESTAMPS = [
    ("2024-04-03 09:05:07", T(2024, 4, 3, 9, 5, 7)),
    ("3-4-2024 09:05:07", T(2024, 4, 3, 9, 5, 7)),
    ("03-04-2024 09:05", T(2024, 4, 3, 9, 5)),
    ("3/4/2024 09:05", T(2024, 4, 3, 9, 5)),
    ("3/4/2024 09:05:07", None),
    ("2024-04-03 09:05", None),
    ("2024-04-03T09:05:07", None),
    ("3-4-2024 9:05", None),
    ("2024-04-03 25:00:00", None),
    ("2024-04-03 09:05:07 ", None),
    (None, None),
]


def test_signup_and_enrollment_dates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "s string")
    out = df.select("s", parse_date("s", SIGNUP_DATE_FORMATS).alias("signup"),
                    parse_date("s", ENROLLMENT_DATE_FORMATS).alias("enrollment")).collect()
    got = {r["s"]: (r["signup"], r["enrollment"]) for r in out}
    for text, signup, enrollment in DATES:
        assert got[text] == (signup, enrollment), text


def test_launch_dates(spark):
    df = spark.createDataFrame([("2024-05-01",), ("05/01/2024",), ("2024-02-30",)], "s string")
    got = {r["s"]: r["p"] for r in df.select("s", parse_iso_date("s").alias("p")).collect()}
    assert got == {"2024-05-01": D(2024, 5, 1), "05/01/2024": None, "2024-02-30": None}


def test_activity_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMPS], "s string")
    got = {r["s"]: r["p"] for r in df.select("s", parse_timestamp("s", ACTIVITY_TIMESTAMP_FORMATS).alias("p")).collect()}
    for text, expected in TIMESTAMPS:
        assert got[text] == expected, text


def test_days_since_uses_utc_dates(spark):
    df = spark.createDataFrame([(T(2024, 6, 15, 23, 59),), (T(2025, 7, 3, 0, 0),), (None,)], "ts timestamp")
    got = [r["d"] for r in df.select(days_since("ts", D(2025, 6, 15)).alias("d")).collect()]
    assert got == [365, -18, None]


def test_routing_rules(spark):
    # File names made up for the test.
    names = {"student_learning.csv": "learning", "student_enrollments.csv": "student",
             "course_enroll.csv": "course", "enrollments.csv": "enrollment", "notes.csv": "trash",
             "Students.csv": "trash", "LEARNING_a.CSV": "trash", "a_learning.csv.tmp": "learning"}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["c"] for r in df.select("n", classify_filename("n").alias("c")).collect()}
    assert got == names


def test_stamped_names(spark):
    run = T(2025, 6, 15, 10, 3, 0)
    df = spark.createDataFrame([("courses.csv",), ("b.CSV",), ("x.csv.csv",)], "n string")
    got = [r["s"] for r in df.select(stamp_filename("n", run).alias("s")).collect()]
    assert got == ["courses_20250615100300.csv", "b.CSV_20250615100300.csv", "x_20250615100300.csv"]


def test_stamp_and_basename(spark):
    df = spark.createDataFrame([("bronze/learning/a_20240101000000.csv",), ("plain.csv",)], "p string")
    got = df.select(path_basename("p").alias("b"), load_stamp(path_basename("p")).alias("s")).collect()
    assert [(r["b"], r["s"]) for r in got] == [("a_20240101000000.csv", "20240101000000"), ("plain.csv", "")]


def test_instants_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from learnlake.functions.files import load_time

    df = spark.createDataFrame([("3-4-2024 09:05:07", "a_20240403090507.csv")], "s string, f string")
    expected = int(T(2024, 4, 3, 9, 5, 7, tzinfo=dt.timezone.utc).timestamp())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(F.unix_seconds(parse_timestamp("s", ACTIVITY_TIMESTAMP_FORMATS)).alias("p"),
                        F.unix_seconds(load_time("f")).alias("l")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["p"] == expected and row["l"] == expected

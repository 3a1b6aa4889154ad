"""Building blocks on small frames made up for the test."""

import tempfile

from pyspark.sql import functions as F

from learnlake.functions.numbers import kpi_number
from learnlake.operators import cleaning, joins, metrics
from learnlake.operators.dedupe import distinct_history, latest_rows, pick_one
from learnlake.sources.tables import initial_load, publish_tables, read_folder, register_tables


def test_projection_and_filters(spark):
    df = spark.createDataFrame([(1, "a", True), (2, None, None), (None, "c", False)],
                               "id bigint, name string, is_current boolean")
    assert [r["id"] for r in cleaning.lookup(df, id=1).collect()] == [1]
    assert [r["id"] for r in cleaning.current_rows(df).collect()] == [1]
    assert sorted(r["id"] for r in cleaning.require_key(df, "id").collect()) == [1, 2]


def test_defaults_validity_and_conform(spark):
    df = spark.createDataFrame([(None, None), (0, " Video")], "duration_min int, activity_type string")
    assert [tuple(r) for r in cleaning.fill_defaults(df).collect()] == [(0, "unknown"), (0, " Video")]
    conformed = cleaning.conform(df, spark.createDataFrame([], "activity_type string, duration_min bigint").schema)
    assert conformed.dtypes == [("activity_type", "string"), ("duration_min", "bigint")]


def test_star_and_outer_joins(spark):
    fact = spark.createDataFrame([(1, 10, 5), (9, 10, 1), (1, 30, 2)], "student_id bigint, course_id bigint, m int")
    students = spark.createDataFrame([(1, "Ada"), (2, "Bo")], "student_id bigint, name string")
    courses = spark.createDataFrame([(10, "SQL"), (20, "Yoga")], "course_id bigint, course_name string")
    star = joins.star_join(fact, (students, "student_id"), (courses, "course_id"))
    assert [(r["name"], r["course_name"]) for r in star.collect()] == [("Ada", "SQL")]
    # Enrollment keys arriving as text are cast to integers before joining.
    enrollments = spark.createDataFrame([("1", "10", 100)], "student_id string, course_id string, enrollment_id int")
    out = joins.students_with_enrollments(students, enrollments, courses, fact).collect()
    assert sorted((r["student_id"], r["course_name"], r["m"]) for r in out) == [(1, "SQL", 5), (2, None, None)]


def test_file_joins_and_longest_courses(spark):
    manifest = spark.createDataFrame([("a.csv",), ("b.csv",)], "filename string")
    ledger = spark.createDataFrame([("a.csv",), ("a.csv",), ("gone.csv",)], "filename string")
    assert [r[0] for r in joins.new_files(manifest, ledger).collect()] == ["b.csv"]
    rows = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "b.csv")], "k int, filename string")
    assert sorted(r["k"] for r in joins.rows_of_files(rows, joins.new_files(manifest, ledger)).collect()) == [2, 3]
    courses = spark.createDataFrame([(1, "x", 90), (2, "y", 90), (3, "z", None), (4, "w", 30)],
                                    "course_id bigint, course_name string, course_duration int")
    assert sorted(r["course_id"] for r in joins.longest_courses(courses).collect()) == [1, 2]


def test_counts_and_histories(spark):
    courses = spark.createDataFrame([(1, "Data", "Kim"), (2, "Data", " Kim"), (3, None, "Kim")],
                                    "course_id bigint, category string, instructor string")
    assert sorted(map(tuple, metrics.courses_per_category(courses).collect()), key=str) == \
        sorted([("Data", 2), (None, 1)], key=str)
    assert [tuple(r) for r in metrics.courses_per_instructor(courses).collect()] == [("Kim", 2), (" Kim", 1)]
    counts = metrics.row_counts({"a": courses, "b": courses.limit(0)})
    assert sorted(map(tuple, counts.collect())) == [("a", 3), ("b", 0)]
    acts = spark.createDataFrame([(2, 10, "x"), (2, 10, "x"), (2, None, None), (3, 10, "x")],
                                 "student_id bigint, course_id bigint, t string")
    assert distinct_history(acts, 2, ["course_id", "t"]).count() == 2


def test_survivor_orders(spark):
    rows = spark.createDataFrame([(1, "b", "s_20240101000000.csv"), (1, "a", "s_20240201000000.csv"),
                                  (None, "z", "s_20240101000000.csv"), (None, "y", "s_20240101000000.csv")],
                                 "student_id bigint, name string, filename string")
    latest = {r["student_id"]: r["name"] for r in latest_rows(rows, "student_id", ["name"]).collect()}
    assert latest == {1: "a", None: "z"}
    lowest = {r["student_id"]: r["name"] for r in pick_one(rows, ["student_id"], [F.col("name")]).collect()}
    assert lowest == {1: "a", None: "y"}


def test_tables_register_publish_and_initial_load(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    assert initial_load(df, f"{root}/t") and not initial_load(df, f"{root}/t")
    register_tables(spark, {"t_from_folder": f"{root}/t", "t_from_frame": df})
    assert spark.sql("SELECT count(*) FROM t_from_folder JOIN t_from_frame USING (k)").first()[0] == 1
    written = publish_tables({"dim": df}, f"{root}/serving")
    publish_tables({"dim": df}, f"{root}/serving")
    assert read_folder(spark, written["dim"]).count() == 1


def test_kpi_numbers(spark):
    df = spark.createDataFrame([(46.666666,), (2.5,), (None,)], "v double")
    got = [(r["total"], float(r["mean"]) if r["mean"] is not None else None)
           for r in df.select(kpi_number("v").alias("total"), kpi_number("v", 2).alias("mean")).collect()]
    assert got == [(46, 46.67), (2, 2.5), (None, None)]

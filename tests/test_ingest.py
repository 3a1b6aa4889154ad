"""Incremental loads: reruns, retries after a failure between data and ledger, skipped pairs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from learnlake.plans import ingest
from learnlake.sources.tables import read_folder, write_batch
from learnlake.plans import silver

RUN = dt.datetime(2025, 7, 1)
ACT = ("log_id bigint, student_id bigint, course_id bigint, activity_type string, timestamp string, "
       "duration_min int, filename string")


def _acts(spark, rows):
    return spark.createDataFrame(rows, ACT)


def _load1(spark):
    # Activity rows made up for the test: a repeat within a file, NULL key, type and timestamp.
    return _acts(spark, [
        (1, 1, 10, "video", "2024-01-01 10:00:00", 5, "a_20240101000000.csv"),
        (2, 1, 10, "video", "2024-01-01 10:00:00", 5, "a_20240101000000.csv"),
        (3, 2, 10, None, "1-1-2024 10:00", None, "a_20240101000000.csv"),
        (4, None, 10, "quiz", None, 3, "b_20240102000000.csv"),
    ])


def _load2(spark):
    return _acts(spark, [
        (9, 1, 10, "video", "2024-01-01 10:00:00", 5, "c_20240103000000.csv"),
        (10, 3, 20, "lab", "2024-01-03 08:00:00", 7, "c_20240103000000.csv"),
    ])


def test_activity_runs_continue_ids_and_rerun_is_a_no_op(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    table, ledger = f"{root}/table", f"{root}/ledger"
    first = ingest.run_activity_increment(spark, _load1(spark), table, ledger, RUN)
    assert sorted(r["log_id"] for r in first.collect()) == [1, 2, 3]
    again = ingest.run_activity_increment(spark, _load1(spark), table, ledger, RUN)
    assert again.count() == 0
    assert read_folder(spark, table).count() == 3 and read_folder(spark, ledger).count() == 2
    bronze = _load1(spark).unionByName(_load2(spark))
    second = ingest.run_activity_increment(spark, bronze, table, ledger, RUN)
    # The event repeated in a later file stays; ids continue after 3.
    assert sorted(r["log_id"] for r in second.collect()) == [4, 5]
    counts = {r["filename"]: r["records_processed"] for r in read_folder(spark, ledger).collect()}
    assert counts == {"a_20240101000000.csv": 2, "b_20240102000000.csv": 1, "c_20240103000000.csv": 2}


def test_retry_after_failure_between_data_and_ledger(spark):
    clean_root, failed_root = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="failed-")
    bronze = _load1(spark)
    clean = ingest.run_activity_increment(spark, bronze, f"{clean_root}/t", f"{clean_root}/l", RUN)
    # The failed run wrote its data partition (with different ids) but never its ledger rows.
    partial = silver.silver_activities(bronze, start_after=40).withColumn("batch_id", F.lit(0))
    write_batch(partial, f"{failed_root}/t")
    retried = ingest.run_activity_increment(spark, bronze, f"{failed_root}/t", f"{failed_root}/l", RUN)
    assert sorted(map(tuple, retried.collect())) == sorted(map(tuple, clean.collect()))
    assert read_folder(spark, f"{failed_root}/t").count() == 3


def test_enrollment_pair_in_two_loads_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="enr-")
    schema = "enrollment_id bigint, student_id bigint, course_id bigint, enrollment_date string, filename string"
    first = spark.createDataFrame([(5, 1, 10, "2024-01-01", "e_20240101000000.csv"),
                                   (None, None, 10, "2024-01-01", "e_20240101000000.csv")], schema)
    second = spark.createDataFrame([(3, 1, 10, "2024-02-01", "e_20240201000000.csv"),
                                    (7, None, 10, "2024-02-01", "e_20240201000000.csv")], schema)
    ingest.run_enrollment_increment(spark, first, f"{root}/t", f"{root}/l", RUN)
    added = ingest.run_enrollment_increment(spark, first.unionByName(second), f"{root}/t", f"{root}/l", RUN)
    assert added.count() == 0
    ledger = {r["filename"]: r["records_processed"] for r in read_folder(spark, f"{root}/l").collect()}
    assert ledger == {"e_20240101000000.csv": 2, "e_20240201000000.csv": 0}
    stored = read_folder(spark, f"{root}/t").collect()
    assert sorted((r["enrollment_id"] or 0) for r in stored) == [0, 5]


def test_pending_files_ignore_ledgered_names_missing_from_bronze(spark):
    bronze = _load1(spark)
    ledger = spark.createDataFrame([("a_20240101000000.csv", "learning"), ("a_20240101000000.csv", "learning"),
                                    ("gone.csv", "learning"), ("b_20240102000000.csv", "enrollment")],
                                   "filename string, ledger string")
    assert [r["filename"] for r in ingest.pending_files(bronze, ledger, "learning").collect()] == \
        ["b_20240102000000.csv"]
    assert ingest.pending_rows(bronze, ledger, "learning").count() == 1


def test_dimension_increments_apply_new_loads_once(spark):
    from learnlake.plans.ingest import run_dimension_increment

    root = tempfile.mkdtemp(prefix="dim-")
    schema = "student_id bigint, name string, email string, signup_date string, location string, filename string"
    # Made-up student drops in two loads.
    first = spark.createDataFrame([(1, "Ada", "a@x", "2024-01-02", "Oslo", "s_20240101000000.csv"),
                                   (2, "Bo", "b@x", None, "Lima", "s_20240101000000.csv")], schema)
    second = spark.createDataFrame([(1, "Ada", "a@x", "2024-01-02", "Bergen", "s_20240201000000.csv"),
                                    (3, "Cy", None, None, "Pune", "s_20240201000000.csv")], schema)
    run_dimension_increment(spark, first, f"{root}/t", f"{root}/l", "student", RUN)
    both = first.unionByName(second)
    state = run_dimension_increment(spark, both, f"{root}/t", f"{root}/l", "student", RUN)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(state) == rows(silver.student_history(both).select(*state.columns))
    again = run_dimension_increment(spark, both, f"{root}/t", f"{root}/l", "student", RUN)
    assert rows(again) == rows(state)
    assert read_folder(spark, f"{root}/l").count() == 2


def test_a_failed_write_does_not_count_as_a_table(spark):
    import os

    from learnlake.sources.tables import folder_exists, initial_load

    root = tempfile.mkdtemp(prefix="partial-")
    os.makedirs(os.path.join(root, "t", "_temporary", "0"))
    assert not folder_exists(spark, f"{root}/t")
    assert initial_load(spark.range(3), f"{root}/t")
    assert folder_exists(spark, f"{root}/t") and spark.read.parquet(f"{root}/t").count() == 3
    assert not initial_load(spark.range(5), f"{root}/t")


def test_next_run_takes_its_first_id_from_the_ledger(spark):
    from learnlake.plans.ingest import LAST_ID, last_stored_id

    root = tempfile.mkdtemp(prefix="lastid-")
    ingest.run_activity_increment(spark, _load1(spark), f"{root}/t", f"{root}/l", RUN)
    ledger = read_folder(spark, f"{root}/l", merge_schema=True)
    assert {r[LAST_ID] for r in ledger.collect()} == {3}
    # The table is not needed once the ledger records the last id.
    assert last_stored_id(spark, ledger, None, 1) == 3
    # A ledger written without the column falls back to that batch's partition of the table.
    older = ledger.drop(LAST_ID)
    assert last_stored_id(spark, older, read_folder(spark, f"{root}/t"), 1) == 3


def test_a_file_that_arrives_during_a_run_is_loaded_by_the_next(spark, tmp_path):
    from learnlake.sources.manifest import file_manifest

    header = "log_id,student_id,course_id,activity_type,timestamp,duration_min\n"
    folder, table, ledger = (str(tmp_path / n) for n in ("learning", "t", "l"))
    (tmp_path / "learning").mkdir()
    # Made-up activity drops.
    (tmp_path / "learning" / "a_20240101000000.csv").write_text(header + "1,1,10,video,2024-01-02 10:00:00,5\n")
    listed = file_manifest(spark, folder, glob="*.csv")
    (tmp_path / "learning" / "b_20240102000000.csv").write_text(header + "1,2,10,quiz,2024-01-02 10:00:00,5\n")
    assert [r.student_id for r in ingest.run_activity_folder(spark, folder, table, ledger, RUN, listed).collect()] == [1]
    assert [r.student_id for r in ingest.run_activity_folder(spark, folder, table, ledger, RUN).collect()] == [2]
    assert ingest.run_activity_folder(spark, folder, table, ledger, RUN).count() == 0
    assert {r.filename: r.records_processed for r in read_folder(spark, ledger).collect()} == {
        "a_20240101000000.csv": 1, "b_20240102000000.csv": 1}


def test_dimension_files_may_arrive_in_any_order(spark, tmp_path):
    """After every run the table equals the history of the files so far; a run sees the rows of its own files only."""
    import random

    schema = "student_id bigint, name string, email string, signup_date string, location string, filename string"
    rng = random.Random(5)
    # Made-up student drops: values change and change back, keys come and go.
    loads = [[(rng.choice([None, 1, 2, 3]), rng.choice(["Ada", None]), None, "2024-01-02", rng.choice(["Oslo", "Lima"]),
               f"s_202401{day:02}000000.csv") for _ in range(3)] for day in range(1, 8)]
    for n in range(3):
        order, arrived = rng.sample(range(7), 7), []
        for run in (order[:1], order[1:4], order[4:], order[2:3]):
            rows = [row for k in run for row in loads[k]]
            arrived += [row for row in rows if row not in arrived]
            state = ingest.run_dimension_increment(spark, spark.createDataFrame(rows, schema), f"{tmp_path}/t{n}",
                                                   f"{tmp_path}/l{n}", "student", RUN)
            expected = silver.student_history(spark.createDataFrame(arrived, schema)).select(*state.columns)
            assert sorted(map(tuple, state.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_a_late_course_file_keeps_one_current_row(spark, tmp_path):
    schema = ("course_id bigint, course_name string, category string, instructor string, launch_date string, "
              "course_duration int, filename string")
    # Made-up catalogue: the second file arrives last and changes the past only.
    loads = [[(1, "Art", "a", teacher, "2024-01-01", 5, f"c_2024010{day}000000.csv")] for day, teacher in
             ((1, "Ann"), (3, "Ann"), (2, "Bob"))]
    for rows in loads:
        state = ingest.run_dimension_increment(spark, spark.createDataFrame(rows, schema), f"{tmp_path}/t", f"{tmp_path}/l",
                                               "course", RUN)
    assert sorted((r.instructor, r.is_current) for r in state.collect()) == [("Ann", False), ("Ann", True), ("Bob", False)]


def test_refreshing_a_lake_again_changes_nothing(spark, small_dir, tmp_path):
    from learnlake.jobs.ingest import refresh_medallion

    tables = ["silver/students", "silver/courses", "silver/enrollments", "silver/activities", "ledger/students",
              "ledger/courses", "ledger/enrollments", "ledger/activities", "gold/fact_engagement_summary"]

    def contents():
        return {t: sorted(map(str, read_folder(spark, f"{tmp_path}/{t}").collect())) for t in tables}
    refresh_medallion(spark, small_dir, str(tmp_path))
    before = contents()
    refresh_medallion(spark, small_dir, str(tmp_path))
    assert contents() == before


def test_landed_files_are_read_by_their_own_header(spark, small_dir):
    import csv

    from learnlake.jobs.ingest import landed_activities, load_landed_activities

    # Made-up export lines: an extra column, quotes, numbers that are none, blank lines.
    files = spark.createDataFrame([
        ("a_1.csv", ["log_id,student_id,course_id,activity_type,timestamp,duration_min,device",
                     '1, 2,3,"vi\\"d,eo",,5 min,phone', None, "  ", "x9,4,5,,2024-01-02 10:00:00"]),
        ("b_1.csv", ["student_id,log_id", "7,8"]), ("c_1.csv", ["log_id"]), ("d_1.csv", []), ("e_1.csv", None)],
        "filename string, lines array<string>")
    columns = ["filename", "log_id", "student_id", "course_id", "activity_type", "timestamp", "duration_min", "device"]
    assert sorted(map(tuple, landed_activities(files).select(columns).collect()), key=str) == sorted([
        ("a_1.csv", 1, None, 3, 'vi"d,eo', None, None, "phone"),
        ("a_1.csv", None, 4, 5, None, "2024-01-02 10:00:00", None, None),
        ("b_1.csv", 8, 7, None, None, None, None, None)], key=str)

    waiting = spark.read.parquet(f"{small_dir}/landing_files.parquet").where("file_name like '%learning%'").join(
        spark.read.parquet(f"{small_dir}/landing_contents.parquet"), "file_path").collect()
    events = {}
    for r in waiting:
        for fields in csv.reader([x for x in r.lines[1:] if x and x.strip()], escapechar="\\"):
            row = {k: v or None for k, v in zip(next(csv.reader(r.lines[:1])), fields)}
            whole = lambda name: int(row[name]) if (row.get(name) or "x").lstrip("-").isdigit() else None
            key = (r.file_name.replace(".csv", ""), whole("student_id"), whole("course_id"), row.get("activity_type"),
                   row.get("timestamp"), whole("duration_min"))
            events[key] = min(filter(None, (events.get(key), row.get("device"))), default=None)
    got = load_landed_activities(spark, small_dir)
    assert got.columns == ["log_id", "student_id", "course_id", "activity_type", "timestamp", "duration_min", "filename", "device"]
    rows = got.collect()
    assert sorted(r.log_id for r in rows) == list(range(1, len(events) + 1))
    assert sorted((str(r.student_id), str(r.course_id), r.duration_min, str(r.device)) for r in rows) == sorted(
        (str(k[1]), str(k[2]), k[5] or 0, str(d)) for k, d in events.items())

"""Files read by their own header, in parts, and folders listed by tasks.  All drops are made up for the test."""

import datetime as dt
import os

import pytest

from learnlake.plans import ingest
from learnlake.sources.storage import list_files, read_lines, read_part

RUN = dt.datetime(2025, 7, 1)
DROPS = {
    "a_20240101000000.csv": "log_id,course_id,student_id,activity_type,timestamp,duration_min\n1,10,7,video,2024-01-02 10:00:00,5\n",
    "b 1+2%_20240102000000.csv": "﻿device,duration_min,timestamp,student_id,activity_type,log_id,course_id\r\n"
                                 'web,6 min,,8,"qu\\"i,z",2,11\r\n  \r\nweb,7',
    "c_20240103000000.csv": "log_id,student_id\n3,9\n", "d_20240104000000.csv": "log_id\n", "e_20240105000000.csv": "",
}
WANTED = [(1, 7, 10, "video", "2024-01-02 10:00:00", 5), (2, 8, 11, 'qu"i,z', None, None), (3, 9, None, None, None, None),
          (None, None, None, None, None, 7)]


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, body in DROPS.items():
        (tmp_path / "in" / name).write_bytes(body.encode())
    return str(tmp_path / "in")


def listed(spark, folder):
    return list_files(spark, folder).selectExpr("file_path as path", "file_name as filename", "file_size")


def test_a_load_from_a_folder_keeps_students_and_courses_apart(spark, folder, tmp_path):
    stored = ingest.run_activity_folder(spark, folder, f"{tmp_path}/t", f"{tmp_path}/l", RUN).collect()
    assert {(r.student_id, r.course_id) for r in stored} == {(7, 10), (8, 11), (9, None), (None, None)}
    assert ingest.run_activity_folder(spark, folder, f"{tmp_path}/t", f"{tmp_path}/l", RUN).count() == 0


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parts_of_a_file_hold_each_line_once(spark, tmp_path, end):
    lines = [f"{k}" * (k % 11) for k in range(400)]
    body = end.join(["the header", *lines]) + end
    path = str(tmp_path / "long.csv")
    with open(path, "wb") as f:
        f.write(body.encode())
    for size in (1, 7, 64, 1000, 10**6):
        found = [x for start in range(0, len(body), size) for block in read_part(path, start, size) for x in block]
        assert found == lines, size
    files = spark.createDataFrame([(path, "long.csv", len(body))], "path string, filename string, file_size long")
    assert sorted(r.line for r in read_lines(files, part_bytes=50).collect()) == sorted(lines)


def test_landed_files_without_lines_give_no_rows(spark, tmp_path):
    from learnlake.jobs.ingest import landed_activities

    files = [("empty.csv", []), ("header.csv", ["log_id,student_id"]), ("rows.csv", ["log_id,student_id", "1,7"])]
    spark.createDataFrame(files, "filename string, lines array<string>").write.parquet(f"{tmp_path}/landed")
    rows = landed_activities(spark.read.parquet(f"{tmp_path}/landed")).collect()
    assert [(r.filename, r.log_id, r.student_id) for r in rows] == [("rows.csv", 1, 7)]

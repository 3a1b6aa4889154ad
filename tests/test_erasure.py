"""A lake without erased students equals one that never had them."""

import os

import pytest
from pyspark.sql import functions as F

from learnlake.jobs import erasure
from learnlake.jobs.context import Layers
from learnlake.plans import silver


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_as_if_they_had_never_arrived(spark, data_root, tmp_path, folder):
    source = Layers(spark, os.path.join(data_root, folder))
    full, rest, never = (str(tmp_path / name) for name in ("full", "rest", "never"))
    raw = {name: source.table(name) for name in erasure.RAW_TABLES}
    erasure.store(raw | erasure.derived_tables(source), full)
    erased = F.col("student_id") % 3 == 0
    erasure.write_without(spark, full, rest, erased)
    erasure.store({name: df.where(erased.isNull() | ~erased) for name, df in raw.items()}, never)
    expected = erasure.derived_tables(Layers(spark, never))
    for name, df in (erasure.stored(spark, never, list(raw)) | expected).items():
        left = erasure.stored(spark, rest, [name])[name]
        assert rows(left) == rows(df), name
        assert left.where(erased).isEmpty()


def test_report_and_what_stays_on_disk(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "new_run_dir", lambda _, name: str(tmp_path / name))
    report = {r.table_name: r for r in erasure.erase_students(spark, small_dir).collect()}
    students = Layers(spark, small_dir).bronze("students")
    assert report["bronze_students"].erased_rows == students.where("student_id % 50 = 0").count() > 0
    assert report["bronze_students"].remaining_rows == students.where("student_id % 50 <> 0 or student_id is null").count()
    assert len(report) == 10
    assert os.listdir(tmp_path / "erasure") == ["rest"]


def test_unknown_students_and_erasing_again(spark, small_dir, tmp_path):
    assert all(r.erased_rows == 0 for r in erasure.erase_students(spark, small_dir, [-12345]).collect())
    erasure.store({name: df.where("student_id % 50 <> 0") for name, df in
                   ((name, Layers(spark, small_dir).table(name)) for name in erasure.RAW_TABLES)}, str(tmp_path / "left"))
    assert all(r.erased_rows == 0 for r in erasure.erase_students(spark, str(tmp_path / "left")).collect())


def test_activities_are_cleaned_once(spark, small_dir, monkeypatch):
    """Gold tables and the lake without the students are made from the stored activities."""
    cleaned, clean = [], silver.activity_events
    monkeypatch.setattr(silver, "activity_events", lambda df: cleaned.append(df) or clean(df))
    assert erasure.erase_students(spark, small_dir).count() == 10
    assert len(cleaned) == 1

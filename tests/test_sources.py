"""Readers and writers: fixed-schema CSV, fully quoted CSV, manifests, variant views."""

import glob
import os
import re
import tempfile

from pyspark.sql import functions as F
from learnlake.sources import tables
from learnlake.sources.lake import external_table, typed_view
from learnlake.sources.manifest import file_manifest
from learnlake.sources.tables import read_folder, register_lasting, rewrite_batches, write_batch

QUOTED_LINE = re.compile(r'^"(?:[^"\\]|\\.)*"(?:,"(?:[^"\\]|\\.)*")*$')


def test_manifest_lists_files_without_reading_them(spark):
    root = tempfile.mkdtemp(prefix="manifest-")
    for folder, name, body in [("learning", "a.csv", "x\n1\n"), ("students", "b.csv", "y\n"), ("students", "c.txt", "")]:
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, name), "w") as fh:
            fh.write(body)
    df = file_manifest(spark, f"file://{root}", glob="*.csv")
    assert "content" not in df.columns
    assert sorted((r["filename"], r["folder"], r["file_size"]) for r in df.collect()) == \
        [("a.csv", "learning", 4), ("b.csv", "students", 2)]


def test_variant_view_reads_fields_by_name(spark):
    root = tempfile.mkdtemp(prefix="variant-")
    rows = spark.createDataFrame([(1, 2, 3, "video", None, 5, "f.csv"), (None, 2, 3, "quiz", None, 1, "f.csv")],
                                 "log_id bigint, student_id bigint, course_id bigint, activity_type string, "
                                 "timestamp timestamp, duration_min int, filename string")
    rows.write.parquet(f"file://{root}/t")
    out = typed_view(external_table(spark, f"file://{root}/t")).collect()
    assert [(r["log_id"], r["activity_type"], r["activity_timestamp"], float(r["duration_min"])) for r in out] == \
        [(1, "video", None, 5.0)]


def test_variant_view_has_the_columns_of_all_files_in_either_order(spark, tmp_path):
    old, new = spark.range(1).select("id"), spark.range(1, 2).selectExpr("id", "'web' as device")
    for n, order in enumerate(((old, new), (new, old))):
        for part in order:
            part.write.mode("append").parquet(f"{tmp_path}/{n}")
        view = typed_view(external_table(spark, f"{tmp_path}/{n}"), [("id", "id", "bigint"), ("device", "device", "string")], "id")
        assert sorted(map(tuple, view.collect())) == [(0, None), (1, "web")]


def test_lasting_names_show_later_loads_to_other_sessions(spark, tmp_path):
    def store(name, batch, rows):
        write_batch(spark.range(rows).selectExpr("id", f"{batch} as batch_id"), f"{tmp_path}/it's {name}")

    places = {name: f"{tmp_path}/it's {name}" for name in ("facts", "people")}
    for batch, rows in enumerate((3, 5)):
        for name in places:
            store(name, batch, rows)
        register_lasting(spark, places, "lasting", snapshots=["people"])
        register_lasting(spark, places, "lasting", snapshots=["people"])
        other = spark.newSession()
        assert (other.table("lasting.facts").count(), other.table("lasting.people").count()) == ((3, 3), (8, 5))[batch]


def test_batches_that_lose_rows_are_rewritten_one_by_one(spark, tmp_path, monkeypatch):
    """Each write has one constant batch number, so no task sorts its rows by batch."""
    path = f"{tmp_path}/t"
    rows = [("a", 1, 0), ("b", 2, 0), (None, 3, 0), ("a", 4, 1), ("b", 5, 1), ("b", 5, 1), ("a", 6, 2), ("b", 7, 3)]
    write_batch(spark.createDataFrame(rows, "filename string, n int, batch_id int"), path)
    written, write = [], tables.write_batch
    monkeypatch.setattr(tables, "write_batch", lambda df, *place: written.append(df.schema["batch_id"].nullable) or write(df, *place))
    rewrite_batches(spark, path, F.col("filename") == "a", spark.createDataFrame([("c", 8)], "filename string, n int"))
    assert written == [False, False]
    left = read_folder(spark, path).select("filename", "n", "batch_id").collect()
    assert sorted(map(tuple, left), key=str) == sorted([("b", 2, 0), (None, 3, 0), ("c", 8, 0), ("b", 5, 1), ("b", 5, 1), ("b", 7, 3)], key=str)
    assert tables.last_batch(spark, path) == 3 and os.path.isdir(f"{path}/batch_id=2")
    rewrite_batches(spark, path, F.col("filename") == "unknown")
    assert written == [False, False] and read_folder(spark, path).count() == 6


def test_rows_can_join_a_batch_that_is_left_empty(spark, tmp_path):
    write_batch(spark.createDataFrame([("a", 1, 0)], "filename string, n int, batch_id int"), f"{tmp_path}/t")
    rewrite_batches(spark, f"{tmp_path}/t", F.col("filename") == "a", spark.createDataFrame([("c", 8)], "filename string, n int"))
    assert [tuple(r) for r in read_folder(spark, f"{tmp_path}/t").collect()] == [("c", 8, 0)]

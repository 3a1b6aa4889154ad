"""Incremental ingestion: which files are new, which rows they carry, and the ledger they leave.

A file is identified by its stamped name.  New files are an anti join of the file list against the
ledger and their rows a semi join, so neither list ever travels through the driver.  A run stores
its rows as one ``batch_id`` partition (dynamic overwrite) before appending its ledger rows, so a
retry after a failure between the two writes rewrites the same partition with the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from learnlake.functions.dates import utc_timestamp
from learnlake.operators.history import SEEN_IN, splice_loads
from learnlake.operators.joins import new_files, rows_of_files
from learnlake.plans import silver
from learnlake.schemas import LEDGER, RAW_ACTIVITIES, SILVER_ACTIVITIES, SILVER_COURSES, SILVER_ENROLLMENTS, SILVER_STUDENTS
from learnlake.sources.csv import read_listed
from learnlake.sources.manifest import file_manifest
from learnlake.sources.tables import folder_exists, last_batch, read_folder, stored_list, write_batch

# Bronze folder of each ledger's files.
LEDGER_FOLDERS = {"learning": "bronze/learning/", "enrollment": "bronze/enrollment/", "student": "bronze/students/",
                  "course": "bronze/courses/"}


def ledger_names(ledger: DataFrame, name: str) -> DataFrame:
    """Distinct file names a ledger records (a name recorded twice counts once)."""
    return ledger.filter(F.col("ledger") == F.lit(name)).select("filename").distinct()


def bronze_files(bronze: DataFrame) -> DataFrame:
    return bronze.select("filename").distinct()


def pending_files(bronze: DataFrame, ledger: DataFrame, name: str, files: DataFrame | None = None) -> DataFrame:
    """Files present in bronze and missing from the ledger.

    ``files`` (a manifest with ``filename``) lists the bronze files when they are known from storage,
    so files that hold no rows, such as a header-only CSV, are pending too.
    """
    listed = files.select("filename").distinct() if files is not None else bronze_files(bronze)
    return new_files(listed, ledger_names(ledger, name))


def ledgered_files(bronze: DataFrame, ledger: DataFrame, name: str) -> DataFrame:
    """Files present in bronze that the ledger records; ledgered names absent from bronze drop."""
    return bronze_files(bronze).join(ledger_names(ledger, name), "filename", "left_semi")


def pending_rows(bronze: DataFrame, ledger: DataFrame, name: str) -> DataFrame:
    """Bronze rows of files not ledgered yet, repeats kept."""
    return rows_of_files(bronze, pending_files(bronze, ledger, name))


def stored_rows(bronze: DataFrame, ledger: DataFrame, name: str) -> DataFrame:
    """Bronze rows of files the ledger records."""
    return rows_of_files(bronze, ledgered_files(bronze, ledger, name))


def ledger_rows(stored: DataFrame, files: DataFrame, ledger: str, run_ts: dt.datetime,
                sizes: DataFrame | None = None) -> DataFrame:
    """One ledger row per listed file with the rows stored from it (0 when all collapsed).

    ``sizes`` (filename, file_size) gives real byte sizes when the files were read from storage.
    """
    counts = stored.groupBy("filename").agg(F.count(F.lit(1)).alias("_n"))
    out = files.select("filename").join(counts, "filename", "left")
    if sizes is not None:
        out = out.join(sizes.select("filename", "file_size"), "filename", "left")
    else:
        out = out.withColumn("file_size", F.lit(None).cast("long"))
    return out.select(
        "filename",
        F.concat(F.lit(LEDGER_FOLDERS.get(ledger, "")), F.col("filename")).alias("input_file"),
        utc_timestamp(run_ts).alias("processed_at"),
        F.col("file_size").cast("long").alias("file_size"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("records_processed"),
        F.lit(ledger).alias("ledger"),
    )


def ledger_columns() -> list[str]:
    return [*LEDGER.fieldNames(), "ledger"]


# Ledger column holding the last id an activity run assigned (the same on every row of the run).
LAST_ID = "last_log_id"


def _batch_state(spark, table_path: str, ledger_path: str):
    """(next batch id, ledger frame, stored table frame or None) of a table and its ledger."""
    ledger = read_folder(spark, ledger_path, merge_schema=True) if folder_exists(spark, ledger_path) else None
    table = read_folder(spark, table_path, merge_schema=True) if folder_exists(spark, table_path) else None
    last = last_batch(spark, ledger_path)
    return (0 if last is None else last + 1), ledger, table


def last_stored_id(spark, ledger: DataFrame | None, table: DataFrame | None, batch_id: int) -> int:
    """Largest id stored by the batches before ``batch_id``.

    Activity runs record their last id on their ledger rows, so this normally reads only the small
    ledger.  Batches ledgered without it (a ledger started elsewhere) are looked up in the table,
    scanning only their own ``batch_id`` partitions.
    """
    if ledger is None:
        return 0
    earlier = ledger.filter(F.col("batch_id") < batch_id)
    recorded = F.col(LAST_ID) if LAST_ID in earlier.columns else F.lit(None).cast("long")
    known = earlier.agg(F.max(recorded)).first()[0] or 0
    unrecorded = [r[0] for r in earlier.filter(recorded.isNull()).select("batch_id").distinct().collect()]
    if unrecorded and table is not None:
        scanned = table.filter(F.col("batch_id").isin(unrecorded)).agg(F.max("log_id")).first()[0] or 0
        known = max(known, scanned)
    return int(known)


def _empty_ledger(spark) -> DataFrame:
    schema = StructType(LEDGER.fields + [StructField("ledger", StringType())])
    return spark.createDataFrame([], schema)


def run_activity_increment(spark, bronze: DataFrame, table_path: str, ledger_path: str, run_ts: dt.datetime,
                           sizes: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """One incremental activity run; returns the rows it stored (none when no file is new).

    Pending files are bronze files (or, with ``files``, the listed files) missing from the ledger;
    listed files without rows are ledgered with 0 records.  Their rows are deduplicated within
    files, numbered after the largest id of earlier batches (recorded in the ledger), cleaned, and
    written as the next ``batch_id`` partition; then the ledger gets one row per pending file in the
    same batch, carrying the batch's last id.  A retry after a failure between the two writes
    recomputes the same batch id, ids and rows.
    """
    batch_id, seen, table = _batch_state(spark, table_path, ledger_path)
    ledger = seen if seen is not None else _empty_ledger(spark)
    pending = stored_list(pending_files(bronze, ledger, "learning", files))
    if pending.isEmpty():
        return spark.createDataFrame([], SILVER_ACTIVITIES)
    start_after = last_stored_id(spark, seen, table, batch_id)
    size = 0
    if files is not None and "file_size" in files.columns:
        size = rows_of_files(files, pending).agg(F.sum("file_size")).first()[0] or 0
    rows = silver.silver_activities(rows_of_files(bronze, pending), start_after=start_after, text_bytes=size)
    write_batch(rows.withColumn("batch_id", F.lit(batch_id)), table_path)
    stored = read_folder(spark, table_path, merge_schema=True).filter(F.col("batch_id") == batch_id).drop("batch_id")
    last_id = stored.agg(F.max("log_id")).first()[0] or start_after
    entries = ledger_rows(stored, pending, "learning", run_ts, sizes).withColumns(
        {LAST_ID: F.lit(last_id).cast("long"), "batch_id": F.lit(batch_id)})
    write_batch(entries.repartition(1), ledger_path)
    return stored


def run_activity_folder(spark, folder: str, table_path: str, ledger_path: str, run_ts: dt.datetime,
                        files: DataFrame | None = None) -> DataFrame:
    """One incremental activity run over a folder of CSV files, which is listed once.

    Exactly the listed files are read and ledgered, so one that arrives meanwhile waits for the next run.
    """
    files = files if files is not None else file_manifest(spark, folder, glob="*.csv")
    _, seen, _ = _batch_state(spark, table_path, ledger_path)
    pending = files.join(ledger_names(seen if seen is not None else _empty_ledger(spark), "learning"), "filename",
                         "left_anti")
    rows = read_listed(pending.withColumnRenamed("file_path", "path"), RAW_ACTIVITIES)
    return run_activity_increment(spark, rows, table_path, ledger_path, run_ts, sizes=files, files=files)


def run_enrollment_increment(spark, bronze: DataFrame, table_path: str, ledger_path: str, run_ts: dt.datetime,
                             sizes: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """One incremental enrollment run: pending files, pairs already stored skipped, then the ledger."""
    batch_id, ledger, table = _batch_state(spark, table_path, ledger_path)
    ledger = ledger if ledger is not None else _empty_ledger(spark)
    pending = stored_list(pending_files(bronze, ledger, "enrollment", files))
    if pending.isEmpty():
        return spark.createDataFrame([], SILVER_ENROLLMENTS)
    stored_pairs = None
    if table is not None:
        stored_pairs = table.filter(F.col("batch_id") < batch_id).select("student_id", "course_id")
    rows = silver.silver_enrollments(rows_of_files(bronze, pending), stored_pairs)
    write_batch(rows.withColumn("batch_id", F.lit(batch_id)), table_path)
    stored = read_folder(spark, table_path).filter(F.col("batch_id") == batch_id).drop("batch_id")
    entries = ledger_rows(stored, pending, "enrollment", run_ts, sizes).withColumn("batch_id", F.lit(batch_id))
    write_batch(entries.repartition(1), ledger_path)
    return stored


def _latest_rows(spark, table_path: str) -> DataFrame | None:
    if not folder_exists(spark, table_path):
        return None
    table = read_folder(spark, table_path)
    last = table.agg(F.max("batch_id")).first()[0]
    return None if last is None else table.filter(F.col("batch_id") == last).drop("batch_id")


def latest_snapshot(spark, table_path: str) -> DataFrame | None:
    """The newest state of a snapshot table (one ``batch_id`` partition per applied run)."""
    rows = _latest_rows(spark, table_path)
    return None if rows is None else rows.drop(SEEN_IN)


def run_dimension_increment(spark, bronze: DataFrame, table_path: str, ledger_path: str, ledger: str,
                            run_ts: dt.datetime, files: DataFrame | None = None) -> DataFrame | None:
    """Apply the dimension loads not yet ledgered, from whatever time, in one pass; returns the new state.

    ``ledger`` is ``student`` or ``course``.  A file stamped before one that is already applied is put in its
    place in the stored history, so the order of arrival leaves no trace, and ``bronze`` needs no rows of files
    applied before.  The next state is written whole as the next ``batch_id`` snapshot (the table is never
    overwritten while it is read), then the applied files are ledgered with the rows each load contributed.
    ``files`` lists the files where some may hold no rows.  With no pending file nothing is written.
    """
    batch_id, seen, _ = _batch_state(spark, table_path, ledger_path)
    pending = stored_list(pending_files(bronze, seen if seen is not None else _empty_ledger(spark), ledger, files))
    if pending.isEmpty():
        return latest_snapshot(spark, table_path)
    if ledger == "student":
        loads_of, key, tracked, schema = silver.student_loads, "student_id", silver.STUDENT_TRACKED, SILVER_STUDENTS
    else:
        loads_of, key, tracked, schema = silver.course_loads, "course_id", silver.COURSE_TRACKED, SILVER_COURSES
    loads = loads_of(rows_of_files(bronze, pending))
    state = splice_loads(_latest_rows(spark, table_path), loads, key, tracked, silver.LOAD_ORDER, "_load_time")
    state = state.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], SEEN_IN)
    write_batch(state.withColumn("batch_id", F.lit(batch_id)), table_path)
    entries = ledger_rows(loads, pending, ledger, run_ts).withColumn("batch_id", F.lit(batch_id))
    write_batch(entries.repartition(1), ledger_path)
    return latest_snapshot(spark, table_path)

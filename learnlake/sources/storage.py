"""Files as they are: tasks list, copy and read them byte by byte on shared storage."""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.session import checkpoint_dir, local_path

COPY_BYTES = 8 * 1024 * 1024
#: Lines are read in blocks of so many bytes, and large files in parts of so many.
LINE_BYTES = 4 * 1024 * 1024
PART_BYTES = 128 * 1024 * 1024
#: No header line is longer.
HEADER_BYTES = 1024 * 1024
#: Parts of folder names are joined by this to the names of the files inside.
FOLDER_MARK = "__"
LISTING = "file_path string, file_name string, file_size bigint, modified_at timestamp, is_folder boolean"


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), local_path(uri)
    return fs.FileSystem.from_uri(uri)


def copy_file(source: str, target: str) -> int:
    """Copy a file of any size and return its bytes; the target appears only when it is complete."""
    (from_store, from_path), (to_store, to_path) = storage(source), storage(target)
    folder = posixpath.dirname(to_path)
    to_store.create_dir(folder, recursive=True)
    draft, size = f"{folder}/.{uuid.uuid4().hex}", 0
    with from_store.open_input_stream(from_path) as data, to_store.open_output_stream(draft) as out:
        while part := data.read(COPY_BYTES):
            size += out.write(part)
    to_store.move(draft, to_path)
    return size


def copy_files(files: DataFrame, targets: list[str], path: str = "file_path") -> DataFrame:
    """Copy each listed file to the places that its ``targets`` columns name, one after the other.

    Returns ``files`` with ``copied_bytes``, once everything is copied.  Tasks share the work file by file; a
    repeated task replaces its copies with equal ones.  Sources are only read.
    """
    checkpoint_dir(files.sparkSession)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = [max(copy_file(source, target) for target in copies)
                     for source, *copies in zip(batch[path], *(batch[t] for t in targets))]
            yield batch.assign(copied_bytes=pd.Series(sizes, batch.index, "int64"))

    schema = files.withColumn("copied_bytes", F.lit(0).cast("long")).schema
    return spread_files(files).mapInPandas(work, schema).checkpoint()


def spread_files(files: DataFrame) -> DataFrame:
    """Deal files out one by one: they are few and of any size, so the bytes of their names say nothing."""
    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root``, empty ones too: ``file_path``, ``file_name``, ``file_size`` and ``modified_at``.

    Tasks list the folders, those of one depth side by side.  The name of a file in a subfolder starts with the
    names of the folders that lead to it.  Names that start with a dot or an underscore are passed over.
    """
    checkpoint_dir(spark)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, inside in zip(batch["file_path"], batch["file_name"]):
                store, path = storage(folder)
                found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
                rows = [(f"{folder}/{f.base_name}", f"{inside}{f.base_name}", f.size or 0,
                         f.mtime or dt.datetime.fromtimestamp(0, dt.timezone.utc), f.type == fs.FileType.Directory)
                        for f in found if not f.base_name.startswith((".", "_"))]
                frame = pd.DataFrame(rows, columns=["file_path", "file_name", "file_size", "modified_at", "is_folder"])
                yield frame.assign(modified_at=pd.to_datetime(frame["modified_at"], utc=True))

    folders = spark.createDataFrame([(root.rstrip("/"), "")], "file_path string, file_name string")
    found = spark.createDataFrame([], LISTING)
    while True:
        entries = spread_files(folders).mapInPandas(work, LISTING).checkpoint()
        found = found.union(entries.where("not is_folder"))
        folders = entries.where("is_folder").select("file_path", F.concat("file_name", F.lit(FOLDER_MARK)).alias("file_name"))
        if folders.isEmpty():
            return found.drop("is_folder")


def text_of(line: bytes) -> str:
    return line.decode("utf-8", "replace")


def with_header(files: DataFrame, path: str = "path") -> DataFrame:
    """``files`` with ``header``, the first line of each, NULL if the file is empty; no more of it is read."""
    def first_line(source: str) -> str | None:
        store, where = storage(source)
        with store.open_input_stream(where, buffer_size=64 * 1024) as data:
            line = io.BufferedReader(data).readline(HEADER_BYTES)
        return text_of(line).removeprefix("\ufeff").rstrip("\r\n") if line else None

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(header=pd.Series(map(first_line, batch[path]), batch.index, "object"))

    return spread_files(files).mapInPandas(work, files.withColumn("header", F.lit(None).cast("string")).schema)


def read_part(path: str, start: int, part_bytes: int) -> Iterator[list[str]]:
    """The lines that begin in one part of a file, the header left out, in blocks."""
    store, where = storage(path)
    end = start + part_bytes
    with store.open_input_file(where) as raw:
        raw.seek(start)
        data = io.BufferedReader(raw, LINE_BYTES)
        # The line under way belongs to the part before; at the very start it is the header.
        at = start + len(data.readline())
        while at <= end:
            lines = data.readlines(min(LINE_BYTES, end - at)) if at < end else [data.readline()]
            size = sum(map(len, lines))
            if not size:
                return
            at += size
            yield [text_of(line) for line in b"".join(lines).splitlines()]


def read_lines(files: DataFrame, path: str = "path", size: str = "file_size", part_bytes: int = PART_BYTES) -> DataFrame:
    """A row for each line of the listed files but their headers: the file's other columns, and ``line``.

    Tasks open the files; only the listed ones are touched.  Large files are read in parts by several tasks.
    """
    kept = [c for c in files.columns if c not in (path, size)]
    parts = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(size) - 1, F.lit(0)),
                                                           F.lit(part_bytes).cast("long"))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (source, start) in enumerate(zip(batch[path].to_pylist(), batch["start"].to_pylist())):
                for lines in read_part(source, start, part_bytes):
                    same = pa.array([k] * len(lines))
                    yield pa.RecordBatch.from_arrays([*(batch[c].take(same) for c in kept), pa.array(lines, pa.string())],
                                                     [*kept, "line"])

    schema = files.select(*kept).withColumn("line", F.lit("")).schema
    return spread_files(parts.select(*kept, path, "start")).mapInArrow(work, schema)

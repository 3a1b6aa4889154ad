"""Binary files that tasks write to and read from shared storage, one task per file."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from learnlake.sources.storage import storage


def write_parts(df: DataFrame, folder: str, suffix: str,
                write: Callable[[Iterator[pa.RecordBatch], object], dict[str, int]], counts: list[str]) -> list[dict]:
    """Write each partition of ``df`` to its own file and return one entry per file, in partition order.

    ``write`` gets the partition's batches and an open stream and returns the values of ``counts``.  A file
    is written under another name and renamed when complete, so a lost or repeated task leaves either
    nothing or the whole file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = storage(folder)
        store.create_dir(root, recursive=True)
        draft, path = f"{root}/.{uuid.uuid4().hex}", f"{root}/part-{part:06}{suffix}"
        with store.open_output_stream(draft) as out:
            done = write(batches, out)
        store.move(draft, path)
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [f"part-{part:06}{suffix}"],
                                          **{c: [done[c]] for c in counts}})

    schema = "part long, name string, " + ", ".join(f"{c} long" for c in counts)
    return sorted((r.asDict() for r in df.mapInArrow(run, schema).collect()), key=lambda r: r["part"])


def read_parts(spark: SparkSession, paths: list[str], read: Callable[[int, object], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """The rows that ``read`` makes of each file, given its place in the list and an open file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                store, path = storage(paths[k])
                with store.open_input_file(path) as source:
                    yield from read(k, source)

    return spark.range(0, len(paths), 1, max(1, len(paths))).mapInArrow(run, schema)

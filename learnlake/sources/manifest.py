"""File manifests: the files under a folder as a table, without reading their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.files import path_basename


def file_manifest(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``root``: path, filename, parent folder, size and modification time.

    The ``binaryFile`` source lists files in parallel; only metadata columns are selected, so file
    contents are never read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    parts = F.split(F.col("path"), "/")
    return files.select(
        F.col("path").alias("file_path"),
        path_basename("path").alias("filename"),
        F.element_at(parts, -2).alias("folder"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
    )

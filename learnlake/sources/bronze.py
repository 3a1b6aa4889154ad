"""Bronze tables as delivered: one Parquet table per entity under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlake.schemas import DELIVERED_SCHEMAS

BRONZE_TABLES = {
    "students": "bronze_students",
    "courses": "bronze_courses",
    "enrollments": "bronze_enrollments",
    "activities": "bronze_activities",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``, under its declared schema when it has one."""
    reader = spark.read
    if name in DELIVERED_SCHEMAS:
        reader = reader.schema(DELIVERED_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Rows of one entity from every landed file, with the ``filename`` of each row."""
    return read_table(spark, data_dir, BRONZE_TABLES[entity])

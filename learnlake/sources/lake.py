"""Semi-structured lake views: a Parquet folder exposed as one variant value per row, and typed
views that read named fields back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.sources.tables import read_folder


def external_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a Parquet folder as one ``value`` column (a variant object keyed by column name).

    Files may have different columns; a value then lacks none that any file has, with NULL where its own file
    does.  Call ``refresh(spark, path)`` before reading again to see files added since.
    """
    df = read_folder(spark, path, merge_schema=True)
    return df.select(F.to_variant_object(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def refresh(spark: SparkSession, path: str) -> None:
    """Make files added to ``path`` visible to new reads."""
    spark.catalog.refreshByPath(path)


def extract_field(value: str, name: str, dtype: str):
    """A named field of a variant as ``dtype``; a JSON null reads as NULL; names are case-sensitive."""
    return F.try_variant_get(F.col(value), f"$.{name}", dtype)


# Fields of the typed activity view: (output name, variant field, type).
ACTIVITY_VIEW_FIELDS = [
    ("log_id", "log_id", "bigint"),
    ("student_id", "student_id", "bigint"),
    ("course_id", "course_id", "bigint"),
    ("activity_type", "activity_type", "string"),
    ("activity_timestamp", "timestamp", "timestamp"),
    ("duration_min", "duration_min", "decimal(10,2)"),
]


def typed_view(raw: DataFrame, fields: list[tuple[str, str, str]] = ACTIVITY_VIEW_FIELDS,
               key: str = "log_id") -> DataFrame:
    """Typed columns read from the variant, rows without a key dropped."""
    typed = raw.select(*[extract_field("value", src, dtype).alias(out) for out, src, dtype in fields])
    return typed.filter(F.col(key).isNotNull())

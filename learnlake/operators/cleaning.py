"""Projection, filtering and cleaning steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlake.functions.dates import utc_timestamp

# Timestamp that marks an open validity range (UTC).
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)

# Defaults of activity fields left empty by the source.
ACTIVITY_DEFAULTS = {"duration_min": 0, "activity_type": "unknown"}


def lookup(df: DataFrame, **keys) -> DataFrame:
    """Equality filter on one or more columns; values are bound as literals."""
    cond = F.lit(True)
    for name, value in keys.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def current_rows(df: DataFrame, flag: str = "is_current") -> DataFrame:
    """Rows whose flag is true (NULL counts as false)."""
    return df.filter(F.col(flag))


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Rows that have a key."""
    return df.filter(F.col(key).isNotNull())


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace NULL in the given columns by their defaults; other values stay as they are."""
    defaults = ACTIVITY_DEFAULTS if defaults is None else defaults
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def open_end() -> Column:
    """End date of a version that is still open."""
    return utc_timestamp(OPEN_END)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a frame the column order and types of a declared table."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

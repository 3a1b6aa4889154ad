"""File-name rules: routing by name, run stamps and the load order they encode."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnlake.functions.dates import utc_instant

# Routing rules in priority order: (substring searched in the file name, bronze folder).
ROUTING_RULES = [
    ("learning", "learning"),
    ("student", "student"),
    ("course", "course"),
    ("enroll", "enrollment"),
]
TRASH = "trash"

# A stamped bronze name ends in _yyyyMMddHHmmss.csv; the stamp is the landing time in UTC.
STAMP_PATTERN = r"(\d{14})\.csv$"
STAMP_FORMAT = "yyyyMMddHHmmss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path_basename(col: Column | str) -> Column:
    """Last ``/`` segment of a path."""
    return F.element_at(F.split(_c(col), "/"), -1)


def classify_filename(col: Column | str, rules: list[tuple[str, str]] = ROUTING_RULES,
                      default: str = TRASH) -> Column:
    """Folder of a landing file: the first rule whose substring occurs (case-sensitive) wins."""
    c = _c(col)
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def run_stamp(run_ts: dt.datetime) -> str:
    """``yyyyMMddHHmmss`` text of a run time, in UTC."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts.strftime("%Y%m%d%H%M%S")


def stamp_filename(col: Column | str, run_ts: dt.datetime) -> Column:
    """Name under which a landed file is stored: every ``.csv`` removed, then ``_<stamp>.csv``."""
    return F.concat(F.replace(_c(col), F.lit(".csv"), F.lit("")), F.lit(f"_{run_stamp(run_ts)}.csv"))


def load_stamp(col: Column | str) -> Column:
    """The 14-digit landing stamp of a bronze file name ('' when absent); sorts in load order."""
    return F.regexp_extract(_c(col), STAMP_PATTERN, 1)


def load_time(col: Column | str) -> Column:
    """The landing time encoded in a bronze file name, as a UTC timestamp."""
    return utc_instant(F.nullif(load_stamp(col), F.lit("")), STAMP_FORMAT)

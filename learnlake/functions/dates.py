"""Multi-format date and timestamp parsing, and day arithmetic in UTC.

A text is read by the first rule whose pattern matches the *whole* text; the rule's format then
decides.  A matching text that names an impossible date gives NULL and never falls through to a
later rule.  Nothing is trimmed, and the day always precedes the month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# (whole-text pattern, Spark datetime format) pairs for signup dates, in match order.
SIGNUP_DATE_FORMATS = [
    (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    (r"\d{2}-\d{2}-\d{4}", "dd-MM-yyyy"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "d/M/yyyy"),
]

# (whole-text pattern, Spark datetime format) pairs for enrollment dates, in match order.
ENROLLMENT_DATE_FORMATS = [
    (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    (r"\d{2}-\d{2}-\d{4}", "dd-MM-yyyy"),
    (r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"),
]

# Course launch dates: ISO year-month-day only.
LAUNCH_DATE_FORMATS = [
    (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
]

# (whole-text pattern, Spark datetime format) pairs for activity timestamps, in match order.
ACTIVITY_TIMESTAMP_FORMATS = [
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "yyyy-MM-dd HH:mm:ss"),
    (r"\d{1,2}-\d{1,2}-\d{4} \d{2}:\d{2}:\d{2}", "d-M-yyyy HH:mm:ss"),
    (r"\d{1,2}-\d{1,2}-\d{4} \d{2}:\d{2}", "d-M-yyyy HH:mm"),
    (r"\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}", "d/M/yyyy HH:mm"),
]


def _whole(pattern: str) -> str:
    # \A and \z anchor at the true ends of the text; '$' would also accept a trailing newline.
    return r"\A(?:" + pattern + r")\z"


def _first_match(col: Column, formats: list[tuple[str, str]], parse) -> Column:
    expr = None
    for pattern, fmt in formats:
        cond = col.rlike(_whole(pattern))
        value = parse(col, fmt)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def parse_date(col: Column | str, formats: list[tuple[str, str]]) -> Column:
    """DATE from text by the first whole-text rule that matches; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return _first_match(c, formats, lambda x, fmt: F.try_to_date(x, fmt))


def parse_iso_date(col: Column | str) -> Column:
    """DATE from exact ``yyyy-MM-dd`` text naming a real date; NULL otherwise."""
    return parse_date(col, LAUNCH_DATE_FORMATS)


def parse_timestamp(col: Column | str, formats: list[tuple[str, str]]) -> Column:
    """TIMESTAMP from text by the first matching rule; the wall-clock text is read as UTC.

    An explicit ``+0000`` offset is parsed with the text, so the instant does not depend on the
    session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _first_match(c, formats, lambda x, fmt: utc_instant(x, fmt))


def utc_instant(text: Column, fmt: str) -> Column:
    """The instant a wall-clock text in ``fmt`` names in UTC; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal; a naive value is taken as UTC, whatever the session or machine zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def days_since(ts: Column | str, as_of: dt.date | Column) -> Column:
    """Calendar days from the UTC date of ``ts`` to ``as_of``; negative for later instants."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(as_of_col, utc_date(ts))

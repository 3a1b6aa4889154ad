"""Column expressions: every function returns a native Spark ``Column`` (no Python UDFs)."""

from learnlake.functions.dates import (ACTIVITY_TIMESTAMP_FORMATS, ENROLLMENT_DATE_FORMATS, LAUNCH_DATE_FORMATS,
                                       SIGNUP_DATE_FORMATS, days_since, parse_date, parse_iso_date,
                                       parse_timestamp, utc_date)
from learnlake.functions.files import (ROUTING_RULES, classify_filename, load_stamp, load_time, path_basename,
                                       stamp_filename)
from learnlake.functions.numbers import kpi_number

__all__ = [
    "ACTIVITY_TIMESTAMP_FORMATS", "ENROLLMENT_DATE_FORMATS", "LAUNCH_DATE_FORMATS", "SIGNUP_DATE_FORMATS",
    "ROUTING_RULES", "classify_filename", "days_since", "kpi_number", "load_stamp", "load_time",
    "parse_date", "parse_iso_date", "parse_timestamp", "path_basename", "stamp_filename", "utc_date",
]

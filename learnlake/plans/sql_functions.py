"""Reports callable from SQL: reports as views, typed table functions and bound parameters.

Table functions are SQL-bodied, so Catalyst inlines them into the calling query and pushes the
argument filter down like any other predicate.  Arguments are always bound, never pasted into SQL
text, so a name such as O'Neil is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Table functions: name, typed arguments, and the report view and filter that answer a call.
REPORT_FUNCTIONS = {
    "get_student_profile": ("stu_id BIGINT", "student_profile", "student_id = stu_id"),
    "get_instructor_profile": ("instructor_name STRING", "instructor_profile", "instructor = instructor_name"),
    "get_top_students": ("", "top_students_by_average", "true"),
    "get_instructor_leaderboard": ("", "top_instructors_by_total", "true"),
}


def register_report_functions(spark: SparkSession) -> list[str]:
    """Create the report table functions over the report views, which must be registered."""
    for name, (arguments, view, condition) in REPORT_FUNCTIONS.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.table(view).schema)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS TABLE ({columns}) "
                  f"RETURN SELECT * FROM {view} WHERE {condition}")
    return list(REPORT_FUNCTIONS)


def report_sql(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run report SQL with ``:name`` markers bound to ``params``."""
    return spark.sql(query, args=params)

"""The layers of one data folder, built lazily: bronze, silver, gold.

Frames are lazy plans, so a report that needs only the engagement fact and one dimension never
computes the others, and Catalyst prunes the bronze columns a report does not use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from learnlake.plans import gold, silver
from learnlake.sources.bronze import read_bronze, read_table

# Date the reports and facts measure inactivity against, unless the session sets AS_OF_CONF (yyyy-MM-dd).
AS_OF = dt.date(2025, 7, 1)
AS_OF_CONF = "learnlake.as_of"
# Run time of routing and loading jobs (UTC).
RUN_TS = dt.datetime(2025, 7, 1, 0, 0, 0)


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of or dt.date.fromisoformat(spark.conf.get(AS_OF_CONF, AS_OF.isoformat()))

    def bronze(self, entity: str) -> DataFrame:
        return read_bronze(self.spark, self.data_dir, entity)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def silver_students(self) -> DataFrame:
        return silver.student_history(self.bronze("students"))

    @cached_property
    def silver_courses(self) -> DataFrame:
        return silver.course_history(self.bronze("courses"))

    @cached_property
    def silver_enrollments(self) -> DataFrame:
        return silver.silver_enrollments(self.bronze("enrollments"))

    @cached_property
    def activities(self) -> DataFrame:
        """Silver activity rows without renumbering (for aggregates)."""
        return silver.unnumbered_activities(self.bronze("activities"))

    @cached_property
    def silver_activities(self) -> DataFrame:
        """Silver activity rows with gap-free ids (checkpointed numbering)."""
        return silver.silver_activities(self.bronze("activities"))

    @cached_property
    def dim_student(self) -> DataFrame:
        return gold.dim_student(self.silver_students)

    @cached_property
    def dim_course(self) -> DataFrame:
        return gold.dim_course(self.silver_courses)

    @cached_property
    def fact_enrollment(self) -> DataFrame:
        return gold.fact_enrollment(self.silver_enrollments)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_engagement_summary(self.activities, self.silver_enrollments, self.as_of)

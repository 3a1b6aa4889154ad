"""Jobs over the data folder for the insights of ``plans/insights.py``, with their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from learnlake.jobs.context import Layers
from learnlake.jobs.layers_sql import LAYERS_SQL
from learnlake.plans import insights

RISK_INSTANT = dt.datetime(2025, 1, 1)


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement for every combination of month, category, instructor and location, totals included."""
    g = Layers(spark, data_dir)
    return insights.engagement_cube(g.activities, g.silver_enrollments, g.dim_student, g.dim_course).select(
        "dimensions", *insights.CUBE_DIMENSIONS, "total_minutes", "activity_count", "student_count")


def recommend_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five courses to recommend to each student."""
    g = Layers(spark, data_dir)
    return insights.recommend_courses(g.silver_enrollments, g.dim_student, g.dim_course)


def dropout_risk(spark: SparkSession, data_dir: str, as_of: dt.datetime = RISK_INSTANT) -> DataFrame:
    """How likely each student is to stop learning in each course, and whether it happened."""
    g = Layers(spark, data_dir)
    return insights.dropout_risk(g.activities, g.silver_enrollments, as_of)


# Reference SQL (DuckDB) for the jobs above.
ENGAGEMENT_CUBE_SQL = LAYERS_SQL + """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(instructor) = 0 THEN 'instructor' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END) AS dimensions,
       month, category, instructor, location, CAST(sum(duration_min) AS BIGINT) AS total_minutes,
       count(*) AS activity_count, count(DISTINCT student_id) AS student_count
FROM (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM enriched_activity)
GROUP BY CUBE (month, category, instructor, location)"""

RECOMMEND_COURSES_SQL = LAYERS_SQL + """,
taken AS (SELECT DISTINCT student_id, course_id FROM silver_enrollments
          WHERE student_id IN (SELECT student_id FROM dim_student WHERE student_id IS NOT NULL)
            AND course_id IN (SELECT course_id FROM dim_course WHERE course_id IS NOT NULL)),
alone AS (SELECT course_id, count(*) AS n FROM taken GROUP BY course_id),
together AS (SELECT x.course_id AS a, y.course_id AS b, count(*) AS n
             FROM taken x JOIN taken y ON x.student_id = y.student_id AND x.course_id <> y.course_id GROUP BY ALL),
scored AS (SELECT t.student_id, p.b, round(sum(p.n / sqrt(m.n::DOUBLE * k.n)), 6) AS score
           FROM taken t JOIN together p ON t.course_id = p.a JOIN alone m ON m.course_id = p.a JOIN alone k ON k.course_id = p.b
           WHERE NOT EXISTS (SELECT 1 FROM taken h WHERE h.student_id = t.student_id AND h.course_id = p.b)
           GROUP BY t.student_id, p.b)
SELECT student_id, CAST(r AS INT) AS rank, b AS course_id, course_name, score
FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, b) AS r FROM scored WHERE score > 0) s
JOIN dim_course c ON c.course_id = s.b WHERE r <= 5"""

"""Activity events are cleaned with one shuffle, whatever is built on them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlake.operators.joins import PAIR
from learnlake.plans import ingest, silver
from learnlake.sources.tables import stored_list

FILE = "student_learning_0000_00001_20230123202110.csv"
EVENT = (7, 3, "video", "2023-01-03 17:51:43", 16, FILE)


@pytest.fixture
def bronze(spark):
    others = [(8, 3, "lab", "2023-01-04 10:00:00", 5, FILE), (None, None, None, None, None, FILE)]
    rows = [(i, *event) for i, event in enumerate([EVENT] * 50 + others * 2)]
    return spark.createDataFrame(rows, "log_id long, student_id long, course_id long, activity_type string, "
                                       "timestamp string, duration_min int, filename string").repartition(5)


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange ")[1].split("(")[0] for line in plan.splitlines() if "Exchange " in line]


def test_numbering_removes_repeats_after_its_own_shuffle(spark, bronze, monkeypatch):
    events, clean = [], silver.activity_events
    monkeypatch.setattr(silver, "activity_events", lambda df: events.append(clean(df)) or events[-1])
    numbered = silver.silver_activities(bronze)
    assert [(r.log_id, r.student_id) for r in numbered.orderBy("log_id").collect()] == [(1, None), (2, 7), (3, 8)]
    assert [e for e in exchanges(events[0]) if e != "RoundRobinPartitioning"] == ["rangepartitioning"]


def test_totals_per_pair_take_one_shuffle(bronze):
    totals = silver.unnumbered_activities(bronze).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.sum("duration_min"))
    assert [e for e in exchanges(totals) if e != "RoundRobinPartitioning"] == ["hashpartitioning"]
    assert {(r.student_id, r.n) for r in totals.collect()} == {(None, 1), (7, 1), (8, 1)}


def test_a_short_list_is_sent_to_the_rows_it_selects(spark):
    rows = spark.range(10**9)
    plan = ingest.rows_of_files(rows, stored_list(spark.range(10**7).where("id < 3")), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

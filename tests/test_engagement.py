"""The engagement fact kept up to date equals one built anew, whatever the order of loads."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from learnlake.plans import engagement, gold, ingest, silver

RUN, AS_OF = dt.datetime(2025, 7, 1), dt.date(2025, 7, 1)
ACTIVITY = ("log_id bigint, student_id bigint, course_id bigint, activity_type string, timestamp string, "
            "duration_min int, filename string")
ENROLLMENT = "enrollment_id bigint, student_id bigint, course_id bigint, enrollment_date string, filename string"


def made_up_files(rng, kind):
    """Drops made up for the test: few students and courses, so that pairs recur, and missing keys."""
    key = lambda: rng.choice([None, 1, 2, 3, 4])
    if kind == "enrollments":
        return [[(rng.randrange(99), key(), key(), "2024-01-01", f"e{f}_2024010{f}000000.csv") for _ in range(3)] for f in range(4)]
    return [[(k, key(), key(), "quiz", rng.choice([None, f"2024-0{f + 1}-01 10:00:00"]), rng.choice([None, 5, 9]),
              f"a{f}_2024010{f}000000.csv") for k in range(8)] for f in range(4)]


def rows_of(df):
    return {(r.student_id, r.course_id): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_loads_gives_the_full_fact(spark, tmp_path, seed):
    rng = random.Random(seed)
    waiting = [(kind, rows) for kind in ("activities", "enrollments") for rows in made_up_files(rng, kind)]
    rng.shuffle(waiting)
    tables = {k: (f"{tmp_path}/{k}", f"{tmp_path}/{k}_ledger") for k in ("activities", "enrollments")}
    loaded, path, before = {"activities": [], "enrollments": []}, f"{tmp_path}/fact", {}
    for n, (kind, rows) in enumerate(waiting):
        loaded[kind] += rows
        frames = {"activities": spark.createDataFrame(loaded["activities"], ACTIVITY),
                  "enrollments": spark.createDataFrame(loaded["enrollments"], ENROLLMENT)}
        run = ingest.run_activity_increment if kind == "activities" else ingest.run_enrollment_increment
        run(spark, frames[kind], *tables[kind], RUN)
        if n % 2 == 0:
            continue  # some refreshes take several loads at once
        changed = engagement.engagement_fact(engagement.refresh_engagement(spark, tables, path, buckets=3), AS_OF)
        fact = gold.fact_engagement_summary(silver.unnumbered_activities(frames["activities"]),
                                            silver.silver_enrollments(frames["enrollments"]), AS_OF)
        now = rows_of(fact)
        assert rows_of(engagement.engagement_fact(engagement.stored_pairs(spark, path), AS_OF).select(fact.columns)) == now
        assert rows_of(changed.select(fact.columns)) == {k: v for k, v in now.items() if before.get(k) != v}
        assert rows_of(changed.select("student_id", "course_id", "change", "previous_time_spent", "previous_activity_count")) == {
            k: ("updated", *before[k][:2]) if k in before else ("new", None, None) for k, v in now.items() if before.get(k) != v}
        before = now
    assert engagement.refresh_engagement(spark, tables, path) is None


def test_a_small_load_reads_and_writes_only_its_buckets(spark, tmp_path):
    tables = {k: (f"{tmp_path}/{k}", f"{tmp_path}/{k}_ledger") for k in ("activities", "enrollments")}
    path, name = f"{tmp_path}/fact", "e_20240101000000.csv"
    pairs = spark.range(200).select(F.col("id").alias("enrollment_id"), F.col("id").alias("student_id"), F.lit(1).cast("long").alias(
        "course_id"), F.lit("2024-01-01").alias("enrollment_date"), F.lit(name).alias("filename"))
    ingest.run_enrollment_increment(spark, pairs, *tables["enrollments"], RUN)
    engagement.refresh_engagement(spark, tables, path, buckets=16)
    one = spark.createDataFrame([(1, 7, 1, "quiz", "2024-01-01 10:00:00", 5, "a_20240102000000.csv")], ACTIVITY)
    ingest.run_activity_increment(spark, one, *tables["activities"], RUN)
    assert engagement.refresh_engagement(spark, tables, path).count() == 1
    assert len(os.listdir(f"{path}/pairs/version=0")) == 16 and len(os.listdir(f"{path}/pairs/version=1")) == 1
    bucket = int(os.listdir(f"{path}/pairs/version=1")[0].partition("=")[2])
    assert len(engagement.stored_pairs(spark, path, [bucket]).inputFiles()) >= 1
    plan = engagement.stored_pairs(spark, path, [bucket])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "version" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert engagement.stored_pairs(spark, path).count() == 200


def test_a_recount_of_few_pairs_does_not_shuffle_all_rows(spark, tmp_path, monkeypatch):
    activity = "student_id long, course_id long, duration_min int, timestamp timestamp"
    stored = spark.createDataFrame([(1, 1, 5, None), (1, 1, 7, None), (2, 1, 9, None), (9, 1, 4, None), (None, 1, 3, None)], activity)
    enrolled = spark.createDataFrame([(1, 1), (2, 1), (9, 1)], "student_id long, course_id long")
    engagement.merge_totals(spark, f"{tmp_path}", engagement.added_totals(stored, enrolled), {"activities": 0, "enrollments": 0})
    counted, add = [], engagement.added_totals
    monkeypatch.setattr(engagement, "added_totals", lambda *rows: counted.extend(rows) or add(*rows))
    # The pairs (0, 1), (1, 1), (2, 1) and one without a student, found among many.
    pairs = spark.range(10**7).where("id < 4").selectExpr("nullif(id, 3) as student_id", "1L as course_id")
    engagement.recount_pairs(spark, stored.where("duration_min <> 7"), enrolled.where("student_id <> 2"), f"{tmp_path}", pairs)
    for rows in counted:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    left = engagement.stored_pairs(spark, f"{tmp_path}").select("student_id", "minutes", "activities", "enrolled")
    assert sorted(map(tuple, left.collect())) == [(1, 5, 1, True), (2, 9, 1, False), (9, 4, 1, True)]

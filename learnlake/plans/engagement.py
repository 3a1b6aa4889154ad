"""The engagement fact, kept up to date instead of built anew.

For every (student, course) pair with activity or an enrollment a table keeps totals that can be added to:
minutes, number of activities, last activity, and whether the pair is enrolled.  A refresh sums up only the
batches stored since the last one and merges them into the pairs they touch, so it doesn't matter whether a
pair's enrollment arrives before its activity or after.

Pairs live in a fixed number of buckets.  A refresh writes the buckets it touches as a new version and then
records the version; readers take the newest recorded version of each bucket.  A refresh that failed halfway has
recorded nothing, and the next one does its work again.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.operators.joins import PAIR
from learnlake.operators.metrics import with_inactivity
from learnlake.session import checkpoint_dir
from learnlake.sources.tables import folder_exists, last_batch, read_folder, stored_list, write_batch

#: Choose about one for every 100 MB of pairs; the number is fixed when a table is first written.
BUCKETS = 64
SOURCES = ("activities", "enrollments")
NOTHING_APPLIED = -1


STORED = [*PAIR, "minutes", "activities", "last_activity", "enrolled"]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")


def added_totals(activities: DataFrame, enrollments: DataFrame) -> DataFrame:
    """What new rows add to each pair; rows without a student or course belong to no pair."""
    events = activities.groupBy(*PAIR).agg(
        F.sum("duration_min").cast("long").alias("minutes"), F.count(F.lit(1)).alias("activities"),
        F.max("timestamp").alias("last_activity"), F.lit(False).alias("enrolled"))
    pairs = enrollments.select(*PAIR).distinct().select(
        *PAIR, F.lit(0).cast("long").alias("minutes"), F.lit(0).cast("long").alias("activities"),
        F.lit(None).cast("timestamp").alias("last_activity"), F.lit(True).alias("enrolled"))
    return events.unionByName(pairs).dropna(subset=PAIR)


@dataclass(frozen=True)
class Version:
    """The newest recorded state: how far each source is applied, and the version that holds each bucket."""

    number: int
    buckets: int
    applied: dict[str, int]
    places: dict[int, int]

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> Version | None:
        number = last_batch(spark, f"{path}/versions")
        if number is None:
            return None
        row = read_folder(spark, f"{path}/versions/batch_id={number}").first()
        return cls(number, row.buckets, row.applied, row.places)

    def followed_by(self, touched: list[int], applied: dict[str, int]) -> Version:
        places = self.places | dict.fromkeys(touched, self.number + 1)
        return Version(self.number + 1, self.buckets, self.applied | applied, places)

    def write(self, spark: SparkSession, path: str) -> None:
        rows = [(self.buckets, self.applied, self.places, self.number)]
        schema = "buckets int, applied map<string, int>, places map<int, int>, batch_id int"
        write_batch(spark.createDataFrame(rows, schema).repartition(1), f"{path}/versions")


def stored_pairs(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The newest totals of all pairs, or of those in some buckets; only these buckets' newest files are read."""
    newest = Version.newest(spark, path)
    if newest is None or not newest.places:
        return None
    by_version: dict[int, list[int]] = defaultdict(list)
    for bucket, version in newest.places.items():
        if buckets is None or bucket in buckets:
            by_version[version].append(bucket)
    wanted = reduce(lambda a, b: a | b, [(F.col("version") == v) & F.col("bucket").isin(b) for v, b in by_version.items()],
                    F.lit(False))
    return read_folder(spark, f"{path}/pairs").where(wanted)


def engagement_fact(pairs: DataFrame, as_of: dt.date) -> DataFrame:
    """The fact over stored pairs: those with an enrollment and activity, as ``fact_engagement_summary`` gives it."""
    known = pairs.where("enrolled and activities > 0").select(
        *PAIR, F.col("minutes").alias("total_time_spent"), F.col("activities").alias("activity_count"),
        (F.col("minutes") * F.col("activities")).alias("engagement_score"), "last_activity",
        *[c for c in pairs.columns if c.startswith("previous_") or c == "change"])
    return with_inactivity(known, as_of)


def _new_batches(spark: SparkSession, table: str, ledger: str, applied: int) -> tuple[DataFrame | None, int]:
    """Rows of the batches that are complete, as the ledger says, and not applied yet; and the last one's number."""
    if not folder_exists(spark, ledger):
        return None, applied
    last = read_folder(spark, ledger, merge_schema=True).agg(F.max("batch_id")).first()[0]
    if last is None or last <= applied or not folder_exists(spark, table):
        return None, applied
    return read_folder(spark, table).where((F.col("batch_id") > applied) & (F.col("batch_id") <= last)), last


def refresh_engagement(spark: SparkSession, tables: dict[str, tuple[str, str]], path: str,
                       buckets: int = BUCKETS) -> DataFrame | None:
    """Apply the stored batches that the fact in ``path`` lacks; returns the pairs whose fact row changed.

    ``tables`` names the table and ledger folders of ``activities`` and ``enrollments``.  The result has the new
    totals, ``change`` (``new`` or ``updated``) and the totals before.  Without new batches it is None and nothing
    is written.
    """
    state = Version.newest(spark, path)
    new = {s: _new_batches(spark, *tables[s], state.applied[s] if state else NOTHING_APPLIED) for s in SOURCES}
    if all(rows is None for rows, _ in new.values()):
        return None
    none = {"activities": "student_id long, course_id long, duration_min int, timestamp timestamp",
            "enrollments": "student_id long, course_id long"}
    rows = {s: new[s][0] if new[s][0] is not None else spark.createDataFrame([], none[s]) for s in SOURCES}
    added = added_totals(rows["activities"], rows["enrollments"])
    return merge_totals(spark, path, added, {s: last for s, (_, last) in new.items()}, buckets)


def merge_totals(spark: SparkSession, path: str, added: DataFrame, applied: dict[str, int],
                 buckets: int = BUCKETS) -> DataFrame:
    """Merge ``added_totals`` into the buckets they touch as a new version; returns the pairs whose fact row changed."""
    checkpoint_dir(spark)
    state = Version.newest(spark, path) or Version(-1, buckets, {}, {})
    version = state.number + 1
    added = added.withColumn("bucket", _bucket(state.buckets)).checkpoint()
    touched = [r.bucket for r in added.select("bucket").distinct().collect()]
    before = stored_pairs(spark, path, touched)
    parts = added.withColumn("old", F.lit(False))
    if before is not None:
        parts = parts.unionByName(before.drop("version").withColumn("old", F.lit(True)))
    counted = F.col("enrolled") & (F.col("activities") > 0)
    merged = parts.groupBy(*PAIR, "bucket").agg(
        F.sum("minutes").alias("minutes"), F.sum("activities").alias("activities"), F.max("last_activity").alias("last_activity"),
        F.max("enrolled").alias("enrolled"), F.min("old").alias("untouched"),
        F.max(F.when(F.col("old") & counted, F.struct("minutes", "activities"))).alias("before")).checkpoint()
    _write_pairs(merged, version, path)
    grown = F.col("before").isNull() | (F.col("activities") > F.col("before.activities"))
    changes = merged.where(~F.col("untouched") & counted & grown).select(
        *STORED, F.when(F.col("before").isNull(), "new").otherwise("updated").alias("change"),
        F.col("before.minutes").alias("previous_time_spent"), F.col("before.activities").alias("previous_activity_count"))
    write_batch(changes.withColumn("batch_id", F.lit(version)), f"{path}/changes")
    state.followed_by(touched, applied).write(spark, path)
    return changes


def _write_pairs(rows: DataFrame, version: int, path: str) -> None:
    rows.select(*STORED, F.lit(version).alias("version"), "bucket").repartition("bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("version", "bucket").parquet(f"{path}/pairs")


def recount_pairs(spark: SparkSession, activities: DataFrame, enrollments: DataFrame, path: str, pairs: DataFrame) -> None:
    """Count the given pairs anew from the whole tables, after rows were taken out of these.

    Totals can be added to but not subtracted from, as nobody knows which activity was the last but one.
    """
    checkpoint_dir(spark)
    state = Version.newest(spark, path)
    pairs = stored_list(pairs.dropna().distinct().withColumn("bucket", _bucket(state.buckets)))
    touched = [r.bucket for r in pairs.select("bucket").distinct().collect()]
    if not touched:
        return
    counted = added_totals(*(rows.join(pairs.drop("bucket"), PAIR, "left_semi") for rows in (activities, enrollments)))
    counted = counted.groupBy(*PAIR).agg(
        F.sum("minutes").alias("minutes"), F.sum("activities").alias("activities"), F.max("last_activity").alias("last_activity"),
        F.max("enrolled").alias("enrolled")).withColumn("bucket", _bucket(state.buckets))
    others = stored_pairs(spark, path, touched).drop("version").join(pairs.drop("bucket"), PAIR, "left_anti")
    _write_pairs(others.unionByName(counted).checkpoint(), state.number + 1, path)
    state.followed_by(touched, {}).write(spark, path)

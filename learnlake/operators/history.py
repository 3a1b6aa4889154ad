"""Dimension history (type 2 and flag-only) and the leaderboard upsert.

``versions_from_loads`` computes in one pass what applying every load in order would store: a key
opens a new version exactly when its row differs (null-safely) from its row in the key's previous
load, because an unchanged row leaves the current version equal to that previous row.  That is a
``lag`` over each key's loads, so the whole history is one shuffle by key with no driver loop.

``splice_loads`` does the same for tables that grow run by run, whatever the order in which loads arrive.
Beside each version it keeps the load times at which the row was seen so.  Together with the version's values
that is all the loads said, so a late load can be put in its place without reading old files again.

``scd2_merge`` applies a single load to an existing table, for incremental runs; its options give
the literal behaviour of a MERGE whose changed rows cannot reach the insert clause and whose
comparisons use plain (NULL-blind) equality.  ``literal_versions`` replays that literal rule over
every load: it compares against the row inserted last, not the previous row, so it folds each
key's loads with a higher-order ``aggregate`` instead of a window expression.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlake.functions.dates import utc_timestamp
from learnlake.operators.cleaning import open_end


def _differs(left: str, right: str, tracked: list[str], null_safe: bool) -> Column:
    if null_safe:
        parts = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked]
    else:
        # Plain inequality: a comparison involving NULL is not a change.
        parts = [F.coalesce(F.col(f"{left}.{c}") != F.col(f"{right}.{c}"), F.lit(False)) for c in tracked]
    return reduce(lambda a, b: a | b, parts)


def versions_from_loads(loads: DataFrame, key: str, tracked: list[str], load_order: list[str],
                        load_time: str | None = None) -> DataFrame:
    """History rows produced by applying each load in order (null-safe change detection).

    ``loads`` holds one row per (load, key).  With ``load_time`` the result carries
    ``start_date``/``end_date`` (open end 9999-12-31); it always carries ``is_current``.
    """
    by_key = Window.partitionBy(key).orderBy(*load_order)
    prev = {c: F.lag(c).over(by_key) for c in tracked}
    first = F.row_number().over(by_key) == 1
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(prev[c]) for c in tracked])
    keep_cols = [key, *tracked, *load_order] + ([load_time] if load_time else [])
    opened = loads.select(*keep_cols, (first | changed).alias("_opens")).filter("_opens")
    # Among the opened versions, the next one (if any) closes this one at its load time.
    cols = [F.col(key), *[F.col(c) for c in tracked]]
    if load_time:
        cols += [F.col(load_time).alias("start_date"),
                 F.coalesce(F.lead(load_time).over(by_key), open_end()).alias("end_date")]
    cols.append(F.lead(F.lit(True)).over(by_key).isNull().alias("is_current"))
    return opened.select(*cols)


# Column of a stored history with the loads that each version was seen in.
SEEN_IN = "seen_in"


def splice_loads(existing: DataFrame | None, loads: DataFrame, key: str, tracked: list[str], load_order: list[str],
                 load_time: str) -> DataFrame:
    """Next state of a history table after adding loads from any time, as if all had been applied in order.

    The table carries ``seen_in``: for each version, the ``load_order`` and ``load_time`` of every load that had
    the key with these values.  Keys without new loads are kept as they are.  A touched key's versions are
    unfolded into its loads, the new ones are added, and equal neighbours fold into versions again.  A load that
    is applied twice changes nothing.
    """
    load = F.struct(*load_order, load_time)
    new = loads.select(key, *tracked, load.alias("load"))
    if existing is not None:
        touched = loads.select(F.col(key).alias("_k")).distinct()
        same_key = existing[key].eqNullSafe(touched["_k"])
        untouched = existing.join(touched, same_key, "left_anti")
        seen = existing.join(touched, same_key, "left_semi").select(key, *tracked, F.explode(SEEN_IN).alias("load"))
        new = seen.unionByName(new).dropDuplicates([key, "load"])
    by_key = Window.partitionBy(key).orderBy("load")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in tracked])
    opens = (F.row_number().over(by_key) == 1) | changed
    numbered = new.withColumn("_opens", opens.cast("int")).withColumn("_version", F.sum("_opens").over(by_key))
    versions = numbered.groupBy(key, *tracked, "_version").agg(F.array_sort(F.collect_list("load")).alias(SEEN_IN))
    start, by_version = F.col(SEEN_IN)[0][load_time], Window.partitionBy(key).orderBy("_version")
    following = F.lead(start).over(by_version)
    state = versions.select(
        key, *tracked, start.alias("start_date"), F.coalesce(following, open_end()).alias("end_date"),
        F.lead(F.lit(True)).over(by_version).isNull().alias("is_current"), SEEN_IN)
    # A table without validity dates stays without them.
    return state if existing is None else untouched.unionByName(state.select(*existing.columns))


def extend_history(existing: DataFrame, loads: DataFrame, key: str, tracked: list[str], load_order: list[str],
                   load_time: str | None = None) -> DataFrame:
    """Next state of a history table after applying any number of new loads, in one pass.

    Only keys that occur in the new loads can change.  For those, each key's current row acts as a
    load that precedes every new one (with its own start date as load time), followed by the new
    loads in order; ``versions_from_loads`` then opens a version wherever a row differs from the one
    before, so the current row comes out with the same start date, closed at its first change if
    any.  Current rows of other keys, and all closed rows, are kept as they are: the window shuffles
    the touched keys only, and the key sets meet the table through semi and anti joins.
    """
    dated = load_time is not None
    cols = existing.columns
    touched = loads.select(F.col(key).alias("_k")).distinct()
    current = existing.filter(F.col("is_current"))
    same_key = current[key].eqNullSafe(touched["_k"])
    untouched = current.join(touched, same_key, "left_anti")
    reopened = current.join(touched, same_key, "left_semi").select(
        key, *tracked, *[F.lit("").alias(c) for c in load_order],
        *([F.col("start_date").alias(load_time)] if dated else []))
    pending = loads.select(key, *tracked, *load_order, *([load_time] if dated else []))
    # Current rows sort before every new load: an empty stamp and name.
    versions = versions_from_loads(reopened.unionByName(pending), key, tracked, load_order, load_time)
    closed = existing.filter(~F.coalesce(F.col("is_current"), F.lit(False)))
    return closed.select(*cols).unionByName(untouched.select(*cols)).unionByName(versions.select(*cols))


def scd2_merge(target: DataFrame, source: DataFrame, key: str, tracked: list[str],
               run_ts: dt.datetime | None = None, insert_changed: bool = True, null_safe: bool = True) -> DataFrame:
    """Next state of a history table after applying one load (one source row per key).

    Current rows whose key matches a source row that differs are closed (``is_current`` false and,
    for dated tables, ``end_date`` = run time).  Unmatched source rows are inserted as current; so are
    changed ones unless ``insert_changed`` is false.  Unchanged and absent keys are untouched.
    With ``null_safe`` false, keys and values compare with plain equality: a NULL key never matches
    and a comparison involving NULL is no change.
    """
    dated = "start_date" in target.columns
    cols = target.columns
    run_lit = utc_timestamp(run_ts) if run_ts is not None else F.current_timestamp()
    current = target.filter(F.col("is_current"))
    history = target.filter(~F.coalesce(F.col("is_current"), F.lit(False)))
    src = source.select(key, *tracked).withColumn("_present", F.lit(True))

    def match(t: str, s: str) -> Column:
        return (F.col(f"{t}.{key}").eqNullSafe(F.col(f"{s}.{key}")) if null_safe
                else F.col(f"{t}.{key}") == F.col(f"{s}.{key}"))

    # Current rows: close those matched by a differing source row.
    joined = current.alias("t").join(src.alias("s"), match("t", "s"), "left")
    closes = F.coalesce(F.col("s._present"), F.lit(False)) & _differs("t", "s", tracked, null_safe)
    updates = {"is_current": ~closes}
    if dated:
        updates["end_date"] = F.when(closes, run_lit).otherwise(F.col("t.end_date"))
    touched = joined.select(
        *[updates[c].alias(c) if c in updates else F.col(f"t.{c}") for c in cols])

    # Source rows: insert when no current row matches, or (optionally) when the match changed.
    flagged = src.alias("s").join(current.withColumn("_present", F.lit(True)).alias("t"), match("t", "s"), "left")
    insert = ~F.coalesce(F.col("t._present"), F.lit(False))
    if insert_changed:
        insert = insert | (F.coalesce(F.col("t._present"), F.lit(False)) & _differs("t", "s", tracked, null_safe))
    inserts = flagged.filter(insert).select(*[F.col(f"s.{c}") for c in [key, *tracked]]) \
        .withColumn("is_current", F.lit(True))
    if dated:
        inserts = inserts.withColumns({"start_date": run_lit, "end_date": open_end()})
    return history.select(*cols).unionByName(touched).unionByName(inserts.select(*cols))


def literal_versions(loads: DataFrame, key: str, tracked: list[str], load_order: list[str],
                     load_time: str) -> DataFrame:
    """History under the literal merge rule, replayed over every load per key.

    A source row matches the key's current row by plain equality (a NULL key never matches and is
    inserted on every load).  A match that differs by plain inequality closes the current row and
    adds nothing; a comparison with NULL is no change.  An unmatched row is inserted as current.

    The rule compares each load with the row inserted last, so it is a state machine over a key's
    loads.  Each key's loads (at most one row per load) are folded with the ``aggregate`` higher-order
    function, JVM-side, into one event per load (insert, close or nothing); an inserted version
    ends at the load time of the close that follows it.
    """
    entry = F.struct(*[F.col(c) for c in load_order], *[F.col(c) for c in tracked], F.col(load_time).alias("_t"))
    per_key = loads.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_list(entry)).alias("_loads"))
    types = loads.select(*tracked).schema
    no_anchor = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in types.fields])
    start = F.struct(F.lit(False).alias("open"), no_anchor.alias("anchor"),
                     F.array().cast("array<string>").alias("events"))

    def step(acc: Column, row: Column) -> Column:
        changed = reduce(lambda a, b: a | b,
                         [F.coalesce(acc["anchor"][c] != row[c], F.lit(False)) for c in tracked])

        def state(is_open: Column, anchor: Column, event: str) -> Column:
            return F.struct(is_open.alias("open"), anchor.alias("anchor"),
                            F.array_append(acc["events"], F.lit(event)).alias("events"))

        inserted = F.struct(*[row[c].alias(c) for c in tracked])
        return (F.when(~acc["open"], state(F.lit(True), inserted, "insert"))
                .when(changed, state(F.lit(False), acc["anchor"], "close"))
                .otherwise(state(acc["open"], acc["anchor"], "none")))

    events = F.aggregate("_loads", start, step)["events"]
    steps = per_key.select(key, F.posexplode(F.arrays_zip(F.col("_loads").alias("r"), events.alias("e")))
                           .alias("pos", "z"))
    steps = steps.filter(F.col("z.e") != "none").select(key, "pos", F.col("z.e").alias("event"),
                                                        F.col("z.r").alias("r"))
    by_key = Window.partitionBy(key).orderBy("pos")
    steps = steps.select("*", F.lead(F.col("r._t")).over(by_key).alias("_closed_at"))
    versions = steps.filter(F.col("event") == "insert").select(
        key, *[F.col("r")[c].alias(c) for c in tracked], F.col("r._t").alias("start_date"),
        F.coalesce(F.col("_closed_at"), open_end()).alias("end_date"),
        F.col("_closed_at").isNull().alias("is_current"))
    null_keys = loads.filter(F.col(key).isNull()).select(
        key, *tracked, F.col(load_time).alias("start_date"), open_end().alias("end_date"),
        F.lit(True).alias("is_current"))
    return versions.unionByName(null_keys)


def upsert_leaderboard(target: DataFrame, fact: DataFrame) -> DataFrame:
    """Next leaderboard: each fact student's summed time replaces its row or is inserted.

    Students absent from the fact keep their row.  A source-present marker decides, so a NULL
    source sum still overwrites.
    """
    source = fact.groupBy("student_id").agg(
        F.sum("total_time_spent").cast("double").alias("_new"), F.lit(True).alias("_hit"))
    merged = target.select("student_id", "total_watch_time").join(source, "student_id", "full_outer")
    return merged.select(
        "student_id",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("total_watch_time")).alias("total_watch_time"))

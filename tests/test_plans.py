"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, top-k leaderboards."""

import pytest

from learnlake.jobs import cleaning, gold, reports
from learnlake.jobs.context import Layers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [gold.fact_engagement_completion, reports.top_instructors_by_total,
                                 reports.student_dashboard, reports.instructor_dashboard,
                                 gold.unmatched_activity, cleaning.dedupe_enrollment_pairs])
def test_no_python_or_cartesian(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_fact_aggregates_before_joining_and_prunes_columns(spark, small_dir):
    fact = Layers(spark, small_dir).fact
    plan = _plan(fact)
    # Partial aggregation runs map-side, before the shuffle.
    assert "partial_sum" in plan or "partial_count" in plan
    scans = [line for line in fact._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "bronze_activities" in line]
    assert scans and all("log_id" not in s.split("ReadSchema")[-1] for s in scans)


def test_leaderboard_is_a_distributed_top_k(spark, small_dir):
    plan = _plan(reports.top_students_by_total(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_lookup_filter_reaches_the_scan(spark, small_dir):
    df = reports.student_enrollment_history(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(student_id), EqualTo(student_id,2)]" in plan


def _nodes(plan):
    """(node name, node) pairs of an executed plan, descending into adaptive and query stages."""
    out = []
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        out.append((name, node))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        if hasattr(node, "plan") and name.endswith("QueryStage"):
            stack.append(node.plan())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def _children(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if name.endswith("QueryStage"):
        return [node.plan()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _every_path_aggregates(node) -> bool:
    """Whether every path from ``node`` down to a leaf passes through an aggregate."""
    if "Aggregate" in node.nodeName():
        return True
    kids = _children(node)
    return bool(kids) and all(_every_path_aggregates(k) for k in kids)


def test_numbering_has_no_single_partition_window_over_rows(spark, small_dir):
    from learnlake.jobs import cleaning

    df = cleaning.assign_log_ids(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    windows = [node for name, node in _nodes(df._jdf.queryExecution().executedPlan()) if name == "Window"]
    assert windows, "the offsets are a running sum"
    # The only window sees the per-partition counts, never the rows themselves.
    assert all(_every_path_aggregates(w) for w in windows)

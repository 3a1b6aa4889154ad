"""Command line: list the jobs, or run one over a data folder.

    python -m learnlake list
    python -m learnlake run fact_engagement_summary --data /lake/raw --out /lake/gold/fact
    python -m learnlake run top_instructors_by_total --data /lake/raw --show 10 --as-of 2025-06-30
    python -m learnlake run student_activity_history --data /lake/raw --student-id 17

Every job reads the raw tables in ``--data``; with ``--out`` its result is written as Parquet,
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from learnlake.jobs import analysis, cleaning, gold, ingest, reports, silver
from learnlake.jobs.context import AS_OF_CONF

JOB_MODULES = [cleaning, silver, gold, reports, analysis, ingest]
OPTIONS = {"student_id": int, "instructor": str}


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)`` and perhaps further options."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            first, *options = inspect.signature(fn).parameters.values()
            if first.name == "spark" and options and options[0].name == "data_dir" and all(
                    p.default is not p.empty for p in options[1:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="learnlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the raw tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--as-of", help="date that inactivity refers to, yyyy-MM-dd")
    run.add_argument("--student-id", type=OPTIONS["student_id"], help="the student of a student report")
    run.add_argument("--instructor", type=OPTIONS["instructor"], help="the instructor of an instructor report")
    run.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'learnlake list'")
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if unknown := given.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from learnlake.session import build_session

    spark = build_session(f"learnlake-{args.job}", master=args.master)
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = jobs[args.job](spark, args.data, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m trendwatch JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a job in ``trendwatch.plans`` (for example
``kpi_summary`` or ``score_feed_by_hour``). The result is written as Parquet
to ``--out`` or the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from trendwatch.plans import dashboard, feed_jobs, reconcile_jobs, report_jobs
from trendwatch.session import build_session

JOB_MODULES = (feed_jobs, report_jobs, reconcile_jobs, dashboard)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trendwatch")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m martforge JOB SOURCE_DIR [--show N] [--output PATH] [--master URL]

``--output`` writes the job's result as Parquet to a new folder; otherwise the first rows
are printed. ``python -m martforge --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import sys

from martforge.jobs import audits, buyers, cleaning, orders, places, reports, streams, timelines, warehouse

_MODULES = (cleaning, audits, warehouse, reports, buyers, orders, places, timelines, streams)
_HELPERS = {"write_clean_tables", "build_warehouse", "input_fingerprint", "audit_frames",
            "landing_path", "purchases"}


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == module.__name__):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master URL (defaults to the environment's)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job or missing source folder: {args.job}")
    from martforge.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

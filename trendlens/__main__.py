"""Run one job from the command line and store its result.

    python -m trendlens JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--master URL]

JOB is a job name such as ``trending_leaderboard`` or ``anonymize_daily_dump``
(``python -m trendlens --list`` prints them all); TABLES_DIR holds the stored
tables; OUTPUT must not exist yet. Side outputs (revision logs, quarantines,
graphs) go to the session's work folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from trendlens.plans import digest, news, privacy, similarity, streaming, trending

MODULES = [trending, streaming, privacy, news, similarity, digest]


def jobs() -> dict:
    """Every public job taking (spark, tables_dir), by name; later modules win ties."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trendlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from trendlens.session import build_session
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    writer = result.write
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    elif args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

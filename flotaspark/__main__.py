"""Run one fleet job from the command line.

    python -m flotaspark route_board /data/fleet --output /data/out/route_board
    python -m flotaspark busiest_days /data/fleet --param k=10 --show 10
    python -m flotaspark --list

The job reads the tables of the given folder; its result is written as
Parquet (or JSON lines with ``--format json``) to a new folder, or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flotaspark import jobs


def job_names() -> list[str]:
    """Public jobs of ``flotaspark.jobs``: functions taking (spark, base, …)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flotaspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, such as as_of=2025-06-05 or k=10")
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--show", type=int, default=0, metavar="N", help="print the first N rows")
    parser.add_argument("--master", help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.base:
        parser.error("a job name and a table folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    params = dict(p.split("=", 1) for p in args.param)

    from flotaspark.session import fleet_session
    spark = fleet_session(args.master, app_name=f"flotaspark-{args.job}")
    result = getattr(jobs, args.job)(spark, args.base, **{k: _value(v) for k, v in params.items()})
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "json":
            writer.json(args.output)
        else:
            writer.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

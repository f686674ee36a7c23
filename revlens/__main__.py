"""Command line: run one job over a data folder and write its result as Parquet.

    python -m revlens list
    python -m revlens run <job> <data-folder> <output-folder> [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revlens import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("data")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(job_names()))
        return 0
    from revlens.session import build_session
    spark = build_session(args.master, args.shuffle_partitions)
    getattr(jobs, args.job)(spark, args.data).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

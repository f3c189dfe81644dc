"""Command line: run one job, or rebuild every output.

    python -m fanlens refresh <input_dir> <output_dir>
    python -m fanlens run <job_name> <input_dir> [--show N]
"""

from __future__ import annotations

import argparse

from fanlens import jobs
from fanlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fanlens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every output from the raw tables")
    refresh.add_argument("input_dir")
    refresh.add_argument("output_dir")
    run = sub.add_parser("run", help="run one job and print its rows")
    run.add_argument("job")
    run.add_argument("input_dir")
    run.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--cluster", action="store_true",
                        help="add the large-cluster settings (wide shuffles, skew limits)")
    args = parser.parse_args(argv)

    spark = build_session(args.master, cluster=args.cluster)
    if args.command == "refresh":
        jobs.refresh_all(spark, args.input_dir, args.output_dir).show(truncate=False)
    else:
        job = getattr(jobs, args.job, None)
        if job is None or not callable(job):
            parser.error(f"unknown job: {args.job}")
        job(spark, args.input_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

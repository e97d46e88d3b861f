"""Run one job from the command line and write its result as Parquet.

    python -m aluguel <job> --tables <folder of input tables> --out <folder>
    python -m aluguel --list

The session comes from spark-submit or the default builder; the job applies
its own settings.  ``--out`` receives the job's result; without it the
number of result rows is printed.
"""

from __future__ import annotations

import argparse
import sys

from aluguel import jobs, session


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and getattr(fn, "__wrapped__", None) is not None)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aluguel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="folder to write the result to (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = _job_names()
    if args.list or not args.job:
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables:
        parser.error("--tables is required")
    spark = session.build_session(app_name=f"aluguel-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

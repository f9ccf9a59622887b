"""Run one job from the command line.

    python -m campusflow --list
    python -m campusflow check_register s3://lake/backoffice --output s3://reports/check_register/2024
    spark-submit --py-files campusflow.zip campusflow/__main__.py vendor_spend s3://lake/backoffice \\
        --param d_from=2023-01-01 --param d_to=2023-12-31

Without ``--output`` the first rows are printed.  Keyword parameters of the
job can be given as ``--param name=value`` (dates as YYYY-MM-DD).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime


def _value(text: str):
    for parse in (int, lambda s: datetime.strptime(s, "%Y-%m-%d"), lambda s: datetime.strptime(s, "%Y-%m-%d %H:%M")):
        try:
            return parse(text)
        except ValueError:
            continue
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> None:
    from campusflow.plans import catalog

    jobs = catalog()
    parser = argparse.ArgumentParser(prog="campusflow", description="Run a campusflow job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job name")
    parser.add_argument("location", nargs="?", help="folder holding {table}.parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and their parameters")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name in sorted(jobs):
            params = [p for p in inspect.signature(jobs[name]).parameters if p not in ("spark", "location")]
            print(f"{name}({', '.join(params)})")
        return
    if not args.location:
        parser.error("location is required")

    from campusflow.session import build_session

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = jobs[args.job](spark, args.location, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()

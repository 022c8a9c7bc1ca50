"""Run one job from the command line: ``python -m claimspark <job> <tables_dir> [--show N]``."""

from __future__ import annotations

import argparse

from claimspark.plans.catalog import JOBS
from claimspark.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="claimspark")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.tables_dir)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

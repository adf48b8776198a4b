"""Run one job over a data folder: ``python -m logsentry <job> <folder> [rows]``."""

from __future__ import annotations

import sys

from logsentry.plans.catalog import JOBS, job
from logsentry.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m logsentry <job> <data folder> [rows to show]")
        print("jobs: " + ", ".join(sorted(JOBS)))
        return 2
    spark = build_session()
    df = job(argv[0])(spark, argv[1])
    df.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

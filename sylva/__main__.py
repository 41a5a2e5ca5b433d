"""Run one job from the command line.

    python -m sylva <job> <source_dir> [--out <folder>]
    spark-submit --py-files sylva.zip -m sylva <job> <source_dir> --out <folder>

``load_indicators`` also takes what to load and the long table to append it to:

    python -m sylva load_indicators <source_dir> --load 4:subnat --load 1:nat --target <table>

With ``--out`` the job's result is written there as Parquet; otherwise its
row count is printed.  ``python -m sylva --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from sylva.jobs import JOBS
from sylva.session import build_session


def _load(text: str) -> tuple[int, str]:
    indicator_id, colon, level = text.partition(":")
    if not (colon and indicator_id.isdigit()):
        raise argparse.ArgumentTypeError(f"expected ID:LEVEL, for example 4:subnat, got {text!r}")
    return int(indicator_id), level


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="sylva", description="Run a forest-indicator job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="job")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--load", action="append", type=_load, metavar="ID:LEVEL",
                        help="an indicator and its level, nat or subnat; may be repeated")
    parser.add_argument("--target", help="the long table that load_indicators appends to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.source_dir:
        parser.error("source_dir is required")
    chosen = {name: value for name, value in (("loads", args.load), ("target", args.target)) if value is not None}
    if chosen and args.job != "load_indicators":
        parser.error("--load and --target belong to load_indicators")
    spark = build_session(f"sylva-{args.job}")
    result = JOBS[args.job](spark, args.source_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one named job and write its result as Parquet.

    python -m rowtide JOB DATA_DIR OUT_DIR
    python -m rowtide --list
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rowtide.plans.registry import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir or not args.out_dir:
        parser.error("give a known JOB, a DATA_DIR and an OUT_DIR")
    spark = SparkSession.builder.appName(f"rowtide-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()

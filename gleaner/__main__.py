"""Run a named job over a harvest folder and write its result.

    python -m gleaner JOB FOLDER OUT [--format parquet|csv]
    python -m gleaner --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gleaner.plans import catalog


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gleaner", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the harvest tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.folder or not args.out:
        parser.error("give a job name (see --list), a harvest folder and an output path")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"gleaner-{args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

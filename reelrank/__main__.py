"""Run one named job over a data folder.

    python -m reelrank JOB ROOT [--out PATH [--overwrite]] [--show N]
    spark-submit reelrank/__main__.py JOB ROOT ...

JOB is the name of a job in ``reelrank.plans`` (for example
``top_rated_movies`` or ``history_requests``); ROOT is the folder holding
the input tables. The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reelrank.plans import cleaning, evaluation, modelling, profiling, serving, splitting, streams, trends

MODULES = (cleaning, profiling, splitting, evaluation, serving, modelling, streams, trends)


def find_job(name: str):
    """The ``(spark, root)`` job called ``name`` in the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--overwrite", action="store_true", help="replace existing output at --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"reelrank-{args.job}").getOrCreate()
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])

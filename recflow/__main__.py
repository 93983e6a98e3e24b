"""Run one job over a data folder from the command line.

    python -m recflow JOB DATA_DIR [--show N | --out PATH]

JOB is a job of ``recflow.plans`` (for example ``top_titles`` or
``recommend_titles``); ``python -m recflow --list`` names them all. The
result is shown (default 20 rows) or written as Parquet to ``--out``,
replacing what is there. The session comes from the environment
(``spark-submit`` or ``pyspark`` settings).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from recflow.plans import reports, serving, streams, training

MODULES = (reports, training, serving, streams)


def jobs() -> dict:
    """Every public function of the plans modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m recflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or no data folder; see --list")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"recflow-{args.job}").getOrCreate()
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line and write its result.

    python -m tickframe tickframe.plans.serving:daily_refresh /data/bars --output /data/out/served

The job is any function of ``(spark, folder)`` returning a DataFrame; its rows are
written as Parquet to ``--output`` (replacing it) or, without ``--output``, only
counted.  The session comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tickframe.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function taking (spark, folder)")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="Parquet folder for the result rows")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    spark = configure(SparkSession.builder.appName(f"tickframe {name}").getOrCreate())
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()

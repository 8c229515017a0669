"""Command-line entry points, for ``spark-submit tabclf/cli.py <command> ...`` or
``python -m tabclf.cli <command> ...``.

* ``tune-report``: the tuning job on a prepared file (Parquet or a headed CSV folder, local
  or object-store path): 27-point grid, k-fold search, refit, eight-row holdout report.
* ``raw-report``: end to end from raw call records (ordinal or one-hot preparation).
* ``ordinal-file``: raw call records to the numeric ordinal CSV folder.

The session comes from ``SparkSession.builder.getOrCreate()``, so master, resources and
``spark.checkpoint.dir`` are whatever ``spark-submit`` or the environment configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabclf")
    sub = parser.add_subparsers(dest="command", required=True)
    tune = sub.add_parser("tune-report", help="tune logistic regression on a prepared file and report")
    tune.add_argument("--input", required=True, help="prepared file: .parquet table or CSV folder")
    tune.add_argument("--folds", type=int, default=5)
    tune.add_argument("--parallelism", type=int, default=None, help="concurrent fits")
    tune.add_argument("--output", default=None, help="write the report here as a CSV folder")
    raw = sub.add_parser("raw-report", help="raw call records to a tuned model's report")
    raw.add_argument("--data-dir", required=True, help="folder holding campaign_calls.parquet and param_grid.parquet")
    raw.add_argument("--one-hot", action="store_true", help="prepare by the one-hot recipe instead of the ordinal one")
    raw.add_argument("--folds", type=int, default=5)
    raw.add_argument("--parallelism", type=int, default=None)
    raw.add_argument("--output", default=None)
    ordinal = sub.add_parser("ordinal-file", help="raw call records to the numeric ordinal CSV folder")
    ordinal.add_argument("--data-dir", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tabclf {args.command}").getOrCreate()
    from tabclf.jobs import prepared, raw
    from tabclf.sources.delimited import write_csv_folder

    if args.command == "tune-report":
        report = prepared.tune_report(spark, args.input, args.folds, args.parallelism)
    elif args.command == "raw-report":
        job = raw.raw_one_hot_to_report if args.one_hot else raw.raw_to_report
        report = job(spark, args.data_dir, args.folds, args.parallelism)
    else:
        report = raw.ordinal_recipe_file(spark, args.data_dir)
        args.output = None
    report.show(truncate=False)
    if getattr(args, "output", None):
        write_csv_folder(report, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

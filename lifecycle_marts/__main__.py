"""Run one report or job from the command line.

    python -m lifecycle_marts daily_growth /data/landing /marts/daily_growth
    python -m lifecycle_marts batch_build /data/landing /warehouse --format csv
    python -m lifecycle_marts ask /data/landing "Which channel generated the most revenue?"

A report is written to the output path, where nothing may lie yet, or shown when
the output is ``-``.  A job that keeps tables (``batch_build``, ``incremental_load``,
``current_order_state``, the streams) keeps them under the output path, resumes
from what it finds there, and shows its result.  A build whose quality gate
fails writes nothing and exits with status 1, as does a question that no approved
metric answers.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lifecycle_marts import jobs
from lifecycle_marts.plans.batch_build import run_batch_build
from lifecycle_marts.sources import read_sources
from lifecycle_marts.sources.sinks import write_table
from lifecycle_marts.sources.tables import MULTI_LINE_SETTING


def available() -> list[str]:
    return sorted(
        name
        for name in dir(jobs)
        if not name.startswith("_")
        and name not in ("load_model", "ask")
        and callable(getattr(jobs, name))
        and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    )


def build(spark: SparkSession, source_dir: str, output: str, fmt: str) -> int:
    """Run the batch build, report its checks and the rows written; 1 if a check failed."""
    report = run_batch_build(spark, read_sources(spark, source_dir), output, fmt)
    report.gate.show(truncate=False)
    for table, rows in report.written.items():
        print(f"{table}: {rows} rows")
    return 0 if report.passed else 1


def answer(spark: SparkSession, source_dir: str, question: str) -> int:
    """Print how a question was understood and its answer; 1 if it was refused."""
    try:
        request, rows = jobs.ask(spark, source_dir, question)
    except ValueError as refusal:
        print(refusal)
        return 1
    print(f"{request.metric} by {request.group_by}, channel {request.channel}")
    rows.show(50, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lifecycle_marts", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*available(), "ask"])
    parser.add_argument("source_dir", help="folder holding the raw tables as <name>.parquet or <name>.csv")
    parser.add_argument("output", help="folder for the result or the kept tables, or - to only show the result; with ask, the question")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of written reports and built tables")
    parser.add_argument("--single-line", action="store_true", help="no value of the CSV exports holds a line break, so that large files are split")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lifecycle_marts {args.job}").getOrCreate()
    if args.single_line:
        spark.conf.set(MULTI_LINE_SETTING, "false")
    if args.job == "ask":
        return answer(spark, args.source_dir, args.output)
    job = getattr(jobs, args.job)
    if args.output == "-":
        job(spark, args.source_dir).show(50, truncate=False)
    elif args.job == "batch_build":
        return build(spark, args.source_dir, args.output, args.format)
    elif "target" in inspect.signature(job).parameters:
        job(spark, args.source_dir, target=args.output).show(50, truncate=False)
    else:
        write_table(job(spark, args.source_dir), args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())

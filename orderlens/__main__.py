"""Run one query over a folder of tables and write its result as Parquet.

    python -m orderlens customer_spend /data/feeds /data/reports/customer_spend
    python -m orderlens --list
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderlens.jobs import all_jobs, find_job

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
# The batch runner serves no web page; use Spark's event log to inspect runs.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(all_jobs()))
        return
    if not (args.query and args.tables_dir and args.output):
        parser.error("query, tables_dir and output are required")
    builder = SparkSession.builder.appName(f"orderlens-{args.query}")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    find_job(args.query)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()

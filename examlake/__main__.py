"""Command line: land text files, run the refresh or one named query against a folder of tables.

    python -m examlake land TEXT LANDING
    python -m examlake refresh LANDING LAKE
    python -m examlake query NAME ROOT OUT

The session comes from ``spark-submit`` (or a local default); outputs are
written as Parquet. ``spark.checkpoint.dir`` must name a folder every
executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from examlake.plans import answers, fragments, grades, items, jobs, landing, students
from examlake.streaming import fragments as fragment_streams
from examlake.streaming import jobs as streams

MODULES = (students, fragments, grades, items, answers, jobs, streams, fragment_streams)


def named_query(name: str):
    """The query function of that name from the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="examlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the lake from landing fragments")
    refresh.add_argument("landing")
    refresh.add_argument("lake")
    query = sub.add_parser("query", help="run one named query and write its result")
    query.add_argument("name")
    query.add_argument("root")
    query.add_argument("out")
    convert = sub.add_parser("convert", help="convert delimited item text to Parquet")
    convert.add_argument("source")
    convert.add_argument("out")
    land = sub.add_parser("land", help="convert folders of delimited fragment files to the Parquet tables that jobs read")
    land.add_argument("text")
    land.add_argument("landing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("examlake").getOrCreate()
    if args.command == "refresh":
        report = jobs.lake_refresh_job(spark, args.landing, args.lake)
        print(f"report rows: {report.count()}")
    elif args.command == "land":
        landing.land_fragments_job(spark, args.text, args.landing)
    elif args.command == "convert":
        items.csv_to_parquet(spark, args.source, args.out)
    else:
        named_query(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main(sys.argv[1:])

"""Command line: run the refresh, land fetched bodies, or write a report.

    spark-submit -m cartlake refresh --lake s3a://b/lake/store_1 \\
        --orders s3a://b/raw/orders --customers s3a://b/raw/customers --products s3a://b/raw/products
    spark-submit -m cartlake history --lake s3a://b/lake/store_1
    spark-submit -m cartlake land --responses s3a://b/api_responses --landing s3a://b/raw
    spark-submit -m cartlake report revenue_by_month --source s3a://b/tables --out s3a://b/reports/rbm

``refresh`` brings bronze, silver and gold of one lake root up to date (the
hourly job); ``history`` shows each table's latest version; ``land`` splits fetched API bodies into NDJSON files and prints
the rejected bodies per entity and reason; ``report`` runs one job of
``cartlake.plans.jobs`` over a folder of source tables and writes it as
Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cartlake.plans import jobs, layers
from cartlake.plans.lake import Lake
from cartlake.sources import feeds, landing


def _session(app: str) -> SparkSession:
    spark = SparkSession.builder.appName(app).getOrCreate()
    # Order times and date parts are computed in UTC regardless; this only
    # makes displayed timestamps read as UTC too.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartlake")
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="bronze -> silver -> gold for one lake root")
    r.add_argument("--lake", required=True)
    r.add_argument("--format", default="parquet", help="table format of the lake")
    for feed in layers.FEEDS:
        r.add_argument(f"--{feed}", required=True, help=f"folder where the {feed} feed lands")
    r.add_argument("--feed-format", default="json", choices=["json", "landed", "parquet"])
    r.add_argument("--max-files-per-trigger", type=int, default=None)
    r.add_argument("--snapshots", default="latest", choices=["latest", "all"])

    h = sub.add_parser("history", help="versions and rows of the tables of one lake root")
    h.add_argument("--lake", required=True)
    h.add_argument("--format", default="parquet", help="table format of the lake")

    la = sub.add_parser("land", help="split fetched API bodies into NDJSON files")
    la.add_argument("--responses", required=True, help="Parquet table of fetched responses")
    la.add_argument("--landing", required=True)

    rep = sub.add_parser("report", help="run one job over a folder of source tables")
    rep.add_argument("name")
    rep.add_argument("--source", required=True)
    rep.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session(f"cartlake-{args.command}")

    if args.command == "refresh":
        sources = {f: layers.FeedSource(getattr(args, f), fmt=args.feed_format,
                                        max_files_per_trigger=args.max_files_per_trigger)
                   for f in layers.FEEDS}
        report = layers.refresh(spark, sources, Lake(args.lake, fmt=args.format), args.snapshots)
        print("tables written:", ", ".join(report.tables))
    elif args.command == "history":
        layers.version_report(spark, Lake(args.lake, fmt=args.format)).orderBy("table_name").show(truncate=False)
    elif args.command == "land":
        landing.land(feeds.stream_responses(spark, args.responses), args.landing)
        landing.rejected_responses(spark, args.landing).groupBy("entity", "reason").count().show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        job(spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

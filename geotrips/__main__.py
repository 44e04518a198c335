"""Command line for the pipeline's jobs and reports.

    python -m geotrips ingest --source-format kafka --option kafka.bootstrap.servers=broker:9092 \\
        --option subscribe=gps_raw --bronze s3://lake/bronze --checkpoint s3://lake/_checkpoints/bronze
    python -m geotrips silver --bronze s3://lake/bronze --silver s3://lake/silver
    python -m geotrips gold --silver s3://lake/silver --gold s3://lake/gold
    python -m geotrips export --silver s3://lake/silver --jdbc-url jdbc:postgresql://db/mobility \\
        --option user=app --option password=secret --option driver=org.postgresql.Driver
    python -m geotrips report kpi_summary --tables /data/tables --csv /data/out/kpis
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from geotrips.plans import dashboard_reports, jobs, layer_reports, message_reports, spatial_reports, trip_reports
from geotrips.plans.serving_table import ServingTable
from geotrips.session import use_utc
from geotrips.sources.csv import write_csv
from geotrips.sources.messages import read_message_stream
from geotrips.sources.tables import read_table
from geotrips.streaming import ingest

REPORT_MODULES = [dashboard_reports, spatial_reports, trip_reports, layer_reports, message_reports]


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs or [])


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"no report named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geotrips")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="stream the topic into bronze")
    p.add_argument("--source-format", default="kafka")
    p.add_argument("--source-path")
    p.add_argument("--option", action="append", default=[])
    p.add_argument("--bronze", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping at the end")
    p.add_argument("--interval", default="10 seconds")

    p = sub.add_parser("silver", help="rebuild silver from bronze")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--rejects")
    p.add_argument("--format", default="parquet")

    p = sub.add_parser("gold", help="rebuild gold from silver, optionally publishing it to a database")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--jdbc-url", help="also replace this database's per-vehicle stats table")
    p.add_argument("--table", default="vehicle_stats")
    p.add_argument("--option", action="append", default=[])

    p = sub.add_parser("export", help="append silver to the serving table")
    p.add_argument("--silver", required=True)
    p.add_argument("--jdbc-url")
    p.add_argument("--table", default="gps_points")
    p.add_argument("--serving-path")
    p.add_argument("--option", action="append", default=[])
    p.add_argument("--mode", choices=["append", "reload", "merge"], default="append")
    p.add_argument("--format", default="parquet")

    p = sub.add_parser("compact", help="rewrite a layer as fewer date-partitioned files")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)

    p = sub.add_parser("report", help="run a named report over a folder of tables")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--csv")
    p.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"geotrips-{args.command}").getOrCreate()
    use_utc(spark)

    if args.command == "ingest":
        records = read_message_stream(spark, args.source_format, args.source_path, _options(args.option))
        query = ingest.ingest(
            records,
            args.bronze,
            args.checkpoint,
            args.format,
            available_now=not args.continuous,
            processing_time=args.interval if args.continuous else None,
        )
        query.awaitTermination()
    elif args.command == "silver":
        jobs.refresh_silver(spark, args.bronze, args.silver, args.format)
        if args.rejects:
            jobs.write_rejects(spark, args.bronze, args.rejects, args.format)
    elif args.command == "gold":
        gold = jobs.refresh_gold(spark, args.silver, args.gold, args.format)
        if args.jdbc_url:
            jobs.export_gold(gold, args.jdbc_url, args.table, **_options(args.option))
    elif args.command == "export":
        target = ServingTable(url=args.jdbc_url, table=args.table, path=args.serving_path, options=_options(args.option))
        silver = read_table(spark, args.silver, args.format)
        {"append": jobs.export_to_serving, "reload": jobs.reload_serving, "merge": jobs.merge_export}[args.mode](
            spark, silver, target
        )
    elif args.command == "compact":
        jobs.compact_layer(spark, args.source, args.target)
    elif args.command == "report":
        result = _report(args.name)(spark, args.tables)
        if args.csv:
            write_csv(result, args.csv)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

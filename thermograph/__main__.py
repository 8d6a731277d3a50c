"""Command line for the jobs, for ``spark-submit`` or ``python -m thermograph``.

Examples::

    python -m thermograph temperature-etl --csv-dir /landing/temps --warehouse /warehouse
    python -m thermograph indicator-etl --csv /landing/indicators.csv --warehouse /warehouse
    python -m thermograph query male_survival_vs_temp --tables /data/tables --out /reports/survival
    python -m thermograph stream-clean-city --source /landing/city --tables /data/tables \\
        --warehouse /warehouse --checkpoint /checkpoints/city
"""

from __future__ import annotations

import argparse
import inspect

from thermograph.plans import aggregates, checks, cleaning, climate, cross_subject, exploration, jobs, joins, modeling, subqueries
from thermograph.schemas import TEMPERATURE_TABLES
from thermograph.session import build_session, join_path
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse
from thermograph.streaming import city as city_stream
from thermograph.streaming import indicators as indicator_stream

QUERY_MODULES = (exploration, joins, aggregates, subqueries, cross_subject, climate, modeling, cleaning, checks, jobs)


def named_queries() -> dict:
    """Every public function of (spark, folder, ...) in the query modules, by name."""
    out = {}
    for module in QUERY_MODULES:
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
            ):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thermograph")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("temperature-etl", help="five temperature CSVs -> staging, modeled, clean, checks")
    etl.add_argument("--csv-dir", required=True, help="folder holding <table>.csv for the five temperature tables")
    etl.add_argument("--warehouse", required=True)
    etl.add_argument("--enforce-clean-keys", action="store_true")

    ind = sub.add_parser("indicator-etl", help="indicator CSV -> staging, four wide and four long tables")
    ind.add_argument("--csv", required=True)
    ind.add_argument("--warehouse", required=True)

    query = sub.add_parser("query", help="run a named query over a folder of raw tables and write it as Parquet")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)

    upsert = sub.add_parser("upsert-city-clean", help="merge new city readings into the clean city table")
    upsert.add_argument("--readings", required=True, help="Parquet folder of new raw city readings")
    upsert.add_argument("--tables", required=True, help="folder holding major_city_temps.parquet")
    upsert.add_argument("--warehouse", required=True)

    stream = sub.add_parser("stream-clean-city", help="keep the clean city table current from a landing folder")
    stream.add_argument("--source", required=True)
    stream.add_argument("--tables", required=True, help="folder holding major_city_temps.parquet")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what is present, then stop")

    istream = sub.add_parser("stream-indicator-long", help="unpivot indicator files into the long tables as they land")
    istream.add_argument("--source", required=True)
    istream.add_argument("--warehouse", required=True)
    istream.add_argument("--checkpoint", required=True)
    istream.add_argument("--once", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session("thermograph-" + args.command)

    if args.command == "temperature-etl":
        files = {name: join_path(args.csv_dir, f"{name}.csv") for name in TEMPERATURE_TABLES}
        report = jobs.temperature_etl(spark, files, Warehouse(spark, args.warehouse), enforce_clean_keys=args.enforce_clean_keys)
        report.show(truncate=False)
    elif args.command == "indicator-etl":
        jobs.indicator_etl(spark, args.csv, Warehouse(spark, args.warehouse)).groupBy("subject").count().show()
    elif args.command == "query":
        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; known: {', '.join(sorted(queries))}")
        queries[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "upsert-city-clean":
        readings = spark.read.parquet(args.readings)
        majors = RawTables(spark, args.tables).major_city_temps
        jobs.upsert_city_clean(spark, Warehouse(spark, args.warehouse), readings, majors)
    elif args.command == "stream-clean-city":
        majors = RawTables(spark, args.tables).major_city_temps
        city_stream.start_clean_city_stream(
            spark, args.source, majors, Warehouse(spark, args.warehouse), args.checkpoint, available_now=args.once
        ).awaitTermination()
    elif args.command == "stream-indicator-long":
        indicator_stream.start_indicator_long_stream(
            spark, args.source, Warehouse(spark, args.warehouse), args.checkpoint, available_now=args.once
        ).awaitTermination()


if __name__ == "__main__":
    main()

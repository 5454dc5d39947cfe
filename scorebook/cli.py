"""Command-line interface. See ``python -m scorebook --help``."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.catalog import get_all_jobs, register_views
from scorebook.plans.build import build_warehouse
from scorebook.plans.export import Export
from scorebook.plans.matches import built_in_venue_rules
from scorebook.plans.raw import load_new_files
from scorebook.plans.summaries import warehouse_inventory
from scorebook.plans.update import update_warehouse
from scorebook.plans.venue_merge import merge_venues
from scorebook.quality.landed import extract_document_roots
from scorebook.quality.listings import detect_listing_changes
from scorebook.schemas.inputs import (
    MATCH_DELIVERIES,
    MATCH_HEADERS,
    MATCH_RAW,
    VENUE_RULES,
)
from scorebook.schemas.star import STAR_TABLES
from scorebook.session import create_spark_session
from scorebook.sources.landing import (
    landing_from_folder,
    read_landing,
    read_landing_stream,
)
from scorebook.sources.streams import read_table_stream
from scorebook.sources.tables import Warehouse
from scorebook.streaming import ingest, monitoring, results, scores

# Maps each stream name to its start function and source tables.
STREAMS = {
    "ball-log": (ingest.start_ball_log, [MATCH_RAW]),
    "scoreboard": (scores.start_scoreboard, [MATCH_DELIVERIES]),
    "match-scores": (scores.start_match_scores, [MATCH_HEADERS, MATCH_DELIVERIES]),
    "season-records": (results.start_season_records, [MATCH_RAW]),
    "upload-windows": (monitoring.start_upload_windows, [MATCH_RAW]),
}


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output_path)


def _load_venue_rules(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        built_in_venue_rules(spark)
        if path is None
        else spark.read.schema(VENUE_RULES.schema).parquet(path)
    )


def _cmd_build(spark: SparkSession, args: Namespace) -> None:
    rules = _load_venue_rules(spark, args.rules)
    build_warehouse(
        spark,
        args.landing,
        args.warehouse,
        args.export,
        rules,
        args.corrected,
        args.resume,
    )
    export = Export(spark, args.export)
    warehouse_inventory(Warehouse(spark, args.warehouse), export).show(truncate=False)
    print(f"The CSV folders are in {export.folder().path}")


def _cmd_update(spark: SparkSession, args: Namespace) -> None:
    files = landing_from_folder(spark, args.landing)
    rules = _load_venue_rules(spark, args.rules)
    print(
        json.dumps(
            update_warehouse(
                files, rules, Warehouse(spark, args.warehouse), not args.recheck
            )._asdict()
        )
    )


def _cmd_changes(spark: SparkSession, args: Namespace) -> None:
    _show_or_write(
        detect_listing_changes(args.landing, Warehouse(spark, args.warehouse)),
        args.output,
    )


def _cmd_peek(spark: SparkSession, args: Namespace) -> None:
    _show_or_write(
        extract_document_roots(read_landing(spark, args.landing, args.file)),
        args.output,
    )


def _cmd_merge_venues(spark: SparkSession, args: Namespace) -> None:
    merge_venues(_load_venue_rules(spark, args.rules), Warehouse(spark, args.warehouse))


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    export = Export(spark, args.export)
    export.publish(Warehouse(spark, args.warehouse).read_all(STAR_TABLES))
    print(export.folder().path)


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    result = load_new_files(
        landing_from_folder(spark, args.landing),
        Warehouse(spark, args.warehouse),
        not args.recheck,
    )
    print(json.dumps(result._asdict()))


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    files = read_landing_stream(spark, args.landing, args.files_per_batch)
    ingest.start_raw_load(
        files, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    start_query, specs = STREAMS[args.name]
    sources = (
        read_table_stream(
            spark, spec, f"{args.data}/{spec.name}.parquet", args.files_per_batch
        )
        for spec in specs
    )
    start_query(
        *sources, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    _show_or_write(
        get_all_jobs()[args.job](spark, args.data, **args.options), args.output
    )


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    register_views(Warehouse(spark, args.warehouse))
    _show_or_write(spark.sql(args.statement), args.output)


def _build_parser() -> ArgumentParser:
    def make_parent_parser(flag: str, **kwargs: object) -> ArgumentParser:
        parent = ArgumentParser(add_help=False)
        parent.add_argument(flag, **kwargs)
        return parent

    landing = make_parent_parser(
        "--landing", required=True, help="folder of plain or gzip JSON files"
    )
    warehouse = make_parent_parser(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    export = make_parent_parser(
        "--export", required=True, help="folder for CSV exports"
    )
    rules = make_parent_parser(
        "--rules", help="Parquet table of venue rules, in place of the built-in ones"
    )
    data = make_parent_parser(
        "--data",
        required=True,
        help="folder of input tables, each named <table>.parquet",
    )
    output = make_parent_parser(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    recheck = make_parent_parser(
        "--recheck",
        action="store_true",
        help="also read files whose time and size are unchanged",
    )
    trigger = make_parent_parser(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    trigger.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )

    parser = ArgumentParser(
        prog="scorebook", description="A cricket warehouse on Apache Spark."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    build_parser = add_command(
        "build",
        _cmd_build,
        "build all layers and export the star",
        landing,
        warehouse,
        export,
        rules,
    )
    build_parser.add_argument(
        "--corrected",
        action="store_true",
        help="count each ball once and find players by team",
    )
    build_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish the last build instead of starting anew",
    )

    add_command(
        "update",
        _cmd_update,
        "carry new and corrected files through all layers",
        landing,
        warehouse,
        rules,
        recheck,
    )
    add_command(
        "merge-venues",
        _cmd_merge_venues,
        "apply new venue rules to the stored star",
        warehouse,
        rules,
    )
    add_command(
        "export",
        _cmd_export,
        "publish the changed tables of the stored star as CSV",
        warehouse,
        export,
    )
    add_command(
        "changes",
        _cmd_changes,
        "compare the landing folder with its last listing",
        landing,
        warehouse,
        output,
    )
    add_command(
        "peek", _cmd_peek, "show the documents of one landed file", landing, output
    ).add_argument("file")
    add_command(
        "load",
        _cmd_load,
        "append new files to the raw table",
        landing,
        warehouse,
        recheck,
    )
    add_command(
        "watch",
        _cmd_watch,
        "stream files into the raw table",
        landing,
        warehouse,
        trigger,
    )

    stream_parser = add_command(
        "stream", _cmd_stream, "keep a live table current", data, warehouse, trigger
    )
    stream_parser.add_argument("name", choices=STREAMS)

    run_parser = add_command(
        "run", _cmd_run, "run one job on a folder of input tables", data, output
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the job's options as a JSON object",
    )

    add_command(
        "sql", _cmd_sql, "query the warehouse with Spark SQL", warehouse, output
    ).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(create_spark_session(args.cores), args)

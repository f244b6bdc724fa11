"""Run reports, load jobs, streaming jobs and queries on places, bike trips and ratings.

An input is a file, folder or glob. Its format is taken from a prefix such as csv:: if present,
otherwise from its extension, and defaults to Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roamrank.jobs import loads, runner
from roamrank.plans import catalog
from roamrank.session import build_session
from roamrank.sources.readers import read_input
from roamrank.storage import versions
from roamrank.storage.table import VersionedTable
from roamrank.streaming import model_refresh, ratings, runtime, trips

# Report parameter name -> (CLI flag, argparse options).
REPORT_CLI_OPTIONS = {
    "places_path": ("--places", {"help": "the places register"}),
    "trips_path": ("--trips", {"help": "the trips"}),
    "zones_path": ("--zones", {"help": "the city zones"}),
    "ratings_path": ("--ratings", {"help": "the ratings"}),
    "movies_path": ("--movies", {"help": "the movies"}),
    "products_path": ("--products", {"help": "the product catalog"}),
    "output": ("--output", {"help": "folder for the report's files"}),
    "point": ("--point", {"type": float, "nargs": 2, "metavar": ("LAT", "LON")}),
    "k": ("--length", {"type": int, "help": "rows per list"}),
    "below": ("--below", {"type": float, "help": "ratings under this are low"}),
    "target": ("--target", {"type": int, "help": "the movie to compare with"}),
    "genre_names": ("--genres", {"nargs": "+", "help": "the genres to report"}),
    "more_than": (
        "--more-than",
        {"type": int, "help": "rank movies with more ratings than this"},
    ),
    "seed": ("--seed", {"type": int, "help": "seed of the split and the model"}),
}
# Target table name -> load job.
LOAD_JOBS = {
    "trips": loads.load_trips,
    "movie_ratings": loads.load_movie_ratings,
    "products": loads.load_catalog,
    "places": loads.load_places,
}
# Job name -> (job function, streaming source table, optional static table).
STREAMING_JOBS = {
    "station_traffic": (trips.station_traffic, "trips", None),
    "zone_traffic": (trips.zone_traffic, "trips", "zones"),
    "distance_stats": (trips.distance_stats, "trips", None),
    "genre_leaderboard": (ratings.genre_leaderboard, "movie_ratings", "movies"),
    "low_rating_feed": (ratings.low_rating_feed, "product_ratings", "products"),
    "model_refresh": (
        model_refresh.refresh_factor_model,
        "rating_lines",
        "movie_ratings",
    ),
}


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kwargs = {
        name: value for name, value in vars(args).items() if name in REPORT_CLI_OPTIONS
    }
    return runner.REPORTS[args.name].run(spark, **kwargs)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return runner.run_reports(spark, args.data_dir, args.output, args.jobs)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines_df = loads.ingest_files(spark, args.files, args.output)
    initial_df = read_input(spark, args.initial, args.table) if args.initial else None
    return LOAD_JOBS[args.table](lines_df, args.output, initial_df).read()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    job, source_table, static_table = STREAMING_JOBS[args.name]
    inputs = [
        runtime.read_parquet_stream(
            spark, args.folder, source_table, args.files_per_batch
        )
    ]
    if static_table:
        inputs.append(read_input(spark, args.static, static_table))
    job(*inputs, args.output, every=args.every).awaitTermination()
    result_table = runtime.get_result_table(spark, args.output)
    return result_table.read() if result_table.exists() else None


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kwargs = {"output": args.output} if "output" in args else {}
    return catalog.discover_queries()[args.name](spark, args.data_dir, **kwargs)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return VersionedTable(spark, args.table).read()


def _list_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.compact:
        VersionedTable(spark, args.output).compact()
    print("current", versions.require_version(spark, args.output).folder)
    for folder in versions.list_superseded_folders(spark, args.output):
        print("superseded", folder)


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _add_subcommand(
    subparsers, name: str, summary: str, run: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    parser.set_defaults(run=run)
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roamrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command_group(name: str, summary: str):
        group_parser = subparsers.add_parser(name, help=summary, description=summary)
        return group_parser.add_subparsers(dest="name", required=True, metavar="NAME")

    reports = add_command_group("report", "Run one report on the given inputs.")
    for name, report in runner.REPORTS.items():
        command = _add_subcommand(reports, name, _summary(report.run), _run_report)
        for parameter in list(inspect.signature(report.run).parameters.values())[1:]:
            flag, options = REPORT_CLI_OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            command.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **options,
            )

    command = _add_subcommand(
        subparsers, "run-all", _summary(runner.run_reports), _run_all
    )
    command.add_argument("data_dir", help="folder of Parquet tables")
    command.add_argument("output", help="folder for the results")
    command.add_argument(
        "--jobs", nargs="+", choices=runner.REPORTS, default=[*runner.REPORTS]
    )

    command = _add_subcommand(
        subparsers, "load", "Merge delivered text files into a table.", _run_load
    )
    command.add_argument("table", choices=LOAD_JOBS)
    command.add_argument(
        "files", help="the delivered files; later runs, then names, are newer"
    )
    command.add_argument("output", help="folder of the table and its quarantine")
    command.add_argument("--initial", help="rows to start the table with")

    streams = add_command_group(
        "stream", "Keep a result current as files land in a folder."
    )
    for name, (job, source_table, static_table) in STREAMING_JOBS.items():
        command = _add_subcommand(streams, name, _summary(job), _run_stream)
        command.add_argument(
            "folder", help=f"where Parquet files of {source_table} land"
        )
        if static_table:
            command.add_argument(
                "static", metavar=static_table, help=f"the {static_table} table"
            )
        command.add_argument(
            "output", help="folder of the result and the stream's progress"
        )
        command.add_argument(
            "--every", help="such as '1 minute'; without it, catch up and end"
        )
        command.add_argument("--files-per-batch", type=int)

    queries = add_command_group(
        "query", "Run a ready-made query on a folder of Parquet tables."
    )
    for name, query in catalog.discover_queries().items():
        command = _add_subcommand(queries, name, _summary(query), _run_query)
        command.add_argument("data_dir", help="folder of Parquet tables")
        if "output" in inspect.signature(query).parameters:
            command.add_argument(
                "--output", default="", help="folder for what the query stores"
            )

    command = _add_subcommand(
        subparsers, "show", "Read the current version of a stored table.", _show_table
    )
    command.add_argument("table", help="the table's folder")

    command = subparsers.add_parser(
        "versions", help="List an output's current and unused versions."
    )
    command.add_argument("output", help="folder of a stored table or an export")
    command.add_argument(
        "--compact", action="store_true", help="first rewrite a table as one"
    )
    command.set_defaults(run=_list_versions)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    result_df = args.run(spark, args)
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=60)

"""Film catalogue analytics on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from logging.handlers import RotatingFileHandler

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from filmstrata.bronze.audit import audit_files
from filmstrata.bronze.documents import BronzeStore
from filmstrata.bronze.reconcile import reconcile_folder
from filmstrata.jobs import discover_jobs
from filmstrata.plans.medallion import download_and_run, run_from_landing
from filmstrata.plans.refresh import refetch_and_rebuild
from filmstrata.session import build_session
from filmstrata.sources.csv_folder import write_csv
from filmstrata.sources.json_folder import read_json_folder
from filmstrata.sources.service import FilmService

API_KEY_VARIABLE = "FILMSTRATA_API_KEY"
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:31}{inspect.getdoc(job)}")
        return
    _configure_logging(args.log_level, args.log_file)
    result = args.action(args)
    if args.csv:
        write_csv(result, args.csv, mode="errorifexists")
    else:
        result.show(args.rows, truncate=60)


def _run_job(args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    options = dict(args.set) | ({"output_dir": args.output} if args.output else {})
    parameters = inspect.signature(job).parameters
    accepted = list(parameters)[2:]
    if unknown := sorted(set(options) - set(accepted)):
        raise SystemExit(
            f"{args.job} takes no {', '.join(unknown)}; its parameters are {accepted}"
        )
    for name, value in options.items():
        if isinstance(parameters[name].default, tuple) and not isinstance(value, list):
            options[name] = [value]
    return job(_get_session(args), args.data, **options)


def _build_service(args: argparse.Namespace) -> FilmService:
    if not (api_key := os.environ.get(API_KEY_VARIABLE)):
        raise SystemExit(f"set {API_KEY_VARIABLE} to the key of the film service")
    parameters = dict(text.partition("=")[::2] for text in args.parameter)
    return FilmService(
        args.base_url, api_key, pause_seconds=args.pause, parameters=parameters
    )


def _fetch(args: argparse.Namespace) -> DataFrame:
    service = _build_service(args)
    spark = _get_session(args)
    if args.requests:
        requests = spark.read.parquet(args.requests)
    else:
        ids = spark.createDataFrame(
            [(movie_id,) for movie_id in args.ids], "movie_id bigint"
        )
        requests = ids.withColumn("requested_at", current_timestamp())
    existing_files = (
        read_json_folder(spark, args.earlier_files) if args.earlier_files else None
    )
    return download_and_run(
        requests, service, existing_files, args.output, args.workers
    )


def _refetch(args: argparse.Namespace) -> DataFrame:
    service = _build_service(args)
    spark = _get_session(args)
    refetch_requests = spark.read.parquet(args.requests) if args.requests else None
    bronze = BronzeStore(spark, f"{args.output}/bronze")
    return refetch_and_rebuild(
        bronze, service, args.output, refetch_requests, args.workers
    )


def _audit(args: argparse.Namespace) -> DataFrame:
    return audit_files(
        read_json_folder(_get_session(args), args.files, with_hidden=True)
    )


def _reconcile(args: argparse.Namespace) -> DataFrame:
    return reconcile_folder(
        _get_session(args).read.parquet(args.requests), args.files, args.output
    )


def _load(args: argparse.Namespace) -> DataFrame:
    spark = _get_session(args)
    files = read_json_folder(spark, args.files, multiline=not args.json_lines)
    return run_from_landing(files, args.files, args.output)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(master=args.master, settings=dict(args.conf))


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = dict(
        type=_parse_key_value, action="append", default=[], metavar="NAME=VALUE"
    )
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    common.add_argument(
        "--csv", help="write the result to this new folder instead of showing it"
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")
    common.add_argument("--log-level", choices=LOG_LEVELS, default="INFO")
    common.add_argument("--log-file", help="also log to this file, which is rotated")

    parser = argparse.ArgumentParser(prog="filmstrata", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all jobs")

    run = commands.add_parser(
        "run", parents=[common], help="run a job on a folder of tables"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument("--output", help="the folder for the tables that the job writes")
    run.add_argument("--set", help="a parameter of the job", **key_value_kwargs)
    run.set_defaults(action=_run_job)

    api_common = argparse.ArgumentParser(add_help=False, parents=[common])
    api_common.add_argument(
        "--base-url", required=True, help="the address of the film service"
    )
    api_common.add_argument("--output", required=True, help="the folder for all layers")
    api_common.add_argument(
        "--workers", type=int, default=8, help="how many tasks call at once"
    )
    api_common.add_argument(
        "--pause", type=float, default=0.25, help="seconds to wait after a film"
    )
    api_common.add_argument(
        "--parameter",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="sent with each call",
    )

    fetch = commands.add_parser(
        "fetch",
        parents=[api_common],
        help="download films and run the whole flow on them",
    )
    id_group = fetch.add_mutually_exclusive_group(required=True)
    id_group.add_argument(
        "--requests", help="a Parquet table of movie_id and requested_at"
    )
    id_group.add_argument(
        "--ids", type=int, nargs="+", help="the wanted ids themselves"
    )
    fetch.add_argument(
        "--earlier-files", help="a folder of movie_id=<id>.json files to include"
    )
    fetch.set_defaults(action=_fetch)

    refetch = commands.add_parser(
        "refetch",
        parents=[api_common],
        help="download incomplete, unreleased and old films again",
    )
    refetch.add_argument("--requests", help="the list that the job refetch_list wrote")
    refetch.set_defaults(action=_refetch)

    load = commands.add_parser(
        "load",
        parents=[common],
        help="build all layers from a folder of JSON documents",
    )
    load.add_argument("--files", required=True, help="the folder of documents")
    load.add_argument(
        "--json-lines", action="store_true", help="each line is a document"
    )
    load.add_argument("--output", required=True, help="the folder for all layers")
    load.set_defaults(action=_load)

    audit = commands.add_parser(
        "audit", parents=[common], help="count a folder's files by state"
    )
    audit.add_argument("--files", required=True, help="the folder of documents")
    audit.set_defaults(action=_audit)

    reconcile = commands.add_parser(
        "reconcile",
        parents=[common],
        help="compare a folder of documents with the wanted ids",
    )
    reconcile.add_argument("--files", required=True, help="the folder of documents")
    reconcile.add_argument(
        "--requests", required=True, help="a Parquet table with movie_id"
    )
    reconcile.add_argument(
        "--output", required=True, help="the folder for the list of open ids"
    )
    reconcile.set_defaults(action=_reconcile)
    return parser


def _parse_key_value(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _configure_logging(level: str, log_file: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        handlers.append(
            RotatingFileHandler(log_file, maxBytes=10 * 2**20, backupCount=5)
        )
    logging.basicConfig(
        handlers=handlers, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("filmstrata").setLevel(level)

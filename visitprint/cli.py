"""The command line: `python -m visitprint COMMAND`, or `spark-submit visitprint/__main__.py COMMAND`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from visitprint import jobs
from visitprint.errors import InputError, JobError
from visitprint.functions.sql import register_functions
from visitprint.learning.boosting import BoostingSettings
from visitprint.learning.model import UserModel, load_model
from visitprint.operators.workspace import temporary_tables
from visitprint.plans.catalog import find_queries
from visitprint.session import build_session
from visitprint.sources.delimited import load_inputs
from visitprint.sources.request_store import DailyRequestStore
from visitprint.sources.schemas import DELIVERIES_SCHEMA
from visitprint.sources.tables import Tables
from visitprint.streaming.aggregates import (
    CategorySharesStream,
    HourlyQualityStream,
    UserStatsStream,
)
from visitprint.streaming.base import Feed, StreamJob
from visitprint.streaming.bursts import BurstStream
from visitprint.streaming.dedup import DedupStream
from visitprint.streaming.ingest import DeliveryStream, EventStream
from visitprint.streaming.scoring import ScoreStream
from visitprint.streaming.sessions import SessionStream

WINDOWED_JOBS = {"bursts": BurstStream, "sessions": SessionStream}
DELIVERY_JOBS = {"deliveries": DeliveryStream, "dedup": DedupStream, **WINDOWED_JOBS}
STREAM_JOBS = (
    *DELIVERY_JOBS,
    "events",
    "user-stats",
    "category-shares",
    "hourly-quality",
    "scores",
)
TABLE_ARG_OPTIONS = {
    "nargs": "+",
    "choices": jobs.INPUT_FILES,
    "default": (),
    "metavar": "TABLE",
}

PATH_ARG_HELP = {
    "inputs": f"folder that holds {', '.join(jobs.INPUT_FILES.values())}",
    "tables": "folder of typed Parquet tables",
    "output": "folder for the results",
    "model": "folder of a saved model",
    "predictions": "folder for the prediction files",
    "store": "folder in which the job keeps its tables and its progress",
    "feed": "folder in which Parquet files keep arriving",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("visitprint").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with temporary_tables(spark):
            options.command(spark, options)
    except JobError as error:
        print(f"visitprint: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitprint", description="Predict a binary user label from request logs."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *locations: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in locations:
            subparser.add_argument(
                f"--{name}", required=True, metavar="PATH", help=PATH_ARG_HELP[name]
            )
        return subparser

    whole = add(run, "inputs", "output")
    loading = add(load, "inputs", "tables")
    training = add(train, "tables", "output")
    for subparser in (whole, loading):
        for name, file in jobs.INPUT_FILES.items():
            subparser.add_argument(
                _to_cli_flag(name), metavar="PATH", help=f"read this instead of {file}"
            )
        subparser.add_argument(
            "--multiline",
            **TABLE_ARG_OPTIONS,
            help="inputs known to have line breaks inside quotes",
        )
    loading.add_argument("--only", **TABLE_ARG_OPTIONS, help="load just these tables")
    for subparser in (whole, training):
        for setting in fields(BoostingSettings):
            subparser.add_argument(
                _to_cli_flag(setting.name),
                type=setting.type,
                default=setting.default,
                help="%(default)s",
            )
    training.add_argument(
        "--until",
        type=int,
        metavar="ROUND",
        help="pause after this round, saving the state",
    )
    training.add_argument(
        "--resume",
        action="store_true",
        help="go on from the saved state, with its settings",
    )
    add(score, "tables", "model", "predictions")
    add(ingest, "tables", "store")

    querying = add(query, "tables")
    querying.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--output",
        metavar="PATH",
        help="where the query saves its model, export, store or report",
    )
    querying.add_argument(
        "--model",
        metavar="PATH",
        help="a saved model to score with, instead of training one",
    )
    asking = add(sql, "tables")
    asking.add_argument(
        "statement",
        help="may use the tables by name, and functions such as referer_domain",
    )
    for subparser in (querying, asking):
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="a new folder for the rows; else they are shown",
        )

    streaming = add(stream, "feed", "store", "tables")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--model", metavar="PATH", help="saved model, for category-shares and scores"
    )
    streaming.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are processed",
    )
    streaming.add_argument(
        "--finish",
        action="store_true",
        help="the feed has ended: close all bursts or sessions",
    )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the input files, train, and write one prediction per roster row."""
    jobs.train_and_score(
        spark,
        _inputs(options),
        options.output,
        _build_settings(options),
        options.multiline,
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert the input files to typed tables."""
    inputs = _inputs(options)
    chosen = {name: inputs[name] for name in options.only or inputs}
    load_inputs(chosen, Tables(spark, options.tables), options.multiline)


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the training features, and train and save a model."""
    tables = Tables(spark, options.tables)
    jobs.train(
        tables,
        options.output,
        _build_settings(options),
        until=options.until,
        resume=options.resume,
    )


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the roster with a saved model."""
    jobs.score(Tables(spark, options.tables), options.model, options.predictions)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the delivered request files to a table with one folder per day."""
    DailyRequestStore(spark, options.store).add(Tables(spark, options.tables).log_files)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query."""
    function = find_queries()[options.name]
    locations = {
        name: path for name in ("output", "model") if (path := getattr(options, name))
    }
    if unused := sorted(
        locations.keys() - inspect.signature(function).parameters.keys()
    ):
        raise InputError(f"The query {options.name} takes no {_to_cli_flag(unused[0])}")
    _write_or_show(function(spark, options.tables, **locations), options)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the tables, with the decoding functions."""
    register_functions(spark)
    Tables(spark, options.tables).create_views()
    _write_or_show(spark.sql(options.statement), options)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stored table current as files arrive."""
    if options.finish and (options.job not in WINDOWED_JOBS or options.interval):
        raise InputError(
            "--finish is for the bursts and sessions streams, without --interval"
        )
    job = _build_stream_job(Tables(spark, options.tables), options)
    if options.finish:
        job.finish()
    else:
        job.start(options.interval).awaitTermination()


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=60)


def _build_stream_job(tables: Tables, options: argparse.Namespace) -> StreamJob:
    def model() -> UserModel:
        if not options.model:
            raise InputError(f"The {options.job} stream needs --model")
        return load_model(tables.spark, options.model)

    feed = Feed(tables.spark, options.feed)
    store = options.store
    match options.job:
        case job if job in DELIVERY_JOBS:
            return DELIVERY_JOBS[job](
                Feed(tables.spark, options.feed, DELIVERIES_SCHEMA), store
            )
        case "events":
            return EventStream(
                feed, store, tables.test_users, tables.referer_vectors, tables.geo_info
            )
        case "user-stats":
            return UserStatsStream(feed, store, tables.referer_vectors)
        case "category-shares":
            return CategorySharesStream(feed, store, model().layout.levels)
        case "hourly-quality":
            return HourlyQualityStream(
                feed, store, tables.referer_vectors, tables.geo_info
            )
        case _:
            return ScoreStream(
                feed,
                store,
                model(),
                tables.test_users,
                tables.referer_vectors,
                tables.geo_info,
            )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _inputs(options: argparse.Namespace) -> dict[str, str]:
    return {
        name: getattr(options, name) or path
        for name, path in jobs.input_paths(options.inputs).items()
    }


def _build_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{
            setting.name: getattr(options, setting.name)
            for setting in fields(BoostingSettings)
        }
    )

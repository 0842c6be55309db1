"""Command-line interface for the courtcast jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from courtcast.core import files
from courtcast.core.workspace import get_details_folder
from courtcast.jobs import forecast, intake, verify
from courtcast.models.boosting import PRIMARY
from courtcast.models.ensemble import ForecastSettings
from courtcast.models.store import UnusableStoreError
from courtcast.operators.comparison import COMPARED
from courtcast.session import SINGLE_MACHINE_SETTINGS, build_session
from courtcast.sources.csv_files import READ_OPTIONS
from courtcast.sources.league_files import MalformedNumberError
from courtcast.sources.stored import DeliveryConflictError, store
from courtcast.sources.tables import MissingColumnError, read_table, require_columns

# Errors caused by invalid user input, reported as a message without a traceback.
_INPUT_ERRORS = (
    *(FileNotFoundError, FileExistsError, NotADirectoryError),
    *(
        MissingColumnError,
        MalformedNumberError,
        DeliveryConflictError,
        UnusableStoreError,
    ),
)


def _build_settings(args: argparse.Namespace) -> ForecastSettings:
    return ForecastSettings().with_schedule(args.trees, args.learning_rate)


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train on a folder of league CSV files and predict the matchups in its request template."""
    options = _build_settings(args), args.single_file, not args.literal_text
    return forecast.run_forecast(
        spark, args.data_dir, args.output, *options
    ).summary.asDict()


def _run_preflight(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Read a data folder as the forecast does and write a report of each request's missing inputs, without training."""
    summary_df = forecast.run_preflight(
        spark, args.data_dir, args.output, not args.literal_text
    ).summary
    return dict(summary_df.select("status", "requests").collect())


def _run_train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train both models and save them with the team features for later scoring."""
    forecast.run_training(
        spark, args.data_dir, args.store, _build_settings(args), not args.literal_text
    )
    return {"store": args.store}


def _run_score(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score a request file using saved features and models."""
    return forecast.run_scoring(
        spark, args.store, args.requests, args.output, args.single_file
    ).summary.asDict()


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compare a prediction file with an archived one. Fails only on structural differences."""
    return verify.verify_files(spark, args.generated, args.archived).first().asDict()


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Restore exact copies of the archived files from the submission_files table."""
    report_df = verify.restore_archive(
        read_table(spark, args.tables_dir, "submission_files"), args.output
    )
    return dict(report_df.groupBy("status").count().collect())


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Checksum and verify prediction files using a CSV of (path, reference_path) pairs, and restore the references."""
    if not files.exists(spark, args.pairs):
        raise FileNotFoundError(f"No list of pairs at {args.pairs}")
    pairs_df = spark.read.options(**READ_OPTIONS).csv(files.escape_glob(args.pairs))
    require_columns(pairs_df.columns, ["path", "reference_path"], args.pairs)
    report_df = store(
        verify.audit_folder(spark, args.folder, pairs_df, args.output),
        f"{get_details_folder(args.output)}/report",
    )
    return dict(
        report_df.fillna({"status": "unlisted"}).groupBy("status").count().collect()
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load a folder of league CSV files into typed tables, and write a load report and a profile of every column."""
    tables = intake.ingest_league_folder(
        spark, args.data_dir, args.output, args.missing_text
    )
    store(intake.column_profile(tables), f"{args.output}/column_profile")
    report_df = store(intake.load_report(tables), f"{args.output}/load_report")
    return dict(report_df.groupBy("table_name").sum("row_count").collect())


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a predefined query over a folder of typed tables. Auxiliary outputs are written to PATH.details."""
    available_options = {
        "output_dir": get_details_folder(args.output),
        "settings": _build_settings(args),
    }
    options = {
        name: value
        for name, value in available_options.items()
        if name in inspect.signature(args.query).parameters
    }
    return {
        "row_count": store(
            args.query(spark, args.tables_dir, **options), args.output
        ).count()
    }


def _resolve_query(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"courtcast.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"courtcast.plans has no query {name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument(
        "--trees",
        type=int,
        default=PRIMARY.trees,
        help="per model (default %(default)s)",
    )
    training_parser.add_argument(
        "--learning-rate",
        type=float,
        default=PRIMARY.learning_rate,
        help="(default %(default)s)",
    )
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--literal-text",
        action="store_true",
        help="take words such as NA in text columns as names",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file instead of a folder of parts",
    )

    parser = argparse.ArgumentParser(
        prog="courtcast", description="Tournament forecasts on Spark."
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, path_flags: list[str], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "forecast",
        _run_forecast,
        ["--data-dir", "--output"],
        input_parser,
        training_parser,
        output_parser,
    )
    add_command("preflight", _run_preflight, ["--data-dir", "--output"], input_parser)
    add_command(
        "train", _run_train, ["--data-dir", "--store"], input_parser, training_parser
    )
    add_command(
        "score", _run_score, ["--store", "--requests", "--output"], output_parser
    )
    add_command("verify", _run_verify, ["--generated", "--archived"])
    add_command("restore", _run_restore, ["--tables-dir", "--output"])
    add_command("audit", _run_audit, ["--folder", "--pairs", "--output"])
    ingest_parser = add_command("ingest", _run_ingest, ["--data-dir", "--output"])
    ingest_parser.add_argument(
        "--missing-text",
        action="store_true",
        help="read words such as NA as null in text columns too",
    )
    query_parser = add_command(
        "query", _run_query, ["--tables-dir", "--output"], training_parser
    )
    query_parser.add_argument(
        "query",
        type=_resolve_query,
        help="module and name, such as ratings.elo_leaderboard",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as a line of JSON, and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = (
        build_session("local[*]", SINGLE_MACHINE_SETTINGS)
        if args.local
        else build_session()
    )
    try:
        report = args.run(spark, args)
    except _INPUT_ERRORS as error:
        print(f"courtcast: {error}", file=sys.stderr)
        return 2
    print(json.dumps(report))
    return 0 if report.get("status", COMPARED) == COMPARED else 1

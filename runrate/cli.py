"""Command-line interface: `python -m runrate JOB INPUT [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from runrate.config import ForecastConfig
from runrate.plans.acquisition import jobs as acquisition
from runrate.plans.budget import jobs as budget
from runrate.plans.budget import revisions, variants
from runrate.plans.customers import jobs as customers
from runrate.plans.flash import jobs as flash
from runrate.plans.flash import reviews
from runrate.plans.loading import archives, upserts
from runrate.plans.loading import jobs as loading
from runrate.plans.offers import jobs as offers
from runrate.plans.publishing import reports, runs
from runrate.plans.quality import jobs as quality
from runrate.plans.quality import reconciliation
from runrate.plans.retention import jobs as retention
from runrate.session import get_spark
from runrate.sources import named_tables
from runrate.sources.tables import TableSource
from runrate.storage import Namespace, write_table
from runrate.streaming import jobs as streams

_JOB_MODULES = (
    runs,
    reports,
    budget,
    variants,
    revisions,
    retention,
    acquisition,
    offers,
    flash,
    reviews,
    customers,
    quality,
    reconciliation,
    loading,
    archives,
    upserts,
    streams,
)
# Supported names for a job's input parameter, with their help text.
_INPUT_HELP = {
    "data_dir": "folder of the input tables, or with --catalog their namespace",
    "tables": "namespace of the input tables",
    "delivery_dir": "folder in which snapshot files are delivered",
}
# Additional parameters exposed as CLI options for the jobs that accept them.
_OPTION_SPECS = {
    "sheets_dir": {"help": "folder of the worksheets, as <scenario>/<sheet>.csv"},
    "curve_file": {"help": "CSV file of retention curves"},
    "archive_dir": {"help": "folder of the snapshot archive"},
    "namespace": {
        "help": "namespace of the catalog in which the result tables are published"
    },
    "rebuild": {
        "action": "store_true",
        "help": "start afresh from the source files that are there now",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions by name: those whose first two parameters are `spark` and a supported input."""
    signature_prefixes = [["spark", name] for name in _INPUT_HELP]
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] in signature_prefixes
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("runrate").setLevel(logging.INFO)
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(args, name) for name in _OPTION_SPECS if name in parameters
    }
    try:
        source = _resolve_source(args)
        if "config" in parameters:
            job_kwargs["config"] = _build_config(args, parameters["config"].default)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(f"unusable settings: {exc}")
    output_dir = args.output
    if "output_dir" in parameters:
        job_kwargs["output_dir"], output_dir = output_dir, None

    spark = get_spark(args.master)
    result = job(spark, source, **job_kwargs)
    if args.table:
        namespace, _, name = args.table.rpartition(".")
        result = Namespace(
            spark, namespace or spark.catalog.currentDatabase(), output_dir
        ).replace(name, result)
    elif output_dir:
        result = write_table(result, output_dir)
    result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="runrate", description="Subscription revenue forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring, parameters = inspect.getdoc(job), inspect.signature(job).parameters
        input_param = list(parameters)[1]
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument("input", help=_INPUT_HELP[input_param])
        if input_param == "data_dir":
            command.add_argument(
                "--catalog",
                action="store_true",
                help="read the inputs by name from the catalog",
            )
        if input_param != "delivery_dir":
            command.add_argument(
                "--source",
                action="append",
                metavar="INPUT=TABLE",
                help="an input named otherwise",
            )
        command.set_defaults(catalog=input_param == "tables", source=[])
        command.add_argument("--output", help="folder in which the result is stored")
        command.add_argument(
            "--table",
            metavar="NAMESPACE.NAME",
            help="catalog table as which the result is published",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for option in (option for option in _OPTION_SPECS if option in parameters):
            required = parameters[option].default is inspect.Parameter.empty
            command.add_argument(
                f"--{option.replace('_', '-')}",
                required=required,
                **_OPTION_SPECS[option],
            )
        if "config" in parameters:
            command.add_argument(
                "--config",
                type=Path,
                help="JSON file of settings that differ from the defaults",
            )
            command.add_argument(
                "--run-date",
                type=date.fromisoformat,
                help="move the whole calendar to this day",
            )
            command.add_argument(
                "--as-of", type=date.fromisoformat, help="day on which the flash stands"
            )
    return parser


def _resolve_source(args: argparse.Namespace) -> TableSource:
    if args.catalog:
        return named_tables(
            args.input, **dict(pair.split("=", 1) for pair in args.source)
        )
    if args.source:
        raise ValueError("--source needs --catalog")
    return args.input


def _build_config(
    args: argparse.Namespace, base_config: ForecastConfig
) -> ForecastConfig:
    config = (
        base_config.with_json(args.config.read_text()) if args.config else base_config
    )
    if args.run_date:
        config = config.rolled_to(args.run_date)
    return replace(config, as_of=args.as_of or config.as_of)

"""Command-line interface. See ``python -m floorgauge --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from floorgauge import audits, models, reports
from floorgauge.plans.etl import full_etl
from floorgauge.plans.exports import star_export
from floorgauge.plans.imports import import_csv, import_logs, import_tiers
from floorgauge.plans.incremental import catch_up_oee, restate_facts
from floorgauge.plans.nightly import inbox_to_kpis
from floorgauge.plans.repair import staging_repair
from floorgauge.plans.seeding import seed_all
from floorgauge.plans.staging import shift_cascade_delete, staging_load
from floorgauge.reports.dashboard import dashboard_refresh
from floorgauge.session import build_session
from floorgauge.sources.warehouse import Warehouse
from floorgauge.streaming.inbox import INBOX_VALIDATION
from floorgauge.streaming.oee import OEE_UPSERT
from floorgauge.streaming.quality import INSPECTION_WATCH, SCRAP_WATCH
from floorgauge.streaming.stops import DOWNTIME_RANKING, REPEAT_FAILURES

_FLAG = {"action": "store_true"}
_PERIOD = {
    "--period": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}
}

# Commands that write to a warehouse, each mapped to its job and the options passed to that job.
_JOBS = {
    "import-csv": (import_csv, {"--crlf": _FLAG, "--strict": _FLAG}),
    "import-logs": (import_logs, {"--strict": _FLAG}),
    "import-tiers": (import_tiers, {}),
    "seed": (seed_all, _PERIOD),
    "load": (staging_load, {"--strict": _FLAG, "--days-per-commit": {"type": int}}),
    "void": (shift_cascade_delete, {}),
    "repair": (staging_repair, {}),
    "refresh": (full_etl, {"--strict": _FLAG, **_PERIOD}),
    "catch-up": (catch_up_oee, {}),
    "restate": (restate_facts, {}),
    "nightly": (inbox_to_kpis, {"--event-facts": _FLAG, **_PERIOD}),
    "export": (star_export, {}),
    "dashboard": (dashboard_refresh, {}),
}

_STREAMS = {
    job.name: job
    for job in (
        INBOX_VALIDATION,
        OEE_UPSERT,
        DOWNTIME_RANKING,
        REPEAT_FAILURES,
        SCRAP_WATCH,
        INSPECTION_WATCH,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("floorgauge").setLevel(logging.INFO)
    result = options.pop("run")(build_session(), **options)
    if result is not None:
        result.show(truncate=False)


def available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Discover audits, reports and models: public read-only ``(spark, source)`` functions."""
    registry = {}
    for package in (audits, reports, models):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), inspect.isfunction)
            for name, function in members:
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "source"] and "target" not in parameters:
                    registry[name] = function
    return {
        name: registry[name]
        for name in sorted(registry)
        if not name.startswith(("_", "open_"))
    }


def _report(
    spark: SparkSession, name: str, source: str, output: str | None
) -> DataFrame | None:
    result = available_reports()[name](spark, source)
    return result if output is None else result.write.parquet(output)


def _stream(
    spark: SparkSession, name: str, source: str, target: str, **options
) -> None:
    _STREAMS[name].start(Warehouse(spark, target), source, **options).awaitTermination()


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floorgauge")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_path_arguments(command: argparse.ArgumentParser, writes: bool) -> None:
        command.add_argument("source", help="a folder of input tables, or a warehouse")
        if writes:
            command.add_argument("target", help="the warehouse to write to")

    for name, (job, options) in _JOBS.items():
        command = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        add_path_arguments(command, writes=True)
        for option, settings in options.items():
            command.add_argument(option, **settings)
        command.set_defaults(run=job)

    report = subparsers.add_parser(
        "report",
        help="Show or save an audit, a report or a model's result.",
        epilog="\n".join(
            f"{name:28}{_docstring_summary(f)}"
            for name, f in available_reports().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=available_reports(), metavar="name")
    add_path_arguments(report, writes=False)
    report.add_argument("--output", help="write all rows to this new Parquet folder")
    report.set_defaults(run=_report)

    stream = subparsers.add_parser("stream", help="Follow arriving log files.")
    stream.add_argument("name", choices=_STREAMS)
    add_path_arguments(stream, writes=True)
    stream.add_argument(
        "--landing", required=True, help="the folder with one subfolder per log"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files of a log in one batch"
    )
    stream.set_defaults(run=_stream)
    return parser

"""Command-line interface to run a streaming job, publish views to the topic, or run a job on stored tables."""

import argparse
import inspect
import logging
import secrets
import signal
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from threading import Event
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from viewmill import jobs, schemas
from viewmill.session import build_session
from viewmill.settings import Settings, SettingsError, parse_flag
from viewmill.sinks.topic import publish_views
from viewmill.sources.generator import generate_views
from viewmill.sources.kafka import CONNECTOR_PACKAGE
from viewmill.streaming import landing, report, runtime, silences, totals, windows

logger = logging.getLogger("viewmill")

STREAMS = {
    "report": report.start_report,
    "recording": landing.start_recording,
    "landing": landing.start_landing,
    "bounded-dedup": landing.start_bounded_dedup,
    "sliding-report": windows.start_sliding_report,
    "network-rollup": windows.start_network_rollup,
    "top-campaigns": windows.start_top_campaigns,
    "banner-runs": windows.start_banner_runs,
    "approx-view-counts": windows.start_approx_view_counts,
    "campaign-totals": totals.start_campaign_totals,
    "silence-alerts": silences.start_silence_alerts,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and input parameters."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_subcommand(
    subparsers, name: str, job: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand for the job, with help text from its docstring and options from its signature."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for option in _get_job_options(job):
        option_type, origin = option.annotation, typing.get_origin(option.annotation)
        if origin in (UnionType, Sequence):
            (option_type,) = (
                type_arg
                for type_arg in typing.get_args(option_type)
                if type_arg is not NoneType
            )
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type={
                bool: parse_flag,
                date: date.fromisoformat,
                datetime: _parse_timestamp,
            }.get(option_type, option_type),
            nargs="+" if origin is Sequence else None,
            default=option.default,
            help="default: %(default)s",
        )
    return parser


def _call_job(arguments: argparse.Namespace, *inputs):
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    return arguments.job(*inputs, **options)


@contextmanager
def _handle_shutdown_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, allowing a graceful shutdown instead of exiting mid-call."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _stream(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    with _handle_shutdown_signals() as stop_event:
        runtime.run(
            spark, lambda *inputs: _call_job(arguments, *inputs), settings, stop_event
        )


def _publish(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    if arguments.views:
        views = spark.read.schema(schemas.VIEW).parquet(arguments.views)
    else:
        # Reusing a seed generates the same view IDs, which the report would drop as duplicates.
        seed = secrets.randbits(63) if arguments.seed is None else arguments.seed
        views = generate_views(spark, arguments.generate, datetime.now(UTC), seed)
    publish_views(views, settings)


def _run(
    spark: SparkSession, _settings: Settings, arguments: argparse.Namespace
) -> None:
    result = _call_job(arguments, spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "viewmill", description="Reports over advertising view logs."
    )
    parser.set_defaults(output_name=Settings.output_name)
    commands = parser.add_subparsers(dest="command", required=True)

    stream_parser = commands.add_parser(
        "stream", help="run a streaming job; settings come from the environment"
    )
    stream_parser.set_defaults(action=_stream)
    job_subparsers = stream_parser.add_subparsers(metavar="JOB", required=True)
    for name, job in STREAMS.items():
        # Jobs that share an environment must not share a checkpoint.
        output_name = (
            Settings.output_name
            if job is report.start_report
            else name.replace("-", "_")
        )
        _add_job_subcommand(job_subparsers, name, job).set_defaults(
            output_name=output_name
        )

    publish_parser = commands.add_parser(
        "publish", help="send views to the topic that the environment names"
    )
    publish_parser.set_defaults(action=_publish)
    source_group = publish_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--views", metavar="PATH", help="a Parquet table of view records"
    )
    source_group.add_argument(
        "--generate",
        metavar="COUNT",
        type=int,
        help="make this many views of the last half hour",
    )
    publish_parser.add_argument(
        "--seed", type=int, help="for generated views; by default each run has its own"
    )

    run_parser = commands.add_parser("run", help="run a job on the tables in a folder")
    run_parser.set_defaults(action=_run)
    job_subparsers = run_parser.add_subparsers(metavar="JOB", required=True)
    for name in jobs.__all__:
        job = _add_job_subcommand(job_subparsers, name, getattr(jobs, name))
        job.add_argument("data_dir", help="the folder of the input tables")
        job.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 on success, 1 if the job fails, or 2 if a setting is invalid (nothing is started)."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        settings = Settings.from_environment(output_name=arguments.output_name)
    except SettingsError as error:
        logger.error("invalid setting %s", error)
        return 2
    logger.setLevel(settings.log_level)
    packages = (
        [CONNECTOR_PACKAGE]
        if settings.source == "kafka" and arguments.command in ("stream", "publish")
        else []
    )
    try:
        arguments.action(
            build_session(arguments.command, settings.log_level, packages),
            settings,
            arguments,
        )
    except Exception:
        logger.exception("%s failed", arguments.command)
        return 1
    return 0

"""Command-line interface. Run ``python -m tidegate --help``, or run the same module with ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.logs import LOGGER, log_to
from tidegate.plans.source_runs import (
    build_order_registry,
    replay_into,
    replay_sources,
    run_named_sources,
    run_sources_into,
)
from tidegate.policies import RetryPolicy
from tidegate.session import build_session
from tidegate.sinks.database import Database
from tidegate.sources.extractors import ExtractorRegistry


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    handler = log_to(sys.stderr, args.log_level, args.log_json)
    try:
        return args.command(args)
    finally:
        LOGGER.removeHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidegate", description="Reliable ingestion on Spark."
    )
    parser.add_argument("--log-level", default="INFO")
    parser.add_argument(
        "--log-json", action="store_true", help="log one JSON object per line"
    )
    parser.add_argument(
        "--extractor",
        action="append",
        default=[],
        metavar="NAME=MODULE.OBJECT",
        help="register an extractor of your own; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of the input tables")
    sink_parser = argparse.ArgumentParser(add_help=False)
    target_group = sink_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--destination", help="folder that holds one table per source"
    )
    target_group.add_argument(
        "--database",
        type=Database,
        metavar="URL",
        help="database that holds one table for all",
    )
    sink_parser.add_argument(
        "--dead-letters", required=True, help="folder of the dead-letter queue"
    )

    add_command("extractors", _list_extractors)

    run_parser = add_command("run", _run_sources, data_parser, sink_parser)
    run_parser.add_argument(
        "--checkpoints", required=True, help="folder of the checkpoint store"
    )
    run_parser.add_argument("sources", nargs="+")

    replay_parser = add_command(
        "replay", _replay_dead_letters, data_parser, sink_parser
    )
    replay_parser.add_argument(
        "--max-attempts", type=int, default=RetryPolicy.max_attempts
    )
    replay_parser.add_argument(
        "--base-delay", type=float, default=RetryPolicy.base_delay_s, metavar="SECONDS"
    )
    replay_parser.add_argument(
        "--error-type",
        help="replay every open entry of this type or its subtypes instead",
    )

    job_parser = add_command("job", _run_job, data_parser)
    job_parser.add_argument(
        "name", help="a job in this package, such as plans.order_loads.ingest_orders"
    )
    job_parser.add_argument(
        "--output",
        help="folder in which a job that writes keeps its tables between runs",
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def _list_extractors(args: argparse.Namespace) -> int:
    """List the extractor names that sources can be configured with."""
    print("\n".join(_build_registry(args).names))
    return 0


def _run_sources(args: argparse.Namespace) -> int:
    """Resume sources from their checkpoints. Exits with 1 if any has an unknown extractor."""
    sinks = (args.database or args.destination, args.dead_letters, args.checkpoints)
    if args.database:
        summary = run_sources_into(
            _get_or_create_session(),
            args.data,
            args.sources,
            *sinks,
            _build_registry(args),
        )
        print(f"{summary.loaded} rows written, {summary.dead_lettered} records queued")
        return 0
    report_df = run_named_sources(
        _get_or_create_session(), args.data, args.sources, *sinks, _build_registry(args)
    )
    report_df.show(len(args.sources), truncate=False)
    return 0 if report_df.filter("outcome <> 'ok'").isEmpty() else 1


def _replay_dead_letters(args: argparse.Namespace) -> int:
    """Retry the queued transient failures that are due."""
    policy = RetryPolicy(args.max_attempts, args.base_delay)
    replay_fn = replay_into if args.database else replay_sources
    sinks = (args.database or args.destination, args.dead_letters)
    resolved_count = replay_fn(
        _get_or_create_session(),
        args.data,
        *sinks,
        _build_registry(args),
        policy,
        args.error_type,
    )
    print(f"{resolved_count} entries resolved")
    return 0


def _run_job(args: argparse.Namespace) -> int:
    """Run one of the library's jobs or reports."""
    job = _import_object(f"tidegate.{args.name}")
    result_df: DataFrame = job(
        _get_or_create_session(),
        args.data,
        **({"output": args.output} if args.output else {}),
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_registry(args: argparse.Namespace) -> ExtractorRegistry:
    registry = build_order_registry()
    for plugin in args.extractor:
        name, _, import_path = plugin.partition("=")
        registry.register(name, _import_object(import_path))
    return registry


def _import_object(import_path: str):
    module, _, name = import_path.rpartition(".")
    return getattr(importlib.import_module(module), name)

"""The command line: launch configured jobs, run a ready-made query, or try out an endpoint."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pollwright.functions.clock import TICK_INTERVAL
from pollwright.plans.configuration import Configuration
from pollwright.plans.launcher import launch
from pollwright.queries.fetching import live_endpoint_test
from pollwright.queries.index import all_queries
from pollwright.registry.dry_run import preview_spec
from pollwright.session import create_session_builder
from pollwright.sources.transports import HttpTransport


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pollwright").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pollwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }

    launch_parser = subparsers.add_parser(
        "launch", help="run jobs of a JSON configuration"
    )
    launch_parser.add_argument("configuration", help="path of the configuration file")
    launch_parser.add_argument("jobs", nargs="+", help="names of the jobs to run")
    launch_parser.add_argument(
        "--checkpoints", required=True, help="shared folder that jobs resume from"
    )
    launch_parser.add_argument(
        "--interval",
        type=float,
        default=TICK_INTERVAL.seconds,
        help="seconds between ticks",
    )
    launch_parser.add_argument("--ticks", type=int, help="stop after this many ticks")
    launch_parser.add_argument(
        "--first-tick",
        type=datetime.fromisoformat,
        help="count ticks from here, not by the clock",
    )
    launch_parser.add_argument(
        "--set",
        dest="settings",
        help="a setting of the configuration",
        **assignment_kwargs,
    )
    launch_parser.set_defaults(command=_cmd_launch)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder that holds the tables")
    query_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the time to look at them"
    )
    query_parser.add_argument(
        "--set", dest="parameters", help="a parameter of the query", **assignment_kwargs
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet"
    )
    query_parser.set_defaults(command=_cmd_query)

    try_parser = subparsers.add_parser(
        "try", help="fetch a url and show what a metric spec reads from it"
    )
    try_parser.add_argument("url")
    try_parser.add_argument("spec", help="name:path,name:path")
    try_parser.set_defaults(command=_cmd_try)

    test_parser = subparsers.add_parser(
        "test", help="fetch a stored endpoint with its ancestors, live"
    )
    test_parser.add_argument("data_dir", help="folder that holds the table endpoints")
    test_parser.add_argument("id", help="the endpoint's id")
    test_parser.set_defaults(command=_cmd_test)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_cmd_list
    )
    return parser


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Split NAME=VALUE and parse the value as JSON, falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not '{text}'")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _cmd_launch(options: argparse.Namespace) -> int:
    results = launch(
        create_session_builder().getOrCreate(),
        Configuration.load(options.configuration, **dict(options.settings)),
        options.jobs,
        options.checkpoints,
        timedelta(seconds=options.interval),
        options.ticks,
        options.first_tick,
    )
    for result in results:
        print(result.name, result.outcome, result.problem or "", sep="\t")
    return 0 if all(result.outcome == "done" for result in results) else 1


def _cmd_query(options: argparse.Namespace) -> int:
    parameters = dict(options.parameters) | (
        {"now": options.now} if options.now else {}
    )
    spark = create_session_builder().getOrCreate()
    result_df = all_queries()[options.name](spark, options.data_dir, **parameters)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=80)
    return 0


def _cmd_try(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    preview_spec(spark, HttpTransport(tasks=1), options.url, options.spec).show(
        truncate=False
    )
    return 0


def _cmd_test(options: argparse.Namespace) -> int:
    spark = create_session_builder().getOrCreate()
    live_endpoint_test(spark, options.data_dir, options.id).orderBy("level").show(
        truncate=False
    )
    return 0


def _cmd_list(_options: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")
    return 0

"""Command-line parsing. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import SparkSession

from skytally.cli.commands import COMMANDS
from skytally.cli.live import RESULTS
from skytally.cli.locations import DEFAULT_DISPLAY_ROWS, DISPLAY_ROWS_CONFIG_KEY
from skytally.plans.catalog import named_queries
from skytally.session import build_session, session_settings
from skytally.streaming.running import RunPolicy


def _parse_named_time(text: str) -> tuple[str, datetime]:
    name, _, timestamp = text.partition("=")
    return name, datetime.fromisoformat(timestamp)


_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}

_OPTIONS = {
    "as_of": _TIME_OPTION | {"help": "UTC time to report for; now by default"},
    "batch_size": {
        "type": int,
        "help": "most messages, events or topic files in a batch",
    },
    "before": _TIME_OPTION
    | {"help": "flights whose last event is older than this expire"},
    "buckets": {
        "type": int,
        "help": "hash buckets of a table in files; one per core by default",
    },
    "by": {"nargs": "+", "metavar": "COLUMN", "help": "columns that reads filter on"},
    "carriers": {"help": "the known carriers, as Parquet, .csv or .jsonl"},
    "catalog_name": {
        "help": "also offer the result under this name in Spark's catalog"
    },
    "cutoff": _TIME_OPTION
    | {"help": "learn from the departures scheduled before this"},
    "dashboard": {"help": "folder of the dashboard's panels"},
    "data": {"help": "folder that holds the tables as NAME.parquet"},
    "dry_run": {
        "action": "store_true",
        "help": "only report what would be overwritten",
    },
    "entries": {"help": "hand-made entries, as Parquet, .csv or .jsonl"},
    "events": {"help": "Parquet files of typed events"},
    "first": _TIME_OPTION | {"help": "stamp of the first report"},
    "flights": {"help": "Parquet files with the columns of the flights table"},
    "folder": {"help": "folder that a stream writes to"},
    "kind": {"choices": list(RESULTS), "help": "what the folder holds"},
    "last": _TIME_OPTION | {"help": "stamp of the last report"},
    "late_events": {"help": "folder for the events that come too late"},
    "ledger": {"help": "folder for the counts and offsets of each batch"},
    "log": {"help": "folder of the log to append to"},
    "lookups": {
        "help": "flights asked about, as Parquet; outside streams also .csv or .jsonl"
    },
    "model": {"help": "folder of a saved model"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "output": {"help": "folder to write to"},
    "progress": {"help": "folder in which the stream records its progress"},
    "quarantine": {"help": "folder for refused messages"},
    "removals": {"help": "flights to delete, as Parquet, .csv or .jsonl"},
    "retention": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
        "help": "delete this run's superseded files after so long; by default they stay",
    },
    "statement": {"help": "Spark SQL over the view 'flights'"},
    "strict": {
        "action": "store_true",
        "help": "fail at a valid event that the table refuses",
    },
    "table": {"help": "the flights table: a folder or a jdbc: URL"},
    "test_mode": {
        "action": "store_true",
        "help": "print classified events and store nothing",
    },
    "times": {
        "type": _parse_named_time,
        "nargs": "+",
        "metavar": "NAME=TIME",
        "help": "e.g. as_of=...",
    },
    "topic": {"help": "kafka://host:port/name, or a folder of messages"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    spark = spark or build_session(f"skytally {command}")
    with session_settings(spark, {DISPLAY_ROWS_CONFIG_KEY: str(options.pop("rows"))}):
        if "once" not in options:
            COMMANDS[command](spark, **options)
            return
        once, trigger_seconds, retention = map(
            options.pop, ("once", "every", "retention")
        )
        with _stop_on_signals() as stop_event:
            policy = RunPolicy(
                None if once else timedelta(seconds=trigger_seconds),
                stop=stop_event,
                retention=retention,
            )
            COMMANDS[command](spark, pace=policy, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Flight punctuality on Spark."
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_DISPLAY_ROWS,
        help="rows of a result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command_fn in COMMANDS.items():
        summary = inspect.getdoc(command_fn)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command_fn
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command_fn: Callable[..., None]
) -> None:
    for name, parameter in inspect.signature(command_fn).parameters.items():
        if name == "pace":
            parser.add_argument(
                "--once", action="store_true", help="stop at the end of the input"
            )
            parser.add_argument(
                "--every", type=float, default=5, help="seconds between batches"
            )
            parser.add_argument("--retention", **_OPTIONS["retention"])
        elif name != "spark":
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, required=required, default=default, **_OPTIONS[name]
            )


@contextmanager
def _stop_on_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT (Ctrl+C) or SIGTERM to request a graceful shutdown."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        yield stop_event
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)

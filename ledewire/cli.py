"""Monitor news feeds and world events with Spark."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from ledewire import commands
from ledewire.operators.topic_model import DEFAULT_NUM_TOPICS
from ledewire.plans.catalog import JOBS
from ledewire.session import build_session
from ledewire.streaming.feeds import POLL_INTERVAL

_OPTIONS = {
    "job": {
        "choices": list(JOBS),
        "metavar": "JOB",
        "help": "one of the names that 'jobs' lists",
    },
    "stream": {"choices": list(commands.LOG_STREAMS), "help": "the streaming job"},
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--out": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--registry": {
        "required": True,
        "help": "CSV file with a header, or Parquet: source, url",
    },
    "--polls": {
        "help": "take the feeds from this Parquet table of polls instead of the network"
    },
    "--tick": {
        "type": int,
        "help": "number of this poll, which lands once; default: Unix time",
    },
    "--every": {
        "default": POLL_INTERVAL,
        "help": "time between polls; default: %(default)s",
    },
    "--salvage": {
        "action": "store_true",
        "help": "also land what is readable in damaged feeds",
    },
    "--log": {"required": True, "help": "folder of the JSON-lines headline log"},
    "--reports": {"help": "folder that keeps the outcome of every feed and tick"},
    "--state": {
        "required": True,
        "help": "folder of the streams' output and checkpoints",
    },
    "--max-files": {
        "type": int,
        "help": "files per batch; raise the default of 5 for a backlog",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when caught up, and print the output",
    },
    "--manifest-url": {
        "required": True,
        "help": "address of the list of newest event files",
    },
    "--history": {"help": "folder of the event history to merge the download into"},
    "--topics": {
        "type": int,
        "default": DEFAULT_NUM_TOPICS,
        "help": "number of topics",
    },
    "--topic": {
        "type": int,
        "help": "number of the topic, from 0; default: the largest",
    },
    "--save-model": {"help": "save the fitted model to this new folder"},
    "--store": {
        "required": True,
        "help": "folder of the tables that are kept from the log",
    },
    "--until": {
        "type": lambda text: datetime.fromisoformat(text).astimezone(UTC),
        "help": "leave the files dated after this ISO-8601 time for a later run",
    },
    "--rows": {"type": int, "default": 50, "help": "rows to print per table"},
    "--conf": {"action": "append", "metavar": "KEY=VALUE", "help": "a Spark setting"},
}

_COMMANDS = {
    commands.ingest: [
        "--registry",
        "--log",
        "--reports",
        "--polls",
        "--tick",
        "--salvage",
    ],
    commands.poll: ["--registry", "--log", "--state", "--every", "--salvage"],
    commands.live: ["--log", "--state", "--max-files"],
    commands.dashboard: ["--state"],
    commands.refresh: ["--log", "--state", "--manifest-url"],
    commands.brief: ["--registry", "--log", "--state", "--polls", "--max-files"],
    commands.stream: ["stream", "--log", "--state", "--max-files", "--once"],
    commands.events: ["--manifest-url", "--log", "--history"],
    commands.matches: ["--manifest-url", "--log", "--state", "--every", "--max-files"],
    commands.topics: ["--log", "--topics", "--save-model"],
    commands.members: ["--log", "--topic", "--topics", "--out"],
    commands.compact: ["--log", "--store"],
    commands.maintain: ["--log", "--store", "--until"],
    commands.run: ["job", "--data", "--out"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.name == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{job.purpose}")
        return
    spark_conf = dict(setting.split("=", 1) for setting in args.conf or [])
    try:
        args.command(build_session(spark_conf), args)
    except KeyboardInterrupt:
        raise SystemExit("Stopped.") from None


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(prog="ledewire", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    for command, options in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        for option in [*options, "--rows", "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, tick=int(now.timestamp()))
    return parser

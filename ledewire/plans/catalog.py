"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledewire.plans import (
    entities,
    events,
    exports,
    feeds,
    headline_log,
    keywords,
    live,
    stories,
    summaries,
    topics,
    volume,
)

_MODULES = (
    feeds,
    headline_log,
    volume,
    keywords,
    live,
    stories,
    exports,
    events,
    entities,
    topics,
    summaries,
)


class Job(NamedTuple):
    """A job's entry point, one-line description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def _discover_jobs(module: ModuleType) -> Iterator[tuple[str, Job]]:
    """Yield ``(name, job)`` for each public function defined in a plan module."""
    for name, member in vars(module).items():
        if (
            inspect.isfunction(member)
            and inspect.getmodule(member) is module
            and name[0] != "_"
        ):
            purpose = inspect.getdoc(member).splitlines()[0]
            yield name, Job(
                member, purpose, getattr(module, f"{name.upper()}_SQL", None)
            )


JOBS = {name: job for module in _MODULES for name, job in _discover_jobs(module)}

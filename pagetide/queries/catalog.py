"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagetide.queries import (
    drill_down,
    estimates,
    export_files,
    history,
    learning,
    loads,
    named_table,
    popularity,
    projects,
    raw_log,
    sizes,
    streams,
    terms,
    titles,
    trends,
)

_MODULES = (
    raw_log,
    export_files,
    named_table,
    loads,
    history,
    projects,
    popularity,
    sizes,
    titles,
    terms,
    trends,
    estimates,
    learning,
    streams,
    drill_down,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return every public function of the query modules by name, with its reference SQL if any."""
    return {
        name: Query(
            member, inspect.getdoc(member), vars(module).get(f"{name.upper()}_SQL")
        )
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

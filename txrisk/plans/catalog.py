"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from txrisk.plans import (
    evaluation,
    features,
    ingest,
    monitoring,
    profiling,
    scoring,
    streams,
    training,
    validation,
)

_MODULES = (
    ingest,
    features,
    profiling,
    validation,
    scoring,
    training,
    evaluation,
    monitoring,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_query_summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]

"""Registry of named queries."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    backfill,
    estimates,
    ingest,
    journeys,
    lateness,
    predictions,
    rankings,
    traffic,
    trends,
    visitors,
)

_MODULES = (
    ingest,
    rankings,
    trends,
    traffic,
    visitors,
    lateness,
    backfill,
    journeys,
    estimates,
    predictions,
)


class Query(NamedTuple):
    """A named query and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

"""Expressions that reshape rows."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: Mapping[str, Any]) -> Column:
    """Explode each input row into one output row per mapping.

    All mappings must have the same keys, with columns or literals as values. Unlike a union of
    projections, this scans the input only once.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))

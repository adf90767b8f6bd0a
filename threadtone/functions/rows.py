"""Reshape rows from wide to long format."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one output row per mapping of column names to columns or literals."""
    structs = [
        struct([lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(structs))

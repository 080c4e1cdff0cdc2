"""Names for working columns that no column of a given table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or the same with underscores before it if the table has it in any case."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement lives in ``linkrank/plans/sql/<name>.sql``, named for what it
computes, and reads the snapshot tables as views named after them. The test
suite runs the statements on DuckDB and compares them with the Spark
queries.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stored as ``sql/<name>.sql``."""
    return resources.files("linkrank.plans").joinpath("sql", f"{name}.sql").read_text()

"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(
        F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(
        float(MICROS_PER_HOUR)
    )


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(a) - F.unix_micros(b)


def double_text(c: str | Column) -> Column:
    """A double as the shortest text that reads back to the same value.

    Spark renders doubles the way the JVM prints them: plain decimals from
    1e-3 up to 1e7 and E notation outside (``1.585E-5``, ``0.0013``,
    ``1.0E7``).
    """
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def text_key(c: str | Column) -> Column:
    """An integer key as decimal text, so it sorts byte by byte."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def teleport_share(damping: float) -> float:
    """``1 - damping`` computed in decimal, so 0.85 gives exactly 0.15."""
    return float(Decimal(1) - Decimal(repr(float(damping))))


def check_damping(damping: float) -> float:
    damping = float(damping)
    if not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")
    return damping


def check_rounds(iterations: int) -> int:
    if int(iterations) != iterations or iterations < 0:
        raise ValueError(f"the number of rounds must be >= 0, got {iterations}")
    return int(iterations)

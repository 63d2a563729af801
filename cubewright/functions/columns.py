"""Column expressions shared by the operators.

Everything here is a built-in Spark SQL expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number in a cube cell: optional minus, digits, optional decimal part.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(token: Column) -> Column:
    """Lenient text to double: null unless the whole token is a plain number.

    A bare cast would accept '12d' as 12 and 'nan' as NaN; the guard rejects both.
    """
    return F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))


def cell_tokens(raw: Column) -> Column:
    """Trimmed cell split on runs of white space."""
    return F.split(strip(raw), r"\s+")


def cell_value(raw: Column) -> Column:
    return parse_number(F.get(cell_tokens(raw), 0))


def cell_flag(raw: Column) -> Column:
    return F.get(cell_tokens(raw), 1)


def rint_long(x: Column) -> Column:
    """Round to an integer with halves to even; null stays null."""
    return F.rint(x).try_cast("bigint")


def round2_decimal(x: Column) -> Column:
    """Two-place decimal from a double, halves to even on the exact binary value."""
    cents = x * 100.0
    # What the product lost to rounding: x in two parts whose products with 100 are exact.
    high = x * 134217729.0 - (x * 134217729.0 - x)
    lost = (high * 100.0 - cents) + (x - high) * 100.0
    below = F.floor(cents)
    half = (cents - below) == 0.5
    whole = F.when(half & (lost < 0), below).when(half & (lost > 0), below + 1).otherwise(F.rint(cents))
    return (whole / 100.0).try_cast("decimal(18,2)")


def null_safe_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup side only after checking its size.

    `bound` is a plain table with at least as many rows as `df` (for
    example the file list for per-file headers); counting it reads only
    Parquet metadata, so the check does not recompute `df`'s lineage.
    When the side may be larger than max_rows it is returned as is and the
    join falls back to a shuffle join (adaptive execution may still convert
    it at run time, and splits skewed partitions).
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df

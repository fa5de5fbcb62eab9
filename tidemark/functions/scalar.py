"""Scalar column functions. All are built-in Spark expressions (codegen, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column | str, scale: int = 2) -> Column:
    """Round a double sum the way a SQL ``ROUND(CAST(x AS numeric), 2)`` does.

    The double is first written with 15 significant digits (the precision a
    float-to-numeric cast keeps), read back as an exact decimal, and then
    rounded half away from zero. A plain ``round(double, 2)`` works on the
    binary value and takes 1.0049999999999997 to 1.00 instead of 1.01.
    From 1e15 on, 15 digits leave no cents, and the written value is the result.
    NaN and infinities give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    written = F.format_string("%.14e", c)
    rounded = F.round(written.try_cast("decimal(38,18)"), scale).cast("double")
    finite = F.abs(c) < F.lit(float("inf"))
    return F.when(F.abs(c) < 1e15, rounded).when(finite, written.try_cast("double"))


def as_key(col: Column | str) -> Column:
    """A business key as text: integer IDs become their decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def as_link(col: Column | str) -> Column:
    """A linked-record field: a one-element array, ``[null]`` when there is no record."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array(c)


def is_blank_key(col: Column | str) -> Column:
    """A target key that cannot be matched: null or the empty string (spaces are a key)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))

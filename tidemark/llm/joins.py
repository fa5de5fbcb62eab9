"""Joins of large texts with tables of IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a narrow table is sent to all executors: about 60 MB.
FEW_ROWS = 1_000_000


def spare_shuffle(table: DataFrame, rows: int = FEW_ROWS) -> DataFrame:
    """``table``, marked for a broadcast if it has at most ``rows`` rows.

    Then the texts that it is joined with stay where they are. Larger tables are
    joined by a shuffle. Counting reads the table once, so pass a stored one.
    """
    return F.broadcast(table) if table.count() <= rows else table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""Replicated rows: one current row per ID from re-delivered and outdated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.keyed import KeyedTable


def latest_versions(rows: DataFrame) -> DataFrame:
    """Each ``id``'s row with the greatest ``updated_at``, as stored, nulls included.

    Rows equal in both are copies, of which one is kept. Versions are compared before
    the shuffle too, so an ID delivered very often is no burden.
    """
    row = F.struct(*rows.columns)
    return rows.groupBy("id").agg(F.max_by(row, F.col("updated_at")).alias("row")).select("row.*")


def merge_delivery(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Merge delivered rows into ``table``; returns the rows that were newer than the stored ones.

    An older version that arrives late never replaces a newer one, and a row that
    was merged before changes nothing, so deliveries can come in any order, in any
    split, and again. Only IDs and times of the stored rows are read.
    """
    latest = latest_versions(delivery)
    if not table.is_empty():
        known = table.read().select(F.col("id").alias("_tm_id"), F.col("updated_at").alias("_tm_time"))
        found = latest.join(known, latest["id"] == known["_tm_id"], "left")
        newer = F.col("_tm_time").isNull() | (F.col("updated_at") > F.col("_tm_time"))
        latest = found.where(newer).select(*delivery.columns)
    return table.write(latest)

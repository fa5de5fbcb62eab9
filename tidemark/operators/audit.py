"""Checks on target snapshots that explain what a sync will and will not touch.

All of them are joins or aggregates keyed by the business key, so a key shared
by many records is handled by partial aggregation or AQE's skew-join split
rather than by a window that would put the whole key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_blank_key


def blank_keys(target: DataFrame, key_column: str, label: str) -> DataFrame:
    """Records in the view whose key is null or empty; any of them stops a sync."""
    return target.where(F.col("in_view") & is_blank_key(key_column)).select(
        F.lit(label).alias("target"), "record_id", "seq"
    )


def duplicate_records(target: DataFrame, key_column: str, label: str) -> DataFrame:
    """Records in the view that lose their key to a later record (greater ``seq``)."""
    view = target.where(F.col("in_view") & ~is_blank_key(key_column)).select(
        F.col(key_column).alias("key"), "record_id", "seq"
    )
    winners = view.groupBy(F.col("key").alias("_tm_key")).agg(
        F.max("seq").alias("_tm_top"), F.max_by("record_id", "seq").alias("winner_record_id")
    )
    return (
        view.join(winners, view["key"] == winners["_tm_key"], "inner")
        .where(F.col("seq") < F.col("_tm_top"))
        .select(F.lit(label).alias("target"), "key", "record_id", "seq", "winner_record_id")
    )


def hidden_matches(
    target: DataFrame, key_column: str, label: str, source_keys: DataFrame
) -> DataFrame:
    """Hidden records whose key is in the source but on no visible record.

    ``source_keys`` has one column ``key`` (business keys as text). A run
    cannot see these records, so it creates their keys again.
    """
    src = source_keys.select(F.col("key").alias("_tm_src")).distinct()
    visible = (
        target.where(F.col("in_view"))
        .select(F.col(key_column).alias("_tm_vis"))
        .where(F.col("_tm_vis").isNotNull())
        .distinct()
    )
    hidden = target.where(~F.col("in_view") & F.col(key_column).isNotNull()).select(
        F.col(key_column).alias("key"), "record_id"
    )
    return (
        hidden.join(src, hidden["key"] == src["_tm_src"], "left_semi")
        .join(visible, hidden["key"] == visible["_tm_vis"], "left_anti")
        .select(F.lit(label).alias("target"), "key", "record_id")
    )


def stale_records(
    target: DataFrame, key_column: str, label: str, source_keys: DataFrame
) -> DataFrame:
    """Records, hidden or not, whose non-blank key matches no source key; a sync keeps them."""
    src = source_keys.select(F.col("key").alias("_tm_src")).distinct()
    rows = target.where(~is_blank_key(key_column)).select(
        "record_id", F.col(key_column).alias("key"), "in_view"
    )
    return rows.join(src, rows["key"] == src["_tm_src"], "left_anti").select(
        F.lit(label).alias("target"), "record_id", "key", "in_view"
    )

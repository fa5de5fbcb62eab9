"""Matching source rows to target records by business key.

A target snapshot has one row per record: an opaque ``record_id``, its
position ``seq`` in the default view, an ``in_view`` flag and the business key
stored as text. Only records in the view are seen. When several records in the
view share a key, the last one in view order (greatest ``seq``) is the current
record: it is the one updated and linked to.

Keys compare as exact text. Integer source keys are cast to their decimal
digits, so ``'05'``, ``'5 '`` and ``'5.0'`` never match 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import as_key, as_link, is_blank_key


class BlankTargetKey(ValueError):
    """A record in the view has no key, so it can neither be matched nor left alone safely."""


def in_view(target: DataFrame, view: Column | None = None) -> DataFrame:
    """Records visible in the view; ``view`` defaults to the ``in_view`` flag."""
    return target.where(F.col("in_view") if view is None else view)


def require_keys(target: DataFrame, key_column: str, label: str, view: Column | None = None) -> None:
    """Fail when any record in the view has a null or empty key.

    Runs one small action (a filtered scan stopped at the first hit) before
    anything is planned or written.
    """
    blanks = in_view(target, view).where(is_blank_key(key_column)).select("record_id", "seq")
    if not blanks.isEmpty():
        sample = [r["record_id"] for r in blanks.orderBy("seq").limit(5).collect()]
        raise BlankTargetKey(
            f"{label}: records in the view without a {key_column}, e.g. {sample}; "
            "fix them before syncing"
        )


def target_keys(
    target: DataFrame,
    key_column: str,
    label: str,
    view: Column | None = None,
    validate: bool = True,
) -> DataFrame:
    """The view's records as ``(key, record_id, seq)``, keys exactly as stored."""
    if validate:
        require_keys(target, key_column, label, view)
    return in_view(target, view).select(
        F.col(key_column).alias("key"), F.col("record_id"), F.col("seq")
    )


def key_index(keys: DataFrame) -> DataFrame:
    """One row per key: the current record (greatest ``seq``) and how many records share it.

    A hash aggregate with a map-side partial step, so a key shared by very
    many records does not concentrate rows in one task.
    """
    return keys.groupBy("key").agg(
        F.max_by("record_id", "seq").alias("record_id"),
        F.count(F.lit(1)).alias("records"),
    )


def _key_expr(source: DataFrame, source_key: str) -> Column:
    return as_key(source[source_key])


def matched(source: DataFrame, index: DataFrame, source_key: str) -> DataFrame:
    """Source rows whose key has a record in the view (left semi join): the updates."""
    idx = index.select(F.col("key").alias("_tm_key"))
    return source.join(idx, _key_expr(source, source_key) == idx["_tm_key"], "left_semi")


def unmatched(source: DataFrame, index: DataFrame, source_key: str) -> DataFrame:
    """Source rows whose key has no record in the view (left anti join): the creates."""
    idx = index.select(F.col("key").alias("_tm_key"))
    return source.join(idx, _key_expr(source, source_key) == idx["_tm_key"], "left_anti")


def attach_record_id(
    source: DataFrame, index: DataFrame, source_key: str, name: str = "record_id"
) -> DataFrame:
    """Add the current record of each row's key, or null; the index has one row per key."""
    idx = index.select(F.col("key").alias("_tm_key"), F.col("record_id").alias("_tm_rec"))
    joined = source.join(idx, _key_expr(source, source_key) == idx["_tm_key"], "left")
    return joined.select(*source.columns, F.col("_tm_rec").alias(name))


def resolve_link(
    child: DataFrame, parent_index: DataFrame, foreign_key: str, name: str = "client_link"
) -> DataFrame:
    """Add a linked-record field: ``[record_id]`` of the parent's current record, or ``[null]``."""
    with_parent = attach_record_id(child, parent_index, foreign_key, "_tm_parent")
    return with_parent.select(*child.columns, as_link("_tm_parent").alias(name))

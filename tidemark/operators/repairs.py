"""Repair target keys that miss their source key only by their spelling.

Keys match as exact text, so a record whose key reads ``05``, ``5 `` or ``5.0`` is never
updated, and its source row is created again. Here such keys get the spelling of the
source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_blank_key
from tidemark.operators.fields import SyncSpec
from tidemark.operators.reconcile import in_view
from tidemark.sinks.keyed import overlay


def clean_key(key: Column) -> Column:
    """A key without spaces at its ends, one ``.0`` after them, and zeros before another digit."""
    bare = F.regexp_replace(key, "^ +| +$", "")
    whole = F.regexp_replace(bare, r"\.0\z", "")
    return F.regexp_replace(whole, "^0+(?=[0-9])", "")


def key_repairs(target: DataFrame, source_keys: DataFrame, spec: SyncSpec) -> DataFrame:
    """Records in the view whose key is no source key until it is cleaned.

    ``source_keys`` has the column ``key``. ``repaired`` marks the one record of each
    source key that gets it: the last in the view, if no record in the view has it
    already. The others keep their keys, as two records must not share one.
    """
    visible = in_view(target).where(~is_blank_key(spec.key_column)).select(
        "record_id", "seq", F.col(spec.key_column).alias("key"), clean_key(F.col(spec.key_column)).alias("source_key")
    )
    known = source_keys.select(F.col("key").alias("source_key")).distinct()
    # A source key that is clean already is not changed by cleaning, so only changed keys can be listed.
    candidates = visible.where("key != source_key").join(known, "source_key", "left_semi")
    candidates = candidates.join(known.select(F.col("source_key").alias("key")), "key", "left_anti")
    taken = visible.select(F.col("key").alias("source_key"), F.lit(True).alias("taken")).distinct()
    last = candidates.groupBy("source_key").agg(F.max("seq").alias("last_seq"))
    winners = last.join(taken, "source_key", "left").where("taken IS NULL").select("source_key", "last_seq")
    return candidates.join(winners, "source_key", "left").select(
        F.lit(spec.target).alias("target"),
        "record_id",
        "key",
        "source_key",
        F.coalesce(F.col("seq") == F.col("last_seq"), F.lit(False)).alias("repaired"),
    )


def repaired_target(target: DataFrame, repairs: DataFrame, spec: SyncSpec) -> DataFrame:
    """``target`` with the repaired keys; no other column or record changes."""
    new = repairs.where("repaired").select(F.col("record_id").alias("_tm_rec"), F.col("source_key").alias("_tm_key"))
    patched = target.join(new, target["record_id"] == new["_tm_rec"])
    patched = patched.select(*[F.col("_tm_key").alias(c) if c == spec.key_column else F.col(c) for c in target.columns])
    return overlay(target, patched, "record_id")

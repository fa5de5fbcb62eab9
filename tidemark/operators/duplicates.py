"""Merge target records that share a key into the one that a sync updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_blank_key
from tidemark.operators.fields import SyncSpec
from tidemark.operators.reconcile import in_view
from tidemark.sinks.keyed import overlay


def duplicate_groups(target: DataFrame, spec: SyncSpec) -> DataFrame:
    """Each key that several records in the view have: ``target, key, record_id, merged, notes``.

    ``record_id`` is the last in the view, ``merged`` the others in view order, and
    ``notes`` all their different notes, in the order in which they first occur.
    """
    visible = in_view(target).where(~is_blank_key(spec.key_column))
    rows = visible.select(F.col(spec.key_column).alias("key"), "seq", "record_id", "notes")
    shared = rows.groupBy("key").count().where("count > 1").select("key")
    # Few keys are shared, so only their notes are collected.
    groups = rows.join(shared, "key").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("seq", "record_id", "notes"))).alias("records")
    )
    notes = F.array_distinct(F.filter(F.col("records.notes"), lambda note: note != ""))
    return groups.select(
        F.lit(spec.target).alias("target"),
        "key",
        F.element_at("records", -1)["record_id"].alias("record_id"),
        F.slice(F.col("records.record_id"), F.lit(1), F.size("records") - 1).alias("merged"),
        F.when(F.size(notes) > 0, F.array_join(notes, "\n")).alias("notes"),
    )


def merged_target(target: DataFrame, groups: DataFrame) -> DataFrame:
    """``target`` with the survivors' new notes and the merged records hidden, none deleted."""
    survivors = groups.select(F.col("record_id").alias("_tm_rec"), F.col("notes").alias("_tm_notes"), F.lit(True).alias("_tm_kept"))
    merged = groups.select(F.explode("merged").alias("_tm_rec"), F.lit(None).alias("_tm_notes"), F.lit(False).alias("_tm_kept"))
    touched = survivors.unionByName(merged)
    patched = target.join(touched, target["record_id"] == touched["_tm_rec"])
    new = {
        "notes": F.when(F.col("_tm_kept"), F.col("_tm_notes")).otherwise(F.col("notes")).alias("notes"),
        "in_view": F.col("_tm_kept").alias("in_view"),
    }
    return overlay(target, patched.select(*[new.get(c, F.col(c)) for c in target.columns]), "record_id")


def relinked_projects(projects: DataFrame, client_groups: DataFrame) -> DataFrame:
    """``projects`` with each link to a merged client record naming its survivor; other links stay."""
    moved = client_groups.select(F.explode("merged").alias("link"), F.col("record_id").alias("survivor"))
    links = projects.select("record_id", F.posexplode("client_link").alias("place", "link"))
    touched = links.join(moved, "link", "left_semi").select("record_id").distinct()
    new = (
        links.join(touched, "record_id")
        .join(moved, "link", "left")
        .groupBy("record_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("survivor", "link").alias("link")))).alias("_tm_links"))
        .select(F.col("record_id").alias("_tm_rec"), F.col("_tm_links.link").alias("_tm_link"))
    )
    patched = projects.join(new, projects["record_id"] == new["_tm_rec"])
    patched = patched.select(*[F.col("_tm_link").alias(c) if c == "client_link" else F.col(c) for c in projects.columns])
    return overlay(projects, patched, "record_id")

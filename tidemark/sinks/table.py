"""Apply a sync plan to a table snapshot of the target.

Updates patch the managed fields of matched records in place, every matched
record being rewritten, changed or not, with nulls overwriting stored values.
Creates append new records. Nothing is ever deleted, and columns the sync does
not manage (such as hand-kept ``notes``) are carried through untouched.

New record IDs are derived from a hash of the target, the run ID, the key and
the plan position. Re-running the same run therefore mints the same IDs, which
makes a retried or resumed create phase idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fields import SyncSpec


class ConflictingUpdates(ValueError):
    """A plan updates the same record more than once."""


def mint_record_id(spec: SyncSpec, run_id: str) -> Column:
    """A new record ID: ``rec`` and 24 hex digits of a SHA-256 over target, run, key and position."""
    digest = F.sha2(
        F.concat_ws(
            "\u001f",
            F.lit(spec.target),
            F.lit(run_id),
            F.col(spec.key_column),
            F.col("position").cast("string"),
        ),
        256,
    )
    return F.concat(F.lit("rec"), F.substring(digest, 1, 24))


def _patched(target: DataFrame, plan: DataFrame, spec: SyncSpec, validate: bool, how: str) -> DataFrame:
    """Target records joined with the plan's updates, managed fields of matched records replaced."""
    fields = spec.update_fields
    updates = plan.where(F.col("action") == "update").select(
        F.col("record_id").alias("_tm_rec"),
        F.lit(True).alias("_tm_hit"),
        *[F.col(f.column).alias(f"_tm_new_{i}") for i, f in enumerate(fields)],
    )
    if validate:
        twice = updates.groupBy("_tm_rec").count().where(F.col("count") > 1)
        if not twice.isEmpty():
            raise ConflictingUpdates(f"{spec.target}: a record is updated more than once")
    joined = target.join(updates, target["record_id"] == updates["_tm_rec"], how)
    managed = {f.column: i for i, f in enumerate(fields)}
    out = []
    for c in target.columns:
        if c in managed:
            new = F.col(f"_tm_new_{managed[c]}").cast(target.schema[c].dataType)
            out.append(F.when(F.col("_tm_hit"), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def apply_updates(target: DataFrame, plan: DataFrame, spec: SyncSpec, validate: bool = True) -> DataFrame:
    """The target after the plan's updates: same rows, managed fields of matched records replaced."""
    return _patched(target, plan, spec, validate, "left")


def updated_records(target: DataFrame, plan: DataFrame, spec: SyncSpec, validate: bool = True) -> DataFrame:
    """Only the records that the plan updates, as they are after it."""
    return _patched(target, plan, spec, validate, "inner")


def created_records(
    target: DataFrame,
    plan: DataFrame,
    spec: SyncSpec,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """New target rows for the plan's creates, in the target's schema.

    ``seq`` continues after the greatest existing ``seq`` in plan order; the
    single maximum is the only value brought to the driver.
    """
    top = target.agg(F.max("seq")).first()[0]
    base = int(top) if top is not None else 0
    creates = plan.where(F.col("action") == "create")
    values = {
        "record_id": mint_record_id(spec, run_id),
        "seq": (F.lit(base) + F.col("position")).cast("long"),
        "in_view": F.lit(True),
        "created_time": F.lit(run_time).cast("timestamp"),
    }
    for f in spec.fields:
        values[f.column] = F.col(f.column)
    cols = []
    for field in target.schema.fields:
        expr = values.get(field.name, F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return creates.select(*cols)


def apply_creates(
    target: DataFrame,
    plan: DataFrame,
    spec: SyncSpec,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """The target after the plan's creates: all existing rows plus one new row per create."""
    return target.unionByName(created_records(target, plan, spec, run_id, run_time))


def apply_plan(
    target: DataFrame,
    plan: DataFrame,
    spec: SyncSpec,
    run_id: str,
    run_time: datetime,
) -> DataFrame:
    """The target after a whole plan: updates applied first, then creates appended."""
    return apply_creates(apply_updates(target, plan, spec), plan, spec, run_id, run_time)

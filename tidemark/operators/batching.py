"""Write batches and the JSON documents sent to the record store.

Changes are written in batches of at most ``size`` records (10 for the record
store), in plan order, separately for each target and action. A batch number
comes from a change's rank within its target and action; the rank is computed
with the distributed positions of ``ordering.with_position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fields import SyncSpec
from tidemark.operators.ordering import with_position

BATCH_SIZE = 10

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def fields_struct(spec: SyncSpec, create: bool) -> Column:
    """The managed fields of a change as a struct keyed by record-store field names."""
    fields = spec.fields if create else spec.update_fields
    return F.struct(*[F.col(f.column).alias(f.name) for f in fields])


def payload(spec: SyncSpec) -> Column:
    """The JSON document of a change: ``{"id", "fields"}`` for updates, ``{"fields"}`` for creates.

    Null values are written as explicit JSON nulls, so a null overwrites a
    stored value instead of being skipped.
    """
    update_doc = F.to_json(
        F.struct(F.col("record_id").alias("id"), fields_struct(spec, create=False).alias("fields")),
        _JSON_OPTIONS,
    )
    create_doc = F.to_json(F.struct(fields_struct(spec, create=True).alias("fields")), _JSON_OPTIONS)
    return F.when(F.col("action") == "update", update_doc).otherwise(create_doc)


def partial_payload(spec: SyncSpec) -> Column:
    """``payload`` with only the fields that the plan's column ``fields`` names."""
    members = []
    for f in spec.fields:
        # One field as a document of its own, without its braces.
        member = F.to_json(F.struct(F.col(f.column).alias(f.name)), _JSON_OPTIONS)
        members.append(F.when(F.array_contains("fields", f.name), F.substr(member, F.lit(2), F.length(member) - 2)))
    fields = F.concat(F.lit('"fields":{'), F.concat_ws(",", *members), F.lit("}}"))
    record = F.concat(F.rtrim(F.to_json(F.struct(F.col("record_id").alias("id"))), F.lit("}")), F.lit(","))
    return F.concat(F.when(F.col("action") == "update", record).otherwise(F.lit("{")), fields)


def record_payloads(plan: DataFrame, spec: SyncSpec, keep: Sequence[str] = ()) -> DataFrame:
    """One row per planned change: ``target, action, key, payload`` (plus ``position`` if the plan has it, and ``keep``).

    If the plan names the ``fields`` to write, only those are in the document.
    """
    return plan.select(
        F.lit(spec.target).alias("target"),
        F.col("action"),
        F.col(spec.key_column).alias("key"),
        (partial_payload(spec) if "fields" in plan.columns else payload(spec)).alias("payload"),
        *[c for c in plan.columns if c == "position" or c in keep],
    )


def in_plan_order(client_plan: DataFrame, project_plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both plans with the columns of ``PLAN_ORDER``, which sorts each as its source query does.

    So both are ranked together, once, instead of ranking the plans first and their
    changes again. ``project_plan`` needs ``created_at``.
    """
    clients = client_plan.select(
        "*",
        F.lit(None).cast("timestamp").alias("by_time"),
        F.col("name").alias("by_name"),
        F.col("client_id").cast("long").alias("by_id"),
    )
    projects = project_plan.select(
        "*",
        F.col("created_at").alias("by_time"),
        F.lit(None).cast("string").alias("by_name"),
        F.col("project_id").cast("long").alias("by_id"),
    )
    return clients, projects


PLAN_ORDER = ("by_time", "by_name", "by_id")


def plan_order() -> list[Column]:
    """Newest project first with undated ones at the top; clients by name with unnamed ones last."""
    return [F.col("by_time").desc_nulls_first(), F.col("by_name").asc_nulls_last(), F.col("by_id").asc()]


def assign_batches(changes: DataFrame, size: int = BATCH_SIZE, order: Sequence[Column] | None = None) -> DataFrame:
    """Add ``rank`` (1.. within target and action, by ``position`` or ``order``) and ``batch_no``."""
    ranked = with_position(
        changes,
        order or [F.col("position").asc()],
        partition_by=["target", "action"],
        name="rank",
    )
    return ranked.withColumn(
        "batch_no", (F.floor((F.col("rank") - F.lit(1)) / F.lit(size)) + F.lit(1)).cast("long")
    )


def write_batches(batched: DataFrame) -> DataFrame:
    """One row per batch: its size and the business keys it carries, in rank order.

    Each group holds at most ``size`` rows, so collecting it is bounded.
    """
    return batched.groupBy("target", "action", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "key"))), lambda s: s["key"]
        ).alias("keys"),
    )


def batch_bodies(batched: DataFrame) -> DataFrame:
    """One row per batch: ``records``, the JSON array of its documents in rank order."""
    docs = F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "payload"))), lambda s: s["payload"]
    )
    return batched.groupBy("target", "action", "batch_no").agg(
        F.concat(F.lit("["), F.array_join(docs, ","), F.lit("]")).alias("records")
    )

"""Syncs into a record API: the changes of a run sent in batches, and finished after a stop.

Four phases run one after another: client updates, client creates, project updates,
project creates. The batches of a phase are stored before the first is sent, and the
answers every ``STORE_EVERY`` batches. Calling ``send_sync`` again with the same run
folder sends only batches without a stored answer.

When the transport raises ``SendingStopped``, the answers so far are stored and the run
ends with that error. If a whole process dies instead, up to ``STORE_EVERY`` answers of
each writer are lost and their batches are sent again. Updates may be repeated; for
creates, pass ``lookup``, which finds the records that exist already.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.batching import assign_batches, batch_bodies, record_payloads
from tidemark.operators.fields import CLIENTS, PROJECTS, SyncSpec, written_changes
from tidemark.operators.reconcile import require_keys
from tidemark.operators.rollup import project_financials
from tidemark.plans.planning import client_index, client_sync_plan, project_sync_plan
from tidemark.plans.run import stored
from tidemark.runtime import table_exists
from tidemark.sinks.api import OUTCOME_SCHEMA, Lookup, SendingStopped, Transport, record_outcomes, send_batches
from tidemark.sources.tables import SyncTables

#: Batches of a phase that are sent before their answers are stored.
STORE_EVERY = 1000


def answered_batches(spark: SparkSession, run_dir: str, target: str, action: str) -> DataFrame:
    """The stored answers of one phase: ``target, action, batch_no, status, error, record_ids``."""
    path = f"{run_dir}/sent/{target}-{action}/*"
    if not table_exists(spark, path):
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path)


def _send_phase(spark: SparkSession, run_dir: str, changes: DataFrame, spec: SyncSpec, action: str, **sink) -> DataFrame:
    """Send the batches of ``changes`` that have no answer yet; returns all answers."""
    last = changes.agg(F.max("batch_no")).first()[0] or 0
    for first in range(1, last + 1, STORE_EVERY):
        some = changes.where(F.col("batch_no").between(first, first + STORE_EVERY - 1))
        done = answered_batches(spark, run_dir, spec.target, action).select("batch_no")
        unanswered = some.join(done, "batch_no", "left_anti")
        if unanswered.isEmpty():
            continue
        answers = send_batches(batch_bodies(unanswered), **sink)
        answers.write.parquet(f"{run_dir}/sent/{spec.target}-{action}/{uuid.uuid4().hex}")
        done = answered_batches(spark, run_dir, spec.target, action).select("batch_no")
        if not some.join(done, "batch_no", "left_anti").isEmpty():
            raise SendingStopped(f"{spec.target} {action}s: batches are left; run again to send them")
    return answered_batches(spark, run_dir, spec.target, action)


def send_sync(
    spark: SparkSession,
    tables: SyncTables,
    run_dir: str,
    transport: Transport,
    requests_per_second: float = 5.0,
    writers: int = 1,
    lookup: Lookup | None = None,
    changes_only: bool = False,
    link_new_clients: bool = False,
) -> DataFrame:
    """Run (or finish) a sync against a record API through ``transport``.

    Returns one row per change: target, action, key, record_id, batch_no, status, error.

    With ``changes_only``, an update sends only the fields that differ from the stored
    record, and nothing if none does; the result then also has the names of the
    ``fields`` sent and the ``client_link``, if that is one of them. With
    ``link_new_clients``, projects are planned after the client creates and link to the
    records that these made. At an API limited to some requests a second, both decide
    how long a run takes, and whether a second one is needed.
    """
    require_keys(tables.target_clients, CLIENTS.key_column, "target_clients")
    require_keys(tables.target_projects, PROJECTS.key_column, "target_projects")

    def plan_of(plan: DataFrame, target: DataFrame, spec: SyncSpec) -> DataFrame:
        return written_changes(plan, target, spec) if changes_only else plan

    def plan_clients() -> DataFrame:
        plan = client_sync_plan(tables.clients, tables.target_clients, validate=False)
        return plan_of(plan, tables.target_clients, CLIENTS)

    def plan_projects(created: DataFrame | None = None) -> DataFrame:
        index = client_index(tables.target_clients, validate=False).select("key", "record_id")
        if created is not None:
            index = index.unionByName(created.where("record_id IS NOT NULL").select("key", "record_id"))
        fin = project_financials(tables.entries, tables.projects, tables.clients)
        plan = project_sync_plan(fin, tables.target_projects, index, validate=False)
        return plan_of(plan, tables.target_projects, PROJECTS)

    key_fields = {
        spec.target: next(f.name for f in spec.fields if f.column == spec.key_column) for spec in (CLIENTS, PROJECTS)
    }
    sink = {
        "transport": transport,
        "requests_per_second": requests_per_second,
        "writers": writers,
        "lookup": lookup,
        "key_fields": key_fields,
    }

    def phase(plan: DataFrame, spec: SyncSpec, action: str) -> DataFrame:
        extra = ["fields", "client_link"] if changes_only else []

        def batches() -> DataFrame:
            rows = plan.where(F.col("action") == action)
            if changes_only:
                link = F.col("client_link") if "client_link" in plan.columns else F.lit(None)
                sent = F.when(F.array_contains("fields", "Client Name"), link.cast("array<string>"))
                rows = rows.withColumn("client_link", sent)
            return assign_batches(record_payloads(rows, spec, keep=["record_id", *extra]))

        def outcomes() -> DataFrame:
            changes = stored(spark, f"{run_dir}/batches/{spec.target}-{action}", batches)
            return record_outcomes(changes, _send_phase(spark, run_dir, changes, spec, action, **sink), keep=extra)

        return stored(spark, f"{run_dir}/outcomes/{spec.target}-{action}", outcomes)

    client_plan = stored(spark, f"{run_dir}/plan/clients", plan_clients)
    if not link_new_clients:
        project_plan = stored(spark, f"{run_dir}/plan/projects", plan_projects)
    parts = [phase(client_plan, CLIENTS, "update"), phase(client_plan, CLIENTS, "create")]
    if link_new_clients:
        project_plan = stored(spark, f"{run_dir}/plan/projects", lambda: plan_projects(parts[1]))
    parts += [phase(project_plan, PROJECTS, "update"), phase(project_plan, PROJECTS, "create")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

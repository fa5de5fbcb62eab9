"""Whole sync runs, written step by step so they can be resumed.

``full_sync`` writes new versions of table targets; ``sending.send_sync`` sends the
same changes to a record API through a transport function.

Order of work:

1. Check both views for blank keys; any blank key stops the run before a write.
2. Plan clients and projects from the targets as they were before the run and
   store both plans. Stored plans keep the pre-run view fixed even if inputs
   are recomputed later.
3. Apply client updates, then client creates, then project updates, then
   project creates. Each step writes only the records that it changes or adds;
   the next one reads them together with the target as it was.
4. Write each target's new state, once, and the outcome rows: one per change,
   with its batch and status.

Every step writes to its own folder under the run folder and is skipped when
an attempt is recorded as finished; nothing is overwritten or
deleted. Running ``full_sync`` again with the same run folder therefore
finishes an interrupted run: finished steps are
reused, the first unfinished one re-reads the state left by its predecessor,
and creates are limited to keys still missing from the view, so no record is
created twice. A run's ID and time are stored with it, so minted record IDs
and creation times are the same on every attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.batching import assign_batches
from tidemark.operators.fields import CLIENTS, PROJECTS, SyncSpec, written_changes
from tidemark.operators.reconcile import (
    attach_record_id,
    key_index,
    require_keys,
    target_keys,
    unmatched,
)
from tidemark.operators.rollup import project_financials
from tidemark.plans.planning import client_index, client_sync_plan, project_sync_plan
from tidemark.runtime import table_exists
from tidemark.sinks.keyed import overlay
from tidemark.sinks.table import created_records, mint_record_id, updated_records
from tidemark.sources.tables import SyncTables

@dataclass(frozen=True)
class RunInfo:
    run_id: str
    run_time: datetime


@dataclass(frozen=True)
class SyncResult:
    outcomes: DataFrame
    clients: DataFrame
    projects: DataFrame
    client_plan: DataFrame
    project_plan: DataFrame
    run: RunInfo
    run_dir: str


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the table of step ``path``, building and writing it first if no attempt finished.

    Every attempt writes a new folder ``<path>/data-<id>``; nothing is ever
    overwritten or deleted. Spark moves a table's files into place one by one, so
    a stop can leave some of them. Once a write has returned, the attempt is
    therefore named in a table of one row and one file beside the step, and only
    a named attempt is reused.
    """
    finished = f"{path}.finished"
    if table_exists(spark, f"{finished}/*"):
        attempt = spark.read.parquet(f"{finished}/*").agg(F.min("attempt")).first()[0]
        if attempt is not None:
            return spark.read.parquet(f"{path}/{attempt}")
    df = build()
    attempt = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{attempt}")
    marker = spark.range(1).select(F.lit(attempt).alias("attempt"))
    marker.coalesce(1).write.parquet(f"{finished}/{attempt}")
    return spark.read.schema(df.schema).parquet(f"{path}/{attempt}")


def open_run(spark: SparkSession, run_dir: str) -> RunInfo:
    """Read the run's ID and start time, recording new ones on the first attempt."""

    def new() -> DataFrame:
        now = datetime.now(timezone.utc).replace(microsecond=0)
        return spark.createDataFrame(
            [(uuid.uuid4().hex, now)], "run_id string, run_time timestamp"
        )

    row = stored(spark, f"{run_dir}/run", new).first()
    return RunInfo(run_id=row["run_id"], run_time=row["run_time"].replace(tzinfo=timezone.utc))


def _missing_creates(plan: DataFrame, current: DataFrame, spec: SyncSpec) -> DataFrame:
    """Creates of ``plan`` whose key is still absent from the view of ``current``."""
    creates = plan.where(F.col("action") == "create")
    index = key_index(target_keys(current, spec.key_column, spec.target, validate=False))
    return unmatched(creates, index, spec.key_column)


def apply_step(
    spark: SparkSession,
    path: str,
    before: DataFrame,
    plan: DataFrame,
    spec: SyncSpec,
    action: str,
    run: RunInfo,
) -> DataFrame:
    """Write (or reuse) the records that one action of ``plan`` changes or adds; returns the target after it."""
    if action == "update":
        updated = stored(spark, path, lambda: updated_records(before, plan, spec))
        return overlay(before, updated, "record_id")
    created = stored(
        spark,
        path,
        lambda: created_records(before, _missing_creates(plan, before, spec), spec, run.run_id, run.run_time),
    )
    return before.unionByName(created)


def apply_target(
    spark: SparkSession, run_dir: str, before: DataFrame, plan: DataFrame, spec: SyncSpec, run: RunInfo
) -> DataFrame:
    """Apply ``plan`` to one target, updates before creates, and write its new state."""
    path = f"{run_dir}/state/{spec.target}"
    updated = apply_step(spark, f"{path}/updated", before, plan, spec, "update", run)
    created = apply_step(spark, f"{path}/created", updated, plan, spec, "create", run)
    return stored(spark, f"{path}/after", lambda: created)


def outcome_rows(
    client_plan: DataFrame,
    project_plan: DataFrame,
    clients: DataFrame,
    projects: DataFrame,
    run: RunInfo,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per change written to a table target: all batches succeed.

    ``clients`` and ``projects`` are the targets after the run. A create that was
    left out, because its key had gained a record by then, names that record.
    ``keep`` names columns of both plans to return as well.
    """

    def changes(plan: DataFrame, after: DataFrame, spec: SyncSpec) -> DataFrame:
        index = key_index(target_keys(after, spec.key_column, spec.target, validate=False))
        rows = attach_record_id(plan, index, spec.key_column, "_tm_current")
        minted = after.select(F.col("record_id").alias("_tm_minted"))
        rows = rows.join(minted, mint_record_id(spec, run.run_id) == F.col("_tm_minted"), "left")
        record = F.when(F.col("action") == "update", F.col("record_id")).otherwise(
            F.coalesce("_tm_minted", "_tm_current")
        )
        return rows.select(
            F.lit(spec.target).alias("target"),
            "action",
            F.col(spec.key_column).alias("key"),
            record.alias("record_id"),
            "position",
            *keep,
        )

    batched = assign_batches(
        changes(client_plan, clients, CLIENTS).unionByName(changes(project_plan, projects, PROJECTS))
    )
    return batched.select(
        "target", "action", "key", "record_id", *keep, "batch_no", F.lit("ok").alias("status")
    )


def full_sync(
    spark: SparkSession,
    tables: SyncTables,
    run_dir: str,
    link_new_clients: bool = False,
) -> SyncResult:
    """Run (or finish) a whole sync into table targets under ``run_dir``.

    With ``link_new_clients`` the project plan is made after the client steps
    and links projects to client records created earlier in the same run.
    """
    require_keys(tables.target_clients, CLIENTS.key_column, "target_clients")
    require_keys(tables.target_projects, PROJECTS.key_column, "target_projects")
    run = open_run(spark, run_dir)

    client_plan = stored(
        spark,
        f"{run_dir}/plan/clients",
        lambda: client_sync_plan(tables.clients, tables.target_clients, validate=False),
    )

    def plan_projects(clients_now: DataFrame) -> DataFrame:
        fin = project_financials(tables.entries, tables.projects, tables.clients)
        return project_sync_plan(
            fin, tables.target_projects, client_index(clients_now, validate=False), validate=False
        )

    if not link_new_clients:
        project_plan = stored(
            spark, f"{run_dir}/plan/projects", lambda: plan_projects(tables.target_clients)
        )

    clients_done = apply_target(spark, run_dir, tables.target_clients, client_plan, CLIENTS, run)
    if link_new_clients:
        project_plan = stored(spark, f"{run_dir}/plan/projects", lambda: plan_projects(clients_done))

    projects_done = apply_target(spark, run_dir, tables.target_projects, project_plan, PROJECTS, run)
    outcomes = stored(
        spark,
        f"{run_dir}/outcomes",
        lambda: outcome_rows(client_plan, project_plan, clients_done, projects_done, run),
    )
    return SyncResult(
        outcomes=outcomes,
        clients=clients_done,
        projects=projects_done,
        client_plan=client_plan,
        project_plan=project_plan,
        run=run,
        run_dir=run_dir,
    )


def changes_only_sync(spark: SparkSession, tables: SyncTables, run_dir: str) -> SyncResult:
    """Run (or finish) a sync that writes only what changes.

    Records whose managed fields already have the planned values are neither written
    nor listed. Projects are planned after the client creates and link to them, so a
    second run right after this one has nothing to write. The outcomes name the
    ``fields`` written for each record; the plans of the result hold only written changes.
    """
    require_keys(tables.target_clients, CLIENTS.key_column, "target_clients")
    require_keys(tables.target_projects, PROJECTS.key_column, "target_projects")
    run = open_run(spark, run_dir)

    def client_changes() -> DataFrame:
        plan = client_sync_plan(tables.clients, tables.target_clients, validate=False)
        return written_changes(plan, tables.target_clients, CLIENTS)

    client_plan = stored(spark, f"{run_dir}/plan/clients", client_changes)
    clients = apply_target(spark, run_dir, tables.target_clients, client_plan, CLIENTS, run)

    def project_changes() -> DataFrame:
        fin = project_financials(tables.entries, tables.projects, tables.clients)
        plan = project_sync_plan(fin, tables.target_projects, client_index(clients, validate=False), validate=False)
        return written_changes(plan, tables.target_projects, PROJECTS)

    project_plan = stored(spark, f"{run_dir}/plan/projects", project_changes)
    projects = apply_target(spark, run_dir, tables.target_projects, project_plan, PROJECTS, run)
    outcomes = stored(
        spark,
        f"{run_dir}/outcomes",
        lambda: outcome_rows(client_plan, project_plan, clients, projects, run, keep=["fields"]),
    )
    return SyncResult(outcomes, clients, projects, client_plan, project_plan, run, run_dir)


def client_half(spark: SparkSession, tables: SyncTables, run_dir: str) -> tuple[DataFrame, DataFrame, RunInfo]:
    """The client half of a run: plan, update, create; returns the plan, the client target after it, and the run."""
    require_keys(tables.target_clients, CLIENTS.key_column, "target_clients")
    run = open_run(spark, run_dir)
    plan = stored(
        spark,
        f"{run_dir}/plan/clients",
        lambda: client_sync_plan(tables.clients, tables.target_clients, validate=False),
    )
    return plan, apply_target(spark, run_dir, tables.target_clients, plan, CLIENTS, run), run


def client_sync(spark: SparkSession, tables: SyncTables, run_dir: str) -> DataFrame:
    """The client half of a run; returns the client target afterwards."""
    return client_half(spark, tables, run_dir)[1]


def project_sync(spark: SparkSession, tables: SyncTables, run_dir: str) -> DataFrame:
    """The project half of a run, linking to client records as they were before the run."""
    require_keys(tables.target_clients, CLIENTS.key_column, "target_clients")
    require_keys(tables.target_projects, PROJECTS.key_column, "target_projects")
    run = open_run(spark, run_dir)

    def plan_projects() -> DataFrame:
        fin = project_financials(tables.entries, tables.projects, tables.clients)
        return project_sync_plan(
            fin,
            tables.target_projects,
            client_index(tables.target_clients, validate=False),
            validate=False,
        )

    plan = stored(spark, f"{run_dir}/plan/projects", plan_projects)
    return apply_target(spark, run_dir, tables.target_projects, plan, PROJECTS, run)

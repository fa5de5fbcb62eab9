"""Ready-made jobs over a folder of tables.

Each job takes a SparkSession and the folder holding ``client_accounts``,
``projects``, ``time_entries``, ``target_clients`` and ``target_projects``
(``<folder>/<name>.parquet``) and returns a DataFrame. Jobs that write (the
sync steps) put their tables in a fresh run folder under the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import as_key
from tidemark.operators import (
    audit,
    batching,
    budgets,
    deliveries,
    duplicates,
    fields,
    missing_rates,
    reconcile,
    repairs,
    restated,
    rollup,
)
from tidemark.operators.fields import CLIENTS, PROJECTS
from tidemark.plans import history, planning
from tidemark.plans import run as sync_run
from tidemark.runtime import new_run_dir
from tidemark.sinks import table as table_sink
from tidemark.sinks.keyed import KeyedTable
from tidemark.sources.tables import SyncTables, load_sync_tables, read_table, table_path
from tidemark.streaming import totals as stream_totals


def _tables(spark: SparkSession, tables_dir: str) -> SyncTables:
    return load_sync_tables(spark, tables_dir)


def _financials(t: SyncTables) -> DataFrame:
    return rollup.project_financials(t.entries, t.projects, t.clients)


def _totals(t: SyncTables, ranked: bool) -> DataFrame:
    """Project totals, with their position only where it is returned or needed: it takes a global sort."""
    return _financials(t) if ranked else rollup.rounded_totals(t.entries, t.projects, t.clients)


def _client_plan(t: SyncTables, ranked: bool = True) -> DataFrame:
    return planning.client_sync_plan(t.clients, t.target_clients, ranked=ranked)


def _project_plan(t: SyncTables, ranked: bool = True) -> DataFrame:
    # Both key indexes check their view for blank keys before the plan is built.
    clients_index = planning.client_index(t.target_clients)
    return planning.project_sync_plan(_totals(t, ranked), t.target_projects, clients_index)


def _plans(t: SyncTables, ranked: bool = True, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Both plans, with each view checked for blank keys once."""
    reconcile.require_keys(t.target_clients, CLIENTS.key_column, "target_clients")
    reconcile.require_keys(t.target_projects, PROJECTS.key_column, "target_projects")
    client_plan = planning.client_sync_plan(t.clients, t.target_clients, validate=False, ranked=ranked)
    project_plan = planning.project_sync_plan(
        _totals(t, ranked),
        t.target_projects,
        planning.client_index(t.target_clients, validate=False),
        validate=False,
        keep=keep,
    )
    return client_plan, project_plan


def _changes(t: SyncTables, documents: bool) -> DataFrame:
    """The changes of both plans, ranked into write batches: their keys, and their record documents if asked for."""
    client_plan, project_plan = batching.in_plan_order(*_plans(t, ranked=False, keep=["created_at"]))
    parts = []
    for plan, spec in ((client_plan, CLIENTS), (project_plan, PROJECTS)):
        docs = batching.record_payloads(plan, spec, keep=batching.PLAN_ORDER)
        parts.append(docs if documents else docs.drop("payload"))
    return batching.assign_batches(parts[0].unionByName(parts[1]), order=batching.plan_order())


def _source_keys(t: SyncTables) -> tuple[DataFrame, DataFrame]:
    """Business keys of both source queries as text: client IDs, and projects with a known client."""
    client_keys = t.clients.select(as_key("id").alias("key"))
    project_keys = rollup.join_clients(t.projects, t.clients).select(as_key("project_id").alias("key"))
    return client_keys, project_keys


# Sources and roll-up


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time entries read with their declared schema, checked before any row is read."""
    return read_table(
        spark,
        table_path(tables_dir, "time_entries"),
        schemas.TIME_ENTRIES,
        ["project_id", "hours", "cost_rate", "billable_rate"],
    )


def entry_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time entry: project_id, hours * cost_rate and hours * billable_rate (null if a factor is null)."""
    return rollup.entry_amounts(_tables(spark, tables_dir).entries)


def entries_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry amounts fully outer-joined to projects; unmatched entries and idle projects appear once."""
    t = _tables(spark, tables_dir)
    return rollup.join_entries(t.entries, t.projects)


def projects_clients_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects with their owning client; a null or unknown client drops the project."""
    t = _tables(spark, tables_dir)
    return rollup.join_clients(t.projects, t.clients)


def project_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded cost and billing sums per project with a known client; no entries gives null sums."""
    t = _tables(spark, tables_dir)
    return rollup.project_totals(t.entries, t.projects, t.clients)


def project_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project source query: rounded totals per project with a known client, newest first."""
    return _financials(_tables(spark, tables_dir))


def client_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and billing totals per client over all its projects; no amounts give null totals."""
    t = _tables(spark, tables_dir)
    return rollup.client_totals(t.entries, t.projects, t.clients)


def projects_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project ranked newest first, undated projects at the top, ties by ID."""
    return rollup.projects_newest_first(_tables(spark, tables_dir).projects)


def client_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client source query: every client ranked by name in code-point order, nulls last."""
    return rollup.client_list(_tables(spark, tables_dir).clients)


def clients_by_collated_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client ranked by name under the root Unicode collation, nulls last."""
    return rollup.clients_by_collated_name(_tables(spark, tables_dir).clients)


def client_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client mapped to the client table's fields: name, client_id as text, is_active."""
    return fields.client_fields(_tables(spark, tables_dir).clients)


def dropped_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries no project total includes, with the reason (no, unknown project, unknown client)."""
    t = _tables(spark, tables_dir)
    return rollup.dropped_entries(t.entries, t.projects, t.clients)


def dropped_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects left out because their client is null or unknown, with their entry counts."""
    t = _tables(spark, tables_dir)
    return rollup.dropped_projects(t.entries, t.projects, t.clients)


# Target views and matching


def target_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both views as ``target, record_id, key, seq``; a blank key fails the scan."""
    t = _tables(spark, tables_dir)

    def one(df: DataFrame, key: str, label: str) -> DataFrame:
        return reconcile.target_keys(df, key, f"target_{label}").select(
            F.lit(label).alias("target"), "record_id", "key", "seq"
        )

    return one(t.target_clients, "client_id", "clients").unionByName(
        one(t.target_projects, "project_id", "projects")
    )


def client_key_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record per key of the client view, and how many records share the key."""
    return planning.client_index(_tables(spark, tables_dir).target_clients)


def project_key_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record per key of the project view, and how many records share the key."""
    return planning.project_index(_tables(spark, tables_dir).target_projects)


def matched_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose key has a record in the client view: the coming updates."""
    t = _tables(spark, tables_dir)
    return reconcile.matched(t.clients, planning.client_index(t.target_clients), "id").select(
        "id", "name", "is_active"
    )


def unmatched_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients without a record in the client view: the coming creates."""
    t = _tables(spark, tables_dir)
    return reconcile.unmatched(t.clients, planning.client_index(t.target_clients), "id").select(
        "id", "name", "is_active"
    )


def matched_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project totals whose key has a record in the project view: the coming updates."""
    t = _tables(spark, tables_dir)
    index = planning.project_index(t.target_projects)
    return reconcile.matched(_totals(t, ranked=False), index, "project_id").select(
        "project_id", "project_name", "total_cost", "total_billing"
    )


def unmatched_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project totals without a record in the project view: the coming creates."""
    t = _tables(spark, tables_dir)
    index = planning.project_index(t.target_projects)
    return reconcile.unmatched(_totals(t, ranked=False), index, "project_id").select(
        "project_id", "project_name", "total_cost", "total_billing"
    )


def client_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client with the ID of its current record in the client view, or null."""
    t = _tables(spark, tables_dir)
    src = t.clients.select(F.col("id").alias("client_id"))
    return reconcile.attach_record_id(src, planning.client_index(t.target_clients), "client_id")


def project_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project total with the ID of its current record in the project view, or null."""
    t = _tables(spark, tables_dir)
    index = planning.project_index(t.target_projects)
    src = rollup.rounded_totals(t.entries, t.projects, t.clients).select("project_id")
    return reconcile.attach_record_id(src, index, "project_id")


def project_client_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project total with the link to its client's current record, [null] when none."""
    t = _tables(spark, tables_dir)
    index = planning.client_index(t.target_clients)
    src = rollup.rounded_totals(t.entries, t.projects, t.clients).select("project_id", "client_id")
    return reconcile.resolve_link(src, index, "client_id")


# Plans, payloads and batches


def client_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients split into updates and creates, with the record to update and the fields to write."""
    return _client_plan(_tables(spark, tables_dir))


def project_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project totals split into updates and creates, linked to the client's pre-run record."""
    return _project_plan(_tables(spark, tables_dir))


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project table's fields for each planned change; only creates carry project_id."""
    return fields.project_fields(_project_plan(_tables(spark, tables_dir), ranked=False))


def record_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON document sent to the record store for each planned change."""
    client_plan, project_plan = _plans(_tables(spark, tables_dir), ranked=False)
    return batching.record_payloads(client_plan, CLIENTS).unionByName(
        batching.record_payloads(project_plan, PROJECTS)
    )


def write_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's updates and creates cut into batches of ten in plan order, with their keys."""
    return batching.write_batches(_changes(_tables(spark, tables_dir), documents=False))


def batch_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request body of each write batch: a JSON array of its record documents."""
    return batching.batch_bodies(_changes(_tables(spark, tables_dir), documents=True))


def sync_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: records fetched from the view, updates, creates and write batches of a run."""
    t = _tables(spark, tables_dir)
    client_plan, project_plan = _plans(t, ranked=False)
    return planning.sync_summary(
        t.target_clients, t.target_projects, client_plan, project_plan, validate=False
    )


def changed_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client updates that change at least one field, naming the fields."""
    t = _tables(spark, tables_dir)
    return fields.changed_fields(_client_plan(t, ranked=False), t.target_clients, CLIENTS)


def changed_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project updates that change at least one field, naming the fields."""
    t = _tables(spark, tables_dir)
    return fields.changed_fields(_project_plan(t, ranked=False), t.target_projects, PROJECTS)


def pending_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects planned without a client link, and whether their client is created in the run."""
    client_plan, project_plan = _plans(_tables(spark, tables_dir), ranked=False)
    return planning.pending_links(project_plan, client_plan)


# Checks on the targets


def blank_target_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in either view without a key; any of them stops a sync."""
    t = _tables(spark, tables_dir)
    return audit.blank_keys(t.target_clients, "client_id", "clients").unionByName(
        audit.blank_keys(t.target_projects, "project_id", "projects")
    )


def duplicate_target_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in a view that lose their key to a later record and are never touched."""
    t = _tables(spark, tables_dir)
    return audit.duplicate_records(t.target_clients, "client_id", "clients").unionByName(
        audit.duplicate_records(t.target_projects, "project_id", "projects")
    )


def hidden_target_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hidden records whose key is in the source but on no visible record: created again."""
    t = _tables(spark, tables_dir)
    client_keys, project_keys = _source_keys(t)
    return audit.hidden_matches(t.target_clients, "client_id", "clients", client_keys).unionByName(
        audit.hidden_matches(t.target_projects, "project_id", "projects", project_keys)
    )


def stale_target_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key matches no source row; a sync keeps them."""
    t = _tables(spark, tables_dir)
    client_keys, project_keys = _source_keys(t)
    return audit.stale_records(t.target_clients, "client_id", "clients", client_keys).unionByName(
        audit.stale_records(t.target_projects, "project_id", "projects", project_keys)
    )


# Applying plans and whole runs


def _run_stamp() -> tuple[str, datetime]:
    return uuid.uuid4().hex, datetime.now(timezone.utc).replace(microsecond=0)


def apply_client_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with the plan's updates applied; no row added or removed."""
    t = _tables(spark, tables_dir)
    return table_sink.apply_updates(t.target_clients, _client_plan(t, ranked=False), CLIENTS)


def apply_client_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with one new record per planned create appended."""
    t = _tables(spark, tables_dir)
    run_id, run_time = _run_stamp()
    return table_sink.apply_creates(t.target_clients, _client_plan(t), CLIENTS, run_id, run_time)


def apply_project_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project table with the plan's updates applied; project_id never rewritten."""
    t = _tables(spark, tables_dir)
    return table_sink.apply_updates(t.target_projects, _project_plan(t, ranked=False), PROJECTS)


def apply_project_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project table with one new record per planned create appended."""
    t = _tables(spark, tables_dir)
    run_id, run_time = _run_stamp()
    return table_sink.apply_creates(t.target_projects, _project_plan(t), PROJECTS, run_id, run_time)


def client_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client half of a run, written to a new run folder; returns the client table after it."""
    return sync_run.client_sync(spark, _tables(spark, tables_dir), new_run_dir(spark, "client-sync"))


def project_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project half of a run, written to a new run folder; returns the project table after it."""
    return sync_run.project_sync(spark, _tables(spark, tables_dir), new_run_dir(spark, "project-sync"))


def full_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole run into table targets in a new run folder; returns one outcome row per change."""
    return sync_run.full_sync(spark, _tables(spark, tables_dir), new_run_dir(spark, "full-sync")).outcomes


def rerun_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project plan of a second run made right after a complete run."""
    t = _tables(spark, tables_dir)
    first = sync_run.full_sync(spark, t, new_run_dir(spark, "full-sync"))
    return planning.project_sync_plan(
        _financials(t), first.projects, planning.client_index(first.clients)
    )


def same_run_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project links that also reach client records created earlier in the same run.

    Only the client half of a run is written.
    """
    t = _tables(spark, tables_dir)
    reconcile.require_keys(t.target_projects, PROJECTS.key_column, "target_projects")
    plan, clients, run = sync_run.client_half(spark, t, new_run_dir(spark, "linked-sync"))
    created = plan.where(F.col("action") == "create").select(
        table_sink.mint_record_id(CLIENTS, run.run_id).alias("_tm_new")
    )
    owned = rollup.join_clients(t.projects, t.clients).select(as_key("project_id").alias("project_id"), "client_id")
    links = reconcile.resolve_link(owned, planning.client_index(clients, validate=False), "client_id")
    return links.join(created, links["client_link"][0] == created["_tm_new"], "left").select(
        "project_id", "client_link", F.col("_tm_new").isNotNull().alias("linked_new")
    )


def changes_only_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run that writes only new records and changed fields, with links to new clients; returns what it wrote."""
    result = sync_run.changes_only_sync(spark, _tables(spark, tables_dir), new_run_dir(spark, "changes-sync"))
    return result.outcomes.select("target", "action", "key", "record_id", "fields", "batch_no")


def key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target keys that only their spelling keeps from matching, and whether each record gets the source's key.

    Both targets are written with the repaired keys to a new run folder.
    """
    t, path = _tables(spark, tables_dir), new_run_dir(spark, "key-repairs")
    found = []
    for target, keys, spec in zip((t.target_clients, t.target_projects), _source_keys(t), (CLIENTS, PROJECTS)):
        listed = sync_run.stored(spark, f"{path}/{spec.target}/repairs", lambda: repairs.key_repairs(target, keys, spec))
        sync_run.stored(spark, f"{path}/{spec.target}/after", lambda: repairs.repaired_target(target, listed, spec))
        found.append(listed)
    return found[0].unionByName(found[1])


def merge_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with several records in a view, merged into the record that a sync updates.

    Both targets are written after the merge to a new run folder: merged records are
    hidden, and project links name the surviving client records.
    """
    t, path = _tables(spark, tables_dir), new_run_dir(spark, "merged-records")
    clients = sync_run.stored(spark, f"{path}/clients/merged", lambda: duplicates.duplicate_groups(t.target_clients, CLIENTS))
    projects = sync_run.stored(spark, f"{path}/projects/merged", lambda: duplicates.duplicate_groups(t.target_projects, PROJECTS))
    sync_run.stored(spark, f"{path}/clients/after", lambda: duplicates.merged_target(t.target_clients, clients))
    relinked = duplicates.relinked_projects(t.target_projects, clients)
    sync_run.stored(spark, f"{path}/projects/after", lambda: duplicates.merged_target(relinked, projects))
    return clients.unionByName(projects)


# Deliveries and totals over time


def _deliveries(entries: DataFrame) -> list[DataFrame]:
    """Two deliveries: the last UTC day's changes, after everything before them."""
    newest = entries.agg(F.max(history.utc_day("updated_at"))).first()[0]
    if newest is None:
        return [entries]
    last = history.utc_day("updated_at") == F.lit(newest)
    return [entries.where(~last), entries.where(last)]


def current_time_entries(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The newest version of every time entry, from a stored table into which deliveries are merged.

    Called again with the same ``table_dir``, it merges further deliveries into that
    table. Without one it starts a new table.
    """
    table = KeyedTable(spark, table_dir or new_run_dir(spark, "entries"), "id", schemas.TIME_ENTRIES)
    entries = read_table(spark, table_path(tables_dir, "time_entries"), schemas.TIME_ENTRIES)
    for delivery in _deliveries(entries):
        deliveries.merge_delivery(table, delivery)
    return table.read()


def project_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's totals after every day that changed them, kept current from changed entries alone."""
    t = _tables(spark, tables_dir)
    store = history.TotalsStore(spark, new_run_dir(spark, "totals-history"))
    entries = read_table(spark, table_path(tables_dir, "time_entries"), schemas.TIME_ENTRIES, history.ENTRY_COLUMNS)
    days = [history.merge_entries(store, part, f"delivery-{i}") for i, part in enumerate(_deliveries(entries))]
    known = rollup.join_clients(t.projects, t.clients).select("project_id")
    return functools.reduce(DataFrame.unionByName, days).join(known, "project_id", "left_semi")


def missing_rate_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated cost and billing that project totals leave out because entries lack a rate."""
    columns = ["project_id", "user_id", "spent_date", "hours", "cost_rate", "billable_rate", "is_billable"]
    entries = read_table(spark, table_path(tables_dir, "time_entries"), schemas.TIME_ENTRIES, columns)
    projects = read_table(spark, table_path(tables_dir, "projects"), schemas.PROJECTS, ["id", "client_id", "hourly_rate"])
    clients = _tables(spark, tables_dir).clients.select(F.col("id").alias("client_id"))
    known = projects.join(clients, "client_id", "left_semi").select(F.col("id").alias("project_id"), "hourly_rate")
    return missing_rates.missing_rate_amounts(entries, known)


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing per project and month that changed after the month was closed."""
    columns = ["id", "project_id", "spent_date", "hours", "billable_rate", "created_at", "updated_at"]
    entries = read_table(spark, table_path(tables_dir, "time_entries"), schemas.TIME_ENTRIES, columns)
    return restated.restated_months(entries)


def budget_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose billing has passed their budget, with the day on which it first did."""
    entries = read_table(
        spark,
        table_path(tables_dir, "time_entries"),
        schemas.TIME_ENTRIES,
        ["project_id", "spent_date", "hours", "billable_rate"],
    )
    projects = read_table(spark, table_path(tables_dir, "projects"), schemas.PROJECTS, ["id", "budget"])
    return budgets.budget_overruns(entries, projects)


def project_totals_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rounded project totals maintained by a streaming aggregation over the time entries.

    Called again with the same ``work_dir``, it goes on from the kept state and
    reads only new files. Without one it starts in a new folder.
    """
    t = _tables(spark, tables_dir)
    return stream_totals.run_totals_stream(
        spark,
        table_path(tables_dir, "time_entries"),
        t.projects,
        t.clients,
        work_dir or new_run_dir(spark, "totals-stream"),
    )

"""Sync plans: which source rows update an existing record and which create one.

A plan has one row per source row (source rows are never deduplicated), with
``action`` ('update' or 'create'), the ``record_id`` to update (null for a
create), the field values to write, and ``position``, the row's rank in the
source query's order, which fixes the order of write batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import as_key
from tidemark.operators.batching import BATCH_SIZE
from tidemark.operators.fields import CLIENTS, PROJECTS
from tidemark.operators.reconcile import (
    attach_record_id,
    in_view,
    key_index,
    require_keys,
    resolve_link,
    target_keys,
)
from tidemark.operators.rollup import client_fields_source, client_list


def client_index(target_clients: DataFrame, validate: bool = True) -> DataFrame:
    """Key index of the client view: ``key, record_id, records``."""
    return key_index(target_keys(target_clients, CLIENTS.key_column, "target_clients", validate=validate))


def project_index(target_projects: DataFrame, validate: bool = True) -> DataFrame:
    """Key index of the project view: ``key, record_id, records``."""
    return key_index(
        target_keys(target_projects, PROJECTS.key_column, "target_projects", validate=validate)
    )


def _action() -> F.Column:
    return F.when(F.col("record_id").isNull(), F.lit("create")).otherwise(F.lit("update"))


def client_sync_plan(
    clients: DataFrame, target_clients: DataFrame, validate: bool = True, ranked: bool = True
) -> DataFrame:
    """Clients split into updates and creates against the client view.

    Columns: ``client_id`` (text), ``action``, ``record_id``, ``name``, ``is_active``, ``position``.
    ``validate=False`` skips the blank-key check when the caller has made it;
    ``ranked=False`` leaves out ``position``, and with it a global sort.
    """
    index = client_index(target_clients, validate)
    rows = client_list(clients) if ranked else client_fields_source(clients)
    src = rows.withColumn("client_id", as_key("client_id"))
    position = ["position"] if ranked else []
    return attach_record_id(src, index, "client_id").select(
        "client_id", _action().alias("action"), "record_id", "name", "is_active", *position
    )


def project_sync_plan(
    financials: DataFrame,
    target_projects: DataFrame,
    clients_index: DataFrame,
    validate: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project totals split into updates and creates, each linked to its client's record.

    ``clients_index`` is the client key index the links come from; for a plain
    run it is the client view as it was before the run, so a project whose
    client is created in the same run gets the link ``[null]``. The plan has a
    ``position`` if ``financials`` has one, and the columns that ``keep`` names.
    """
    index = project_index(target_projects, validate)
    position = [c for c in financials.columns if c == "position" or c in keep]
    fin = financials.select(
        as_key("project_id").alias("project_id"),
        as_key("client_id").alias("client_id"),
        "project_name",
        "is_active",
        "total_cost",
        "total_billing",
        *position,
    )
    with_record = attach_record_id(fin, index, "project_id")
    linked = resolve_link(with_record, clients_index, "client_id")
    return linked.select(
        "project_id",
        _action().alias("action"),
        "record_id",
        "project_name",
        "client_link",
        "is_active",
        "client_id",
        "total_cost",
        "total_billing",
        *position,
    )


def sync_summary(
    target_clients: DataFrame,
    target_projects: DataFrame,
    client_plan: DataFrame,
    project_plan: DataFrame,
    size: int = BATCH_SIZE,
    validate: bool = True,
) -> DataFrame:
    """Per target: records fetched from the view, updates, creates and write batches.

    Each input row contributes 0/1 flags to one grouped aggregate, so the
    counts come from partial aggregates without joining anything.
    """
    if validate:
        require_keys(target_clients, CLIENTS.key_column, "target_clients")
        require_keys(target_projects, PROJECTS.key_column, "target_projects")

    def fetched(label: str, target: DataFrame) -> DataFrame:
        return in_view(target).select(
            F.lit(label).alias("target"),
            F.lit(1).alias("f"),
            F.lit(0).alias("u"),
            F.lit(0).alias("c"),
        )

    def planned(label: str, plan: DataFrame) -> DataFrame:
        return plan.select(
            F.lit(label).alias("target"),
            F.lit(0).alias("f"),
            (F.col("action") == "update").cast("int").alias("u"),
            (F.col("action") == "create").cast("int").alias("c"),
        )

    # One zero row per target, so a target with no records and no changes still gets its row.
    seed = client_plan.sparkSession.createDataFrame(
        [("clients", 0, 0, 0), ("projects", 0, 0, 0)], "target string, f int, u int, c int"
    )
    rows = (
        seed.unionByName(fetched("clients", target_clients))
        .unionByName(fetched("projects", target_projects))
        .unionByName(planned("clients", client_plan))
        .unionByName(planned("projects", project_plan))
    )
    counts = rows.groupBy("target").agg(
        F.sum("f").cast("long").alias("fetched"),
        F.sum("u").cast("long").alias("updates"),
        F.sum("c").cast("long").alias("creates"),
    )
    return counts.select(
        "target",
        "fetched",
        "updates",
        "creates",
        F.ceil(F.col("updates") / F.lit(size)).cast("long").alias("update_batches"),
        F.ceil(F.col("creates") / F.lit(size)).cast("long").alias("create_batches"),
    )


def pending_links(project_plan: DataFrame, client_plan: DataFrame) -> DataFrame:
    """Projects planned with the link ``[null]``, and whether their client is created in the run."""
    created = client_plan.where(F.col("action") == "create").select(
        F.col("client_id").alias("_tm_new")
    )
    pending = project_plan.where(F.col("client_link")[0].isNull())
    return pending.join(created, pending["client_id"] == created["_tm_new"], "left").select(
        "project_id", "client_id", "action", F.col("_tm_new").isNotNull().alias("client_created")
    )

"""Roll-up of time entries into per-project cost and billing totals.

The source query of a sync is ``project_financials``: every project whose
client exists, with the rounded sums of ``hours * cost_rate`` and
``hours * billable_rate`` over its time entries, newest project first.

Scale notes. Entries are summed per ``project_id`` *before* any join: the
partial (map-side) aggregate collapses even a project that holds a large share
of all rows, so the shuffle carries one row per project and partition. The
result is already hash-partitioned by ``project_id``, so the join to projects
only shuffles the projects side. Clients join last; AQE broadcasts them when
their measured size allows and otherwise splits skewed client keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import money
from tidemark.functions.exact import exact_sum
from tidemark.operators.ordering import with_position

# Orderings of the two source queries: newest project first with undated
# projects at the top, and clients by name with unnamed clients last. The ID
# breaks ties so that positions are deterministic.
def project_order() -> list[Column]:
    return [F.col("created_at").desc_nulls_first(), F.col("project_id").asc()]


def client_order() -> list[Column]:
    return [F.col("name").asc_nulls_last(), F.col("client_id").asc()]


def entry_amounts(entries: DataFrame) -> DataFrame:
    """Per entry: ``project_id``, cost amount and billing amount (null if a factor is null)."""
    return entries.select(
        F.col("project_id"),
        (F.col("hours") * F.col("cost_rate")).alias("total_cost"),
        (F.col("hours") * F.col("billable_rate")).alias("total_billing"),
    )


def _exact_totals() -> list[Column]:
    return [exact_sum(F.col(c)).alias(c) for c in ("total_cost", "total_billing")]


def sum_by_project(entries: DataFrame) -> DataFrame:
    """Unrounded sums per known ``project_id``, without null products; null if all are null.

    The sums don't depend on the order of the entries.
    """
    return (
        entry_amounts(entries)
        .where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(*_exact_totals())
    )


def join_entries(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Full outer join of entry amounts and projects on the project ID.

    Written as ``amounts LEFT JOIN projects`` plus the projects that no entry
    names, which is the same set of rows. Unlike a full outer sort-merge join,
    the left join can be broadcast or have a skewed project split by AQE, and
    the second part only needs the distinct project IDs of the entries.
    """
    amounts = entry_amounts(entries).withColumnRenamed("project_id", "entry_project_id")
    proj = projects.select("id", "name", "is_active", "client_id", "created_at")
    with_project = amounts.join(proj, amounts["entry_project_id"] == proj["id"], "left")
    used = (
        entries.select(F.col("project_id").alias("_used"))
        .where(F.col("_used").isNotNull())
        .distinct()
    )
    idle = proj.join(used, proj["id"] == used["_used"], "left_anti").select(
        F.lit(None).cast("long").alias("entry_project_id"),
        F.lit(None).cast("double").alias("total_cost"),
        F.lit(None).cast("double").alias("total_billing"),
        *proj.columns,
    )
    return with_project.unionByName(idle)


def join_clients(projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Projects joined to their owning client; a null or unknown client drops the project."""
    proj = projects.select(
        F.col("id").alias("project_id"),
        F.col("name").alias("project_name"),
        "is_active",
        "created_at",
        "client_id",
    )
    cl = clients.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return proj.join(cl, "client_id", "inner").select(
        "project_id", "project_name", "is_active", "created_at", "client_id", "client_name"
    )


def totals_of_projects(sums: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """The ``sums`` of every project with a known client; projects without sums get nulls."""
    proj = projects.select(
        F.col("id").alias("project_id"),
        F.col("name").alias("project_name"),
        "is_active",
        "client_id",
        "created_at",
    )
    cl = clients.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return (
        proj.join(sums, "project_id", "left")
        .join(cl, "client_id", "inner")
        .select(
            "project_name",
            "project_id",
            "is_active",
            "client_name",
            "client_id",
            "created_at",
            "total_cost",
            "total_billing",
        )
    )


def project_totals(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Unrounded totals per project with a known client; projects without entries get nulls."""
    return totals_of_projects(sum_by_project(entries), projects, clients)


def round_totals(totals: DataFrame) -> DataFrame:
    """``totals`` with both amounts rounded to cents."""
    return totals.withColumn("total_cost", money("total_cost")).withColumn("total_billing", money("total_billing"))


def rounded_totals(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """``project_totals`` with both amounts rounded to cents."""
    return round_totals(project_totals(entries, projects, clients))


def client_totals(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Cost and billing per client over all its projects, rounded once after the whole sum.

    Every client has a row; its totals are null if none of its entries has an amount.
    """
    owned = projects.select(F.col("id").alias("project_id"), "client_id")
    sums = (
        owned.join(sum_by_project(entries), "project_id")
        .groupBy("client_id")
        .agg(F.sum("total_cost").alias("total_cost"), F.sum("total_billing").alias("total_billing"))
    )
    named = clients.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return named.join(sums, "client_id", "left").select(
        "client_id", "client_name", money("total_cost").alias("total_cost"), money("total_billing").alias("total_billing")
    )


def project_financials(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """The project source query: rounded totals with a newest-first ``position``."""
    return with_position(rounded_totals(entries, projects, clients), project_order())


def client_fields_source(clients: DataFrame) -> DataFrame:
    """The client source query's columns: ``name``, ``client_id``, ``is_active``."""
    return clients.select("name", F.col("id").alias("client_id"), "is_active")


def client_list(clients: DataFrame) -> DataFrame:
    """Every client, ranked by name in code-point order (nulls last, ties by ID)."""
    return with_position(client_fields_source(clients), client_order())


def clients_by_collated_name(clients: DataFrame, collation: str = "UNICODE") -> DataFrame:
    """Every client, ranked by name under a language-aware collation.

    ``UNICODE`` is the root collation of the Unicode Collation Algorithm:
    case and accents weigh less than base letters, and canonically equivalent
    (composed and decomposed) names compare equal, so the ID decides their order.
    """
    order = [F.collate(F.col("name"), collation).asc_nulls_last(), F.col("client_id").asc()]
    return with_position(client_fields_source(clients), order)


def projects_newest_first(projects: DataFrame) -> DataFrame:
    """Every project with its newest-first ``position`` (undated first, ties by ID)."""
    return with_position(
        projects.select(F.col("id").alias("project_id"), "created_at"), project_order()
    )


def dropped_entries(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Entries that no project total includes, each with why it is left out.

    The project IDs the entries use are first reduced to distinct values (a
    partial aggregate) and classified against projects and clients. Only the
    entries of the few failing IDs are then picked out with a join against that
    small set, which AQE broadcasts when its measured size allows, so the
    entries table itself is not shuffled. Entries without a project need no join.
    """
    cl = clients.select(F.col("id").alias("_cid"))
    known = (
        projects.select(F.col("id").alias("_pid"), F.col("client_id").alias("_client"))
        .join(cl, F.col("_client") == F.col("_cid"), "left")
        .select("_pid", F.col("_cid").isNotNull().alias("_client_known"))
    )
    used = (
        entries.select(F.col("project_id").alias("_used"))
        .where(F.col("_used").isNotNull())
        .distinct()
    )
    failing = (
        used.join(known, used["_used"] == known["_pid"], "left")
        .select(
            F.col("_used").alias("_bad"),
            F.when(F.col("_pid").isNull(), F.lit("unknown_project"))
            .when(~F.col("_client_known"), F.lit("unknown_client"))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    e = entries.select("id", "project_id", "hours")
    with_reason = e.join(failing, e["project_id"] == failing["_bad"], "inner").select(
        "id", "project_id", "hours", "reason"
    )
    no_project = e.where(F.col("project_id").isNull()).select(
        "id", "project_id", "hours", F.lit("no_project").alias("reason")
    )
    return with_reason.unionByName(no_project)


def dropped_projects(entries: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Projects left out of the totals because their client is null or unknown."""
    cl = clients.select(F.col("id").alias("_cid"))
    orphans = (
        projects.select(F.col("id").alias("project_id"), "client_id")
        .join(cl, F.col("client_id") == F.col("_cid"), "left_anti")
        .withColumn(
            "reason",
            F.when(F.col("client_id").isNull(), F.lit("no_client")).otherwise(
                F.lit("unknown_client")
            ),
        )
    )
    counts = (
        entries.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("entry_rows"))
    )
    return orphans.join(counts, "project_id", "left").select(
        "project_id",
        "client_id",
        "reason",
        F.coalesce(F.col("entry_rows"), F.lit(0)).cast("long").alias("entry_rows"),
    )

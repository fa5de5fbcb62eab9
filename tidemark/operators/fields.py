"""Target field mappings and change detection.

A ``SyncSpec`` describes one target table: its label, the column holding the
business key, and the managed fields, each with its name in the record store
and its column in the table snapshot. Fields marked ``create_only`` are sent
when a record is created and never rewritten by an update.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    column: str
    create_only: bool = False


@dataclass(frozen=True)
class SyncSpec:
    target: str
    key_column: str
    fields: tuple[Field, ...]

    @property
    def update_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if not f.create_only)

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


# Managed fields of the client table: name, key as text, active flag.
CLIENTS = SyncSpec(
    target="clients",
    key_column="client_id",
    fields=(
        Field("Name", "name"),
        Field("client_id", "client_id"),
        Field("Is Active?", "is_active"),
    ),
)

# Managed fields of the project table. "Client Name" holds a link to the
# client's record (an array of record IDs), not the client's name.
PROJECTS = SyncSpec(
    target="projects",
    key_column="project_id",
    fields=(
        Field("project_id", "project_id", create_only=True),
        Field("Project Name", "project_name"),
        Field("Client Name", "client_link"),
        Field("Is Active?", "is_active"),
        Field("client_id", "client_id"),
        Field("total_cost", "total_cost"),
        Field("total_billing", "total_billing"),
    ),
)


def client_fields(clients: DataFrame) -> DataFrame:
    """Each client mapped to the client table's managed fields (same for update and create)."""
    return clients.select(
        F.col("name"), F.col("id").cast("string").alias("client_id"), F.col("is_active")
    )


def project_fields(plan: DataFrame) -> DataFrame:
    """Each planned project change mapped to the project table's fields.

    ``project_id`` is written only on creates; an update leaves the stored key alone.
    """
    return plan.select(
        F.col("project_id").alias("key"),
        F.col("action"),
        F.when(F.col("action") == "create", F.col("project_id")).alias("project_id"),
        "project_name",
        "client_link",
        "is_active",
        "client_id",
        "total_cost",
        "total_billing",
    )


def written_changes(plan: DataFrame, target: DataFrame, spec: SyncSpec) -> DataFrame:
    """The changes of ``plan`` that have something to write, with the names of those fields in ``fields``.

    A create writes all fields, an update those that differ from the stored record;
    an update without any is left out. Comparison is null-safe and exact; arrays
    compare element by element.
    """
    managed = spec.update_fields
    stored = target.select(
        F.col("record_id").alias("_tm_rec"),
        *[F.col(f.column).alias(f"_tm_old_{i}") for i, f in enumerate(managed)],
    )
    flags: list[Column] = [
        F.when(~F.col(f.column).eqNullSafe(F.col(f"_tm_old_{i}")), F.lit(f.name))
        for i, f in enumerate(managed)
    ]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    every = F.array(*[F.lit(f.name) for f in spec.fields])
    joined = plan.join(stored, plan["record_id"] == stored["_tm_rec"], "left")
    found = joined.select(*plan.columns, F.when(F.col("action") == "create", every).otherwise(differing).alias("fields"))
    return found.where(F.size("fields") > 0)


def changed_fields(plan: DataFrame, target: DataFrame, spec: SyncSpec) -> DataFrame:
    """Updates that change at least one managed field, with the names of those fields."""
    updates = written_changes(plan.where(F.col("action") == "update"), target, spec)
    return updates.select(spec.key_column, "record_id", F.col("fields").alias("changed"))

"""Schema-checked table readers.

A reader compares the stored schema with the declared one before returning a
DataFrame. Only the requested columns are selected, so the parquet scan reads
just those columns (``ReadSchema`` in the plan) and filters added later are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def validate_schema(
    actual: T.StructType, declared: T.StructType, columns: list[str] | None = None
) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    wanted = columns if columns is not None else declared.fieldNames()
    stored = {f.name: f.dataType for f in actual.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name in wanted:
        if name not in declared_types:
            raise KeyError(f"column {name!r} is not declared")
        if name not in stored:
            problems.append(f"{name}: missing")
        elif stored[name] != declared_types[name]:
            problems.append(
                f"{name}: stored as {stored[name].simpleString()}, "
                f"declared {declared_types[name].simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_table(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    columns: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table stored at ``path``, check its schema, and keep ``columns``.

    The check reads only file metadata. It runs before any row is read, so a
    schema change fails the job instead of flowing into results.
    """
    df = spark.read.format(fmt).load(path)
    validate_schema(df.schema, declared, columns)
    keep = columns if columns is not None else declared.fieldNames()
    return df.select(*keep)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    declared: T.StructType,
    columns: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC with the same schema check.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one full-table read.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    validate_schema(df.schema, declared, columns)
    keep = columns if columns is not None else declared.fieldNames()
    return df.select(*keep)


# Columns each input contributes to a sync; everything else is pruned at the scan.
SYNC_COLUMNS = {
    "client_accounts": ["id", "name", "is_active"],
    "projects": ["id", "name", "is_active", "client_id", "created_at"],
    "time_entries": ["id", "project_id", "hours", "cost_rate", "billable_rate"],
    "target_clients": schemas.TARGET_CLIENTS.fieldNames(),
    "target_projects": schemas.TARGET_PROJECTS.fieldNames(),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class SyncTables:
    """The five inputs of a sync: three source tables and two target snapshots.

    Construct it from DataFrames, or with ``load_sync_tables`` from a folder;
    a loaded table is read and its schema checked the first time it is used.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        self._loaders = loaders
        self._loaded: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls,
        clients: DataFrame,
        projects: DataFrame,
        entries: DataFrame,
        target_clients: DataFrame,
        target_projects: DataFrame,
    ) -> "SyncTables":
        frames = {
            "client_accounts": clients,
            "projects": projects,
            "time_entries": entries,
            "target_clients": target_clients,
            "target_projects": target_projects,
        }
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    def _get(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._loaders[name]()
        return self._loaded[name]

    @property
    def clients(self) -> DataFrame:
        return self._get("client_accounts")

    @property
    def projects(self) -> DataFrame:
        return self._get("projects")

    @property
    def entries(self) -> DataFrame:
        return self._get("time_entries")

    @property
    def target_clients(self) -> DataFrame:
        return self._get("target_clients")

    @property
    def target_projects(self) -> DataFrame:
        return self._get("target_projects")


def load_sync_tables(spark: SparkSession, tables_dir: str) -> SyncTables:
    """The five sync inputs stored as ``<tables_dir>/<name>.parquet``, read on first use."""

    def loader(name: str) -> Callable[[], DataFrame]:
        return lambda: read_table(
            spark, table_path(tables_dir, name), schemas.TABLES[name], SYNC_COLUMNS[name]
        )

    return SyncTables({name: loader(name) for name in schemas.TABLES})

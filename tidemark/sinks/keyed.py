"""Tables of one row per key, stored as a base and later changes.

Plain Parquet has no MERGE. Rewriting a large table for a few changed rows costs as
much as the whole table, so a change is written as rows of its own, and readers put
the two together: a changed row takes the place of the base row with its key.
``compact`` folds the changes into a new base when reading them has become the
larger cost.

Nothing is overwritten or deleted. Each commit is a table of one row in one file that
names the folders of the base and the changes; it counts once its file is in place. A
stop before that leaves folders that no commit names. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.runtime import table_exists

_COMMIT = "number long, name string, written string, base string, changes array<string>"


def overlay(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``base`` with the rows of ``changes`` in place of those with the same key, or added."""
    changed = changes.select(F.col(key).alias("_tm_changed"))
    kept = base.join(changed, base[key] == changed["_tm_changed"], "left_anti")
    return kept.unionByName(changes)


@dataclass(frozen=True)
class _State:
    number: int = 0
    base: str | None = None
    changes: list[str] = field(default_factory=list)


class KeyedTable:
    """The table at ``path``: one row for each value of ``key``, in ``schema``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType) -> None:
        self._spark, self._path, self._key, self._schema = spark, path.rstrip("/"), key, schema

    def _commits(self) -> DataFrame | None:
        path = f"{self._path}/commits/*"
        return self._spark.read.schema(_COMMIT).parquet(path) if table_exists(self._spark, path) else None

    def _state(self) -> _State:
        commits = self._commits()
        if commits is None:
            return _State()
        row = commits.orderBy(F.desc("number"), "name").first()
        return _State(row["number"], row["base"], row["changes"])

    def _record(self, state: _State, name: str, written: str) -> None:
        row = [(state.number, name, written, state.base, state.changes)]
        self._spark.createDataFrame(row, _COMMIT).coalesce(1).write.parquet(f"{self._path}/commits/{uuid.uuid4().hex}")

    def _stored(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._path}/{folder}")

    def _write(self, rows: DataFrame) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        rows.select(*self._schema.fieldNames()).write.parquet(f"{self._path}/{folder}")
        return folder

    def is_empty(self) -> bool:
        """Whether nothing has been written yet."""
        return self._state().number == 0

    def read(self) -> DataFrame:
        """The current rows."""
        state = self._state()
        if state.base is None:
            return self._spark.createDataFrame([], self._schema)
        if not state.changes:
            return self._stored(state.base)
        latest = self._stored(state.changes[0])
        for folder in state.changes[1:]:
            latest = overlay(latest, self._stored(folder), self._key)
        return overlay(self._stored(state.base), latest, self._key)

    def write(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Add ``rows``, at most one per key, in place of stored rows with their keys; returns them as stored.

        Rows under a ``name`` that was written before are not written again, so a
        run that stopped after this step can simply repeat it.
        """
        commits = self._commits() if name is not None else None
        done = commits.where(F.col("name") == name).first() if commits is not None else None
        if done is not None:
            return self._stored(done["written"])
        state = self._state()
        folder = self._write(rows)
        stored = self._stored(folder)
        if state.base is None:
            state = _State(state.number + 1, folder)
        elif not stored.isEmpty():
            state = _State(state.number + 1, state.base, [*state.changes, folder])
        self._record(state, name or folder, folder)
        return stored

    def compact(self) -> None:
        """Fold all changes into a new base."""
        state = self._state()
        if state.changes:
            folder = self._write(self.read())
            self._record(_State(state.number + 1, folder), folder, folder)

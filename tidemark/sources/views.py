"""Target snapshots read straight from a record store's views.

A record store hands out a view page by page, each with the cursor of the next, so one
task reads one view, in order. Several views are read in parallel. How a page is
requested is up to the caller's ``fetch`` function, which runs on the executors.

A view that is read again may have changed. Write a snapshot to a table before planning
from it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemark.operators.fields import SyncSpec
from tidemark.sources.pages import record_schema, snapshot_columns

# fetch(table, view, cursor) -> a page {"records": [{"id", "createdTime", "fields"}, ...], "offset": next cursor}.
# The first cursor is None, and the last page has no "offset".
Fetch = Callable[[str, str, str | None], dict]


class ViewPartition(InputPartition):
    def __init__(self, table: str, view: str) -> None:
        self.table, self.view = table, view


def view_source(fetch: Fetch, views: Sequence[tuple[str, str]]) -> type[DataSource]:
    """A Spark data source over ``views`` (table and view names) with a partition for each."""

    class ViewReader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [ViewPartition(table, view) for table, view in views]

        def read(self, partition: ViewPartition) -> Iterator[tuple]:
            cursor, seq = None, 0
            while True:
                page = fetch(partition.table, partition.view, cursor)
                for record in page["records"]:
                    seq += 1
                    yield partition.table, partition.view, seq, json.dumps(record)
                following = page.get("offset")
                if following is None:
                    return
                if following == cursor:
                    raise ValueError(f"{partition.table}, {partition.view}: the page after {cursor} is that page again")
                cursor = following

    class ViewSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "record_views"

        def schema(self) -> str:
            return "table string, view string, seq long, record string"

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return ViewReader()

    return ViewSource


def read_views(spark: SparkSession, fetch: Fetch, views: Sequence[tuple[str, str]]) -> DataFrame:
    """All records of ``views`` as ``table, view, seq, record``: the place in the view from 1, and the JSON document."""
    spark.dataSource.register(view_source(fetch, views))
    return spark.read.format("record_views").load()


def read_target(
    spark: SparkSession,
    fetch: Fetch,
    table: str,
    view: str,
    spec: SyncSpec,
    declared: T.StructType,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """A target snapshot in the ``declared`` layout from one view; ``extra`` maps unmanaged fields to columns."""
    names = {f.name: f.column for f in spec.fields} | dict(extra or {})
    schema = record_schema(names, declared)
    rows = read_views(spark, fetch, [(table, view)])
    rows = rows.select("seq", F.from_json("record", schema, {"mode": "FAILFAST"}).alias("rec"))
    return rows.select("seq", *snapshot_columns(F.col("rec"), names, declared)).select(*declared.fieldNames())

"""Target snapshots from record-store list pages landed as JSON files.

A record store returns a view's records page by page, in view order. When a
fetcher lands each page as one JSON line ``{"page": n, "records": [{"id",
"createdTime", "fields": {...}}, ...]}``, this reader turns the pages into a
target snapshot: one row per record with its ``record_id``, its position in
the view as ``seq`` (page number, then place in the page), ``in_view`` true,
and the field values under the snapshot's column names. Pages are read in
parallel; positions come from the distributed ranking, not a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.fields import SyncSpec
from tidemark.operators.ordering import with_position


def record_schema(names: dict[str, str], declared: T.StructType) -> T.StructType:
    """Schema of a record document with the fields of ``names`` (store name -> column)."""
    fields = T.StructType([T.StructField(n, declared[c].dataType) for n, c in names.items()])
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("createdTime", T.StringType()),
            T.StructField("fields", fields),
        ]
    )


def snapshot_columns(record: Column, names: dict[str, str], declared: T.StructType) -> list[Column]:
    """All columns of a snapshot but ``seq`` from a record document."""
    values = {
        "record_id": record["id"],
        "in_view": F.lit(True),
        "created_time": F.to_timestamp(record["createdTime"]),
    }
    values |= {column: record["fields"].getField(store_name) for store_name, column in names.items()}
    return [
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in declared.fields if f.name != "seq"
    ]


class IncompletePages(ValueError):
    """The landed pages are not each page of the view exactly once."""


def require_all_pages(pages: DataFrame, path: str) -> None:
    """Fail when a page number is missing, repeated or null, or a page has no list of records.

    Numbers run from 0 or 1 without a gap. A lost last page can't be seen here.
    """
    found = pages.agg(
        F.count("*").alias("pages"),
        F.count_distinct("page").alias("numbers"),
        F.min("page").alias("first"),
        F.max("page").alias("last"),
        F.count("records").alias("lists"),
    ).first()
    if not found["pages"]:
        return
    whole = found["pages"] == found["numbers"] == found["lists"] and found["first"] in (0, 1)
    if not whole or found["last"] - found["first"] + 1 != found["pages"]:
        raise IncompletePages(
            f"{path}: {found['pages']} pages with {found['numbers']} different numbers "
            f"from {found['first']} to {found['last']}; fetch the view again"
        )


def read_landed_pages(
    spark: SparkSession,
    path: str,
    spec: SyncSpec,
    declared: T.StructType,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """A target snapshot in the ``declared`` layout from the pages stored at ``path``."""
    names = {f.name: f.column for f in spec.fields} | dict(extra or {})
    records = T.StructField("records", T.ArrayType(record_schema(names, declared)))
    schema = T.StructType([T.StructField("page", T.LongType()), records])
    pages = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    require_all_pages(pages, path)
    rows = pages.select("page", F.posexplode("records").alias("slot", "rec"))
    cols = snapshot_columns(F.col("rec"), names, declared)
    ranked = with_position(
        rows.select("page", "slot", *cols), [F.col("page").asc(), F.col("slot").asc()], name="seq"
    )
    return ranked.select(*declared.fieldNames())

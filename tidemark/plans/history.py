"""Project totals kept current from new, corrected and moved time entries alone.

An entry counts by its newest version. When a newer one arrives, the amounts of the
old one are taken off the project that it counted for, and the new ones are added to
the project that it names now, which may be another. Only projects with such changes
are read and written; the sums are exact, so adding and taking away leaves the same
totals as adding everything up again.

``merge_entries`` takes a delivery of any length. It gives one history row for each
project and UTC day on which an entry of it changed, as if it had run at the end of
every day. A day that is delivered in parts has a row for each part. Its steps are named by the delivery, so a merge that stopped is finished
by calling it again, and nothing counts twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions import money
from tidemark.functions.exact import add_parts, amount_parts, parts_total, sum_parts
from tidemark.plans.run import stored
from tidemark.sinks.keyed import KeyedTable

ENTRY_COLUMNS = ["id", "project_id", "hours", "cost_rate", "billable_rate", "updated_at"]
_AMOUNT = "struct<high: long, ones: long, low: long, lowest: long, wild: double, n: long>"
_TOTALS = f"project_id long, cost {_AMOUNT}, billing {_AMOUNT}"


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


@dataclass(frozen=True)
class TotalsStore:
    """The stored state: entries as they count now, the sums per project, and finished deliveries."""

    spark: SparkSession
    path: str

    @property
    def entries(self) -> KeyedTable:
        schema = T.StructType([schemas.TIME_ENTRIES[c] for c in ENTRY_COLUMNS])
        return KeyedTable(self.spark, f"{self.path}/entries", "id", schema)

    @property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/totals", "project_id", T.StructType.fromDDL(_TOTALS))


def _changes(entries: DataFrame, known: DataFrame | None) -> DataFrame:
    """Every new version at the end of a day, with the version that counted before it: ``id, day, new, old``."""
    version = F.struct("project_id", "hours", "cost_rate", "billable_rate", "updated_at")
    rows = entries.select("id", utc_day("updated_at").alias("day"), version.alias("v"))
    daily = rows.groupBy("id", "day").agg(F.max_by("v", "v.updated_at").alias("new"))
    before = F.lag("new").over(Window.partitionBy("id").orderBy("day"))
    if known is None:
        return daily.withColumn("old", before)
    counting = known.select(F.col("id").alias("_tm_id"), version.alias("counted"))
    found = daily.join(counting, daily["id"] == counting["_tm_id"], "left")
    # Late versions go first: they never counted, so no later one replaces them.
    newer = found.where(F.col("counted").isNull() | (F.col("new.updated_at") > F.col("counted.updated_at")))
    return newer.select("id", "day", "new", F.coalesce(before, "counted").alias("old"))


def _differences(changes: DataFrame) -> DataFrame:
    """Amounts added and taken away per project and day, and how many entries did so."""

    def signed(version: str, sign: int, counts: Column) -> Column:
        v = F.col(version)
        return F.struct(
            v["project_id"].alias("project_id"),
            amount_parts(v["hours"] * v["cost_rate"], sign).alias("cost"),
            amount_parts(v["hours"] * v["billable_rate"], sign).alias("billing"),
            counts.cast("long").alias("entries"),
        )

    # An entry that stays in its project counts once there.
    moved = ~F.col("old.project_id").eqNullSafe(F.col("new.project_id"))
    both = F.array(signed("new", 1, F.lit(1)), signed("old", -1, moved))
    rows = changes.select("day", F.inline(both)).where("project_id IS NOT NULL")
    return rows.groupBy("project_id", "day").agg(
        sum_parts(F.col("cost")).alias("cost"),
        sum_parts(F.col("billing")).alias("billing"),
        F.sum("entries").alias("changed_entries"),
    )


def merge_entries(store: TotalsStore, entries: DataFrame, delivery: str) -> DataFrame:
    """Merge delivered ``entries`` into the totals; returns the history that they make.

    Columns: ``project_id, run_date, total_cost, total_billing, changed_entries``. The
    totals are rounded to cents and null without amounts. ``delivery`` names the
    delivery; one of the same name is merged once.
    """
    spark, steps = store.spark, f"{store.path}/deliveries/{delivery}"
    known = None if store.entries.is_empty() else store.entries.read()
    changes = stored(spark, f"{steps}/changes", lambda: _changes(entries.select(*ENTRY_COLUMNS), known))

    def running() -> DataFrame:
        days = _differences(changes)
        before = store.totals.read().select(
            F.col("project_id").alias("_tm_project"), F.col("cost").alias("cost_before"), F.col("billing").alias("billing_before")
        )
        so_far = Window.partitionBy("project_id").orderBy("day")
        found = days.join(before, days["project_id"] == before["_tm_project"], "left")
        return found.select(
            "project_id",
            "day",
            add_parts([sum_parts(F.col("cost"), so_far), F.col("cost_before")]).alias("cost"),
            add_parts([sum_parts(F.col("billing"), so_far), F.col("billing_before")]).alias("billing"),
            "changed_entries",
        )

    history = stored(spark, f"{steps}/history", running)
    latest = F.max_by(F.struct("cost", "billing"), F.col("day")).alias("t")
    store.totals.write(history.groupBy("project_id").agg(latest).select("project_id", "t.*"), delivery)
    newest = changes.groupBy("id").agg(F.max_by("new", "day").alias("new"))
    store.entries.write(newest.select("id", "new.*"), delivery)
    return history.select(
        "project_id",
        F.col("day").alias("run_date"),
        money(parts_total(F.col("cost"))).alias("total_cost"),
        money(parts_total(F.col("billing"))).alias("total_billing"),
        "changed_entries",
    )


def current_totals(store: TotalsStore) -> DataFrame:
    """``project_id, total_cost, total_billing`` of every project that an entry has counted for."""
    return store.totals.read().select(
        "project_id",
        money(parts_total(F.col("cost"))).alias("total_cost"),
        money(parts_total(F.col("billing"))).alias("total_billing"),
    )

"""Months whose billing changed after they were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import money
from tidemark.functions.exact import exact_sum

#: Day of the following month, at 00:00 UTC, on which a month closes.
CLOSING_DAY = 5


def restated_months(entries: DataFrame) -> DataFrame:
    """Billing per project and month as it stood when the month closed, and as it stands now, where they differ.

    An entry stands as its newest version. At a close, later versions don't exist yet;
    an entry of which only later versions were delivered, though it was created before,
    stands as the first of them. ``late_entries`` counts entries that belong to the
    month now but were not there when it closed.
    """
    rows = entries.dropDuplicates(["id", "updated_at"]).withColumn("month", F.trunc("spent_date", "MM").cast("date"))
    closing_day = F.date_add(F.add_months("month", 1), CLOSING_DAY - 1)
    close = F.unix_date(closing_day).cast("long") * F.lit(86_400_000_000)
    versions = Window.partitionBy("id").orderBy("updated_at")
    seen = rows.select(
        "project_id",
        "month",
        (F.col("hours") * F.col("billable_rate")).alias("billing"),
        close.alias("close"),
        F.unix_micros("updated_at").alias("updated"),
        F.lead(F.unix_micros("updated_at")).over(versions).alias("replaced"),
        F.first(F.unix_micros("updated_at")).over(versions).alias("first_updated"),
        F.first(F.unix_micros("created_at")).over(versions).alias("first_created"),
    )
    newest_then = (F.col("updated") < F.col("close")) & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("close")))
    first_later = (F.col("updated") == F.col("first_updated")) & (F.col("updated") >= F.col("close"))
    stood = newest_then | (first_later & (F.col("first_created") < F.col("close")))
    stands = F.col("replaced").isNull()
    there = F.least("first_updated", "first_created") < F.col("close")
    totals = seen.where("project_id IS NOT NULL").groupBy("project_id", "month").agg(
        money(exact_sum(F.when(stood, F.col("billing")))).alias("billing_at_close"),
        money(exact_sum(F.when(stands, F.col("billing")))).alias("billing_now"),
        F.count_if(stands & ~there).alias("late_entries"),
    )
    return totals.where(~F.col("billing_at_close").eqNullSafe(F.col("billing_now")))

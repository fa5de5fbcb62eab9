"""Estimate the amounts that project totals leave out because entries lack a rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import money
from tidemark.functions.exact import exact_sum


def user_rates(entries: DataFrame) -> DataFrame:
    """The cost rate to assume for each user and day: ``user_id, spent_date, rate``.

    It is the user's rate of the latest day with one up to then, else of the earliest
    later one; the greatest of that day. Entries are reduced to one row per user and day
    before they are put in order, so a user with very many entries is no burden.
    """
    days = entries.groupBy("user_id", "spent_date").agg(F.max("cost_rate").alias("own"))
    by_day = Window.partitionBy("user_id").orderBy("spent_date")
    before = F.last("own", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("own", ignorenulls=True).over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return days.select("user_id", "spent_date", F.coalesce(before, after).alias("rate"))


def missing_rate_amounts(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project with entries that lack a rate: the estimated cost and billing they leave out.

    ``projects`` has ``project_id`` and ``hourly_rate``. Cost is estimated by the user's
    rate around that day, billing by the project's rate. An amount is null if no entry
    has an estimate, and ``without_estimate`` counts the entries for which a rate is
    missing altogether.
    """
    no_cost = F.col("cost_rate").isNull()
    no_billing = F.col("is_billable") & F.col("billable_rate").isNull()
    lacking = entries.where(F.col("hours").isNotNull() & (no_cost | no_billing)).select(
        "project_id", "user_id", "spent_date", "hours", no_cost.alias("no_cost"), F.coalesce(no_billing, F.lit(False)).alias("no_billing")
    )
    rows = lacking.join(user_rates(entries), ["user_id", "spent_date"]).join(projects, "project_id")
    cost = F.when(F.col("no_cost"), F.col("hours") * F.col("rate"))
    billing = F.when(F.col("no_billing"), F.col("hours") * F.col("hourly_rate"))
    unknown = (F.col("no_cost") & F.col("rate").isNull()) | (F.col("no_billing") & F.col("hourly_rate").isNull())
    return rows.groupBy("project_id").agg(
        money(exact_sum(cost)).alias("missing_cost"),
        money(exact_sum(billing)).alias("missing_billing"),
        F.count_if(unknown).alias("without_estimate"),
    )

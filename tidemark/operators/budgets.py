"""Projects whose billing has passed their budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import money
from tidemark.functions.exact import amount_parts, parts_total, sum_parts


def budget_overruns(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """The first day on which each project's running billing was above its budget.

    ``total_billing`` is the billing over all days; corrections may have brought it
    back under the budget. Days count as a whole and only if they have an amount.

    Entries are summed per project and day first. The running total then goes over
    one row per day, so a project with very many entries is as small as any other.
    """
    amounts = entries.select("project_id", "spent_date", (F.col("hours") * F.col("billable_rate")).alias("amount"))
    days = (
        amounts.where(F.col("project_id").isNotNull() & F.col("spent_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("project_id", "spent_date")
        .agg(sum_parts(amount_parts(F.col("amount"))).alias("billed"))
    )
    budgets = projects.where(F.col("budget").isNotNull()).select(F.col("id").alias("project_id"), "budget")
    so_far = Window.partitionBy("project_id").orderBy("spent_date")
    running = budgets.join(days, "project_id").select(
        "project_id", "budget", "spent_date", money(parts_total(sum_parts(F.col("billed"), so_far))).alias("running")
    )
    over = F.col("running") > F.col("budget")
    found = running.groupBy("project_id").agg(
        F.first("budget").alias("budget"),
        F.min(F.when(over, F.struct("spent_date", "running"))).alias("first"),
        F.max_by("running", "spent_date").alias("total_billing"),
    )
    return found.where(F.col("first").isNotNull()).select(
        "project_id",
        "budget",
        F.col("first.spent_date").alias("overrun_date"),
        F.col("first.running").alias("billed_by_then"),
        "total_billing",
    )

"""Declared schemas of the source tables and of the two target snapshots.

Readers validate stored files against these before any row is used, so a
renamed column or a changed type fails a job at planning time instead of
producing wrong totals.
"""

from pyspark.sql import types as T

CLIENT_ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("currency", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_billable", T.BooleanType()),
        T.StructField("hourly_rate", T.DoubleType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("starts_on", T.DateType()),
        T.StructField("ends_on", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TIME_ENTRIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("spent_date", T.DateType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("cost_rate", T.DoubleType()),
        T.StructField("billable_rate", T.DoubleType()),
        T.StructField("is_billable", T.BooleanType()),
        T.StructField("is_locked", T.BooleanType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TARGET_CLIENTS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("in_view", T.BooleanType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_time", T.TimestampType()),
    ]
)

TARGET_PROJECTS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("in_view", T.BooleanType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("client_link", T.ArrayType(T.StringType())),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("total_billing", T.DoubleType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_time", T.TimestampType()),
    ]
)

# Table name -> declared schema, for readers that load a whole folder of tables.
TABLES = {
    "client_accounts": CLIENT_ACCOUNTS,
    "projects": PROJECTS,
    "time_entries": TIME_ENTRIES,
    "target_clients": TARGET_CLIENTS,
    "target_projects": TARGET_PROJECTS,
}

"""Project totals kept current while time entries arrive as a stream.

Entries are read as an append-only file stream and summed per project in
Spark's state store (update mode). Every micro-batch writes the totals it
changed to a new folder ``<work_dir>/changes/batch=<id>/attempt=<id>``. The
checkpoint at ``<work_dir>/checkpoint`` holds the offsets and state, so after
a restart no entry is counted twice or lost; a batch replayed after a crash
recomputes the same totals from the same state, so an extra attempt of a
batch repeats its rows without changing the result. The current totals are,
per project, the row of the latest batch. ``compact_totals`` writes them as a new
starting point, so that older changes need not be read any more.
Projects and clients are static tables joined after the stream, exactly as in
the batch roll-up, so projects without entries keep null totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.rollup import round_totals, sum_by_project, totals_of_projects
from tidemark.runtime import table_exists
from tidemark.sources.tables import validate_schema

ENTRY_COLUMNS = ["project_id", "hours", "cost_rate", "billable_rate"]


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    The file stream source needs a folder or a pattern; this lets a table
    stored as a single file be streamed as well.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def entry_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Time entries as a stream, checked against the declared schema first."""
    validate_schema(spark.read.parquet(path).schema, schemas.TIME_ENTRIES, ENTRY_COLUMNS)
    declared = schemas.TIME_ENTRIES
    schema = type(declared)([declared[c] for c in ENTRY_COLUMNS])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def start_totals_stream(entries: DataFrame, work_dir: str, available_now: bool = True):
    """Start the stateful per-project sums; returns the ``StreamingQuery``."""
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{work_dir}/changes/batch={batch_id}/attempt={attempt}")

    writer = (
        sum_by_project(entries).writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(write_changes)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest(changes: DataFrame) -> DataFrame:
    """Each project's sums from its latest batch."""
    sums = F.struct("total_cost", "total_billing", "batch")
    return changes.groupBy("project_id").agg(F.max_by(sums, "batch").alias("t")).select("project_id", "t.*")


def _changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Changes since the last starting point, with that point's totals; none before the first batch."""
    columns = ["project_id", "total_cost", "total_billing", "batch"]
    if not table_exists(spark, f"{work_dir}/changes"):
        return spark.createDataFrame([], "project_id long, total_cost double, total_billing double, batch long")
    changes = spark.read.parquet(f"{work_dir}/changes").select(*columns)
    if not table_exists(spark, f"{work_dir}/compacted/*"):
        return changes
    start = spark.read.parquet(f"{work_dir}/compacted/*").orderBy(F.desc("batch"), "attempt").first()
    totals = spark.read.parquet(f"{work_dir}/starts/{start['attempt']}").select(*columns)
    return totals.unionByName(changes.where(F.col("batch") > start["batch"]))


def current_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Latest unrounded sums per project from the changes written so far."""
    return _latest(_changes(spark, work_dir)).drop("batch")


def compact_totals(spark: SparkSession, work_dir: str) -> None:
    """Write the totals as a new starting point, from which ``current_totals`` reads on.

    The newest batch may still be being written, so it stays out until the next
    call. A starting point counts once the one-file table that names it is there.
    """
    changes = _changes(spark, work_dir)
    newest = changes.agg(F.max("batch")).first()[0]
    if newest is None:
        return
    attempt = uuid.uuid4().hex
    _latest(changes.where(F.col("batch") < newest)).write.parquet(f"{work_dir}/starts/{attempt}")
    marker = spark.range(1).select(F.lit(attempt).alias("attempt"), F.lit(newest - 1).cast("long").alias("batch"))
    marker.coalesce(1).write.parquet(f"{work_dir}/compacted/{attempt}")


def totals_with_projects(sums: DataFrame, projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Rounded totals for every project with a known client, without a position."""
    return round_totals(totals_of_projects(sums, projects, clients))


def run_totals_stream(
    spark: SparkSession,
    entries_path: str,
    projects: DataFrame,
    clients: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all entries available now through the stream and return the current totals."""
    query = start_totals_stream(entry_stream(spark, entries_path, max_files_per_trigger), work_dir)
    query.awaitTermination()
    return totals_with_projects(current_totals(spark, work_dir), projects, clients)

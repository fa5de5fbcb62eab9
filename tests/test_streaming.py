"""The streamed project totals equal the batch totals, across restarts and batch splits."""

import time

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from tests.conftest import data_root
from tidemark import jobs
from tidemark.operators.rollup import rounded_totals
from tidemark.sources.tables import load_sync_tables
from tidemark.streaming import totals


def test_stream_matches_batch_after_restart(spark, scratch_dir):
    tables = load_sync_tables(spark, str(data_root() / "sf0.01"))
    # Split the entries into four files in stored order, so the stream sees several batches.
    parts = f"{scratch_dir}/entries"
    tables.entries.repartition(4).write.parquet(parts)
    work = f"{scratch_dir}/work"
    stream = totals.entry_stream(spark, parts, max_files_per_trigger=1)
    first = totals.start_totals_stream(stream, work, available_now=False)
    deadline = time.time() + 120
    while not [p for p in first.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    done_before_restart = sum(p["numInputRows"] for p in first.recentProgress)
    assert 0 < done_before_restart
    # Restart from the same checkpoint, as after a crash, and finish.
    second = totals.start_totals_stream(totals.entry_stream(spark, parts, 1), work)
    second.awaitTermination()
    got = totals.totals_with_projects(totals.current_totals(spark, work), tables.projects, tables.clients)
    want = rounded_totals(tables.entries, tables.projects, tables.clients)
    assert canonical(got.columns, got.collect()) == canonical(want.columns, want.collect())


def test_job_goes_on_from_its_state_and_after_compaction(spark, scratch_dir):
    tables = load_sync_tables(spark, str(data_root() / "sf0.001"))
    folder, work = f"{scratch_dir}/tables", f"{scratch_dir}/work"
    assert totals.current_totals(spark, work).count() == 0  # before the first batch
    totals.compact_totals(spark, work)
    tables.projects.write.parquet(f"{folder}/projects.parquet")
    tables.clients.write.parquet(f"{folder}/client_accounts.parquet")

    def check(entries):
        got = jobs.project_totals_stream(spark, folder, work)
        want = rounded_totals(entries, tables.projects, tables.clients)
        assert canonical(got.columns, got.collect()) == canonical(want.columns, want.collect())

    arrived = None
    for part in range(3):
        entries = tables.entries.where(F.col("id") % 3 == part)
        entries.write.mode("append").parquet(f"{folder}/time_entries.parquet")
        arrived = entries if arrived is None else arrived.unionByName(entries)
        check(arrived)
        totals.compact_totals(spark, work)
        check(arrived)


def test_stream_rejects_wrong_schema(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "project_id long, hours string").write.parquet(f"{scratch_dir}/bad")
    with pytest.raises(Exception):
        totals.entry_stream(spark, f"{scratch_dir}/bad")

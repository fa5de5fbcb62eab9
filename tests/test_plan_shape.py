"""Physical plans stay in the JVM and keep work distributed."""

import contextlib
import io

import pytest

from tests.conftest import data_root
from tidemark import jobs

CHECKED = [
    "project_financials",
    "project_totals",
    "entries_full_join",
    "dropped_entries",
    "client_sync_plan",
    "project_sync_plan",
    "write_batches",
    "record_payloads",
    "duplicate_target_records",
    "stale_target_records",
    "sync_summary",
]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udf_cartesian_or_single_partition_window(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "sf0.001"))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"
    for line in text.splitlines():
        if "Window [" in line:
            assert "SinglePartition" not in line


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = jobs.project_totals(spark, str(data_root() / "sf0.001"))
    scans = [line for line in plan_text(df).splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 3 and not any("notes" in s or "user_id" in s for s in scans)
    assert "PushedFilters: [IsNotNull(project_id)]" in plan_text(df)


@pytest.mark.parametrize("name", ["sync_summary", "pending_links"])
def test_counts_and_links_do_not_read_the_entries(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "time_entries.parquet" not in plan and "target_projects.parquet" in plan

"""The record-API sink: order within a task, pacing, and failed batches."""

import json
import os
import time

from pyspark.accumulators import AccumulatorParam
from pyspark.sql import functions as F

from tidemark.sinks.api import record_outcomes, send_batches


class ListAccumulator(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, a, b):
        return a + b


def fake_transport(target, action, records):
    # Made up for the test: fails the second batch and echoes invented record IDs.
    docs = json.loads(records)
    if any(d["fields"].get("client_id") == "fail" for d in docs):
        raise RuntimeError("service rejected the batch")
    return json.dumps([f"recNew{d['fields']['client_id']}" for d in docs])


def bodies(spark):
    def doc(key):
        return json.dumps({"fields": {"client_id": key}})

    rows = [
        ("clients", "create", 1, "[" + ",".join(doc(k) for k in ["1", "2"]) + "]"),
        ("clients", "create", 2, "[" + doc("fail") + "]"),
        ("clients", "create", 3, "[" + doc("3") + "]"),
    ]
    return spark.createDataFrame(rows, "target string, action string, batch_no long, records string")


def test_failed_batch_does_not_stop_later_ones(spark):
    out = {r["batch_no"]: r for r in send_batches(bodies(spark), fake_transport, 100.0).collect()}
    assert out[1]["status"] == "ok" and out[1]["record_ids"] == ["recNew1", "recNew2"]
    assert out[2]["status"] == "failed" and "rejected" in out[2]["error"]
    assert out[3]["status"] == "ok"


def test_pacing_spaces_requests(spark):
    start = time.monotonic()
    send_batches(bodies(spark), fake_transport, requests_per_second=5.0).collect()
    assert time.monotonic() - start >= 0.4  # three calls, 0.2 s apart


def test_record_outcomes_match_ids_to_keys(spark):
    outcomes = send_batches(bodies(spark), fake_transport, 100.0)
    changes = spark.createDataFrame(
        [("clients", "create", "1", None, 1, 1), ("clients", "create", "2", None, 2, 1),
         ("clients", "create", "fail", None, 3, 2), ("clients", "create", "3", None, 4, 3)],
        "target string, action string, key string, record_id string, rank long, batch_no long",
    )
    rows = {r["key"]: r for r in record_outcomes(changes, outcomes).collect()}
    assert rows["2"]["record_id"] == "recNew2" and rows["fail"]["record_id"] is None
    assert rows["fail"]["status"] == "failed" and rows["fail"]["error"] == "service rejected the batch"
    assert rows["3"]["error"] is None
    assert record_outcomes(changes, outcomes).where(F.col("status") == "ok").count() == 3


def echo_transport(target, action, records):
    # Made up for the test: a record store that accepts everything and invents IDs.
    docs = json.loads(records)
    return json.dumps([d.get("id") or f"recNew{target[0]}{i}" for i, d in enumerate(docs)])


def test_send_sync_reports_every_change(spark, scratch_dir):
    from tests.conftest import data_root
    from tidemark.plans.sending import send_sync
    from tidemark.sources.tables import load_sync_tables

    tables = load_sync_tables(spark, str(data_root() / "sf0.001"))
    out = send_sync(spark, tables, f"{scratch_dir}/run", echo_transport, requests_per_second=1000.0)
    rows = out.collect()
    plan_rows = (spark.read.parquet(f"{scratch_dir}/run/plan/clients/data-*").count()
                 + spark.read.parquet(f"{scratch_dir}/run/plan/projects/data-*").count())
    assert len(rows) == plan_rows
    assert {r["status"] for r in rows} == {"ok"} and all(r["record_id"] for r in rows)
    again = send_sync(spark, tables, f"{scratch_dir}/run", echo_transport, requests_per_second=1000.0)
    assert again.count() == len(rows)  # a finished run sends nothing twice


def test_creates_recheck_existing_keys(spark):
    def lookup(target, keys):
        # Made up for the test: the store already holds a record for key "2".
        return {k: f"recOld{k}" for k in keys if k == "2"}

    calls = spark.sparkContext.accumulator(0)

    def counting_transport(target, action, records):
        calls.add(len(json.loads(records)))
        return fake_transport(target, action, records)

    out = {
        r["batch_no"]: r
        for r in send_batches(
            bodies(spark), counting_transport, 100.0,
            lookup=lookup, key_fields={"clients": "client_id"},
        ).collect()
    }
    assert out[1]["record_ids"] == ["recNew1", "recOld2"]
    assert out[3]["record_ids"] == ["recNew3"]
    assert calls.value == 3  # records 1, "fail" and 3 were sent; 2 was found


def test_phase_sent_again_creates_no_record_twice(spark, scratch_dir):
    # Made up for the test: a record store that keeps one file per record, named after its key.
    def create(target, action, records):
        ids = []
        for doc in json.loads(records):
            key = doc["fields"]["client_id"]
            with open(f"{scratch_dir}/{key}", "a") as record:
                record.write("created\n")
            ids.append(f"rec{key}")
        return json.dumps(ids)

    def lookup(target, keys):
        return {key: f"rec{key}" for key in keys if os.path.exists(f"{scratch_dir}/{key}")}

    def send():
        sent = send_batches(bodies(spark), create, 1000.0, lookup=lookup, key_fields={"clients": "client_id"})
        return sorted((r["batch_no"], r["status"], r["record_ids"]) for r in sent.collect())

    first = send()
    assert send() == first  # the first answers were lost
    for key in ("1", "2", "fail", "3"):
        with open(f"{scratch_dir}/{key}") as record:
            assert record.read() == "created\n"


def test_batches_are_sent_in_order_across_arrow_chunks(spark):
    sent = spark.sparkContext.accumulator([], ListAccumulator())

    def recording_transport(target, action, records):
        # Made up for the test: remembers the order of calls and invents IDs.
        sent.add([json.loads(records)[0]["fields"]["client_id"]])
        return json.dumps(["recX"])

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [("clients", "create", n, json.dumps([{"fields": {"client_id": str(n)}}]))
                for n in range(50, 0, -1)]
        df = spark.createDataFrame(rows, "target string, action string, batch_no long, records string")
        send_batches(df.repartition(5), recording_transport, 1e6).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sent.value == [str(n) for n in range(1, 51)]


def test_a_stopped_phase_goes_on_with_its_open_batches(spark, scratch_dir, monkeypatch):
    from tests.tables import client, tclient, write_tables
    from tidemark.plans import sending
    from tidemark.sinks.api import SendingStopped
    from tidemark.sources.tables import load_sync_tables

    monkeypatch.setattr(sending, "STORE_EVERY", 2)
    # Made up for the test: 55 new clients, and one whose record lacks nothing but its name.
    folder = write_tables(
        spark,
        f"{scratch_dir}/in",
        client_accounts=[client(i, f"c{i:02}") for i in range(56)],
        target_clients=[tclient("rec0", "0", 1, name=None, active=True)],
    )
    tables, sent = load_sync_tables(spark, folder), spark.sparkContext.accumulator([], ListAccumulator())

    def transport(target, action, records):
        docs = json.loads(records)
        sent.add([docs])
        return json.dumps([d.get("id") or f"rec{d['fields']['client_id']}" for d in docs])

    def breaking(target, action, records):
        if '"31"' in records:
            raise SendingStopped("no connection")
        return transport(target, action, records)

    options = {"requests_per_second": 1e6, "changes_only": True, "link_new_clients": True}
    try:
        sending.send_sync(spark, tables, f"{scratch_dir}/run", breaking, **options)
        raise AssertionError("the run should have stopped")
    except SendingStopped:
        assert len(sent.value) == 4  # the update and three batches of creates
    rows = sending.send_sync(spark, tables, f"{scratch_dir}/run", transport, **options).collect()
    assert sent.value[0] == [{"id": "rec0", "fields": {"Name": "c00"}}]
    keys = [d["fields"]["client_id"] for docs in sent.value[1:] for d in docs]
    assert keys == [str(i) for i in range(1, 56)]
    assert {r["key"]: r["record_id"] for r in rows} == {str(i): f"rec{i}" for i in range(56)}
    sending.send_sync(spark, tables, f"{scratch_dir}/run", transport, **options)
    assert len(sent.value) == 7

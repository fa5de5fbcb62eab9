"""Send write batches to a record API from the executors.

Each row of the input is one request body (a JSON array of up to ten record
documents). Writer tasks call a caller-supplied ``transport`` for each of their
batches in ``batch_no`` order and report one outcome row per batch: 'ok' with
the record IDs the service returned, or 'failed' with the error. A failed batch
does not stop later ones.

The service's rate limit is global, so with ``writers`` parallel tasks each task
waits ``writers / requests_per_second`` seconds between its calls.

Record creates are not idempotent on the service side, and Spark sends a batch
again when it runs a task or a stage again. Given a ``lookup`` function (which
keys already have records, and their IDs), every create batch first asks the
service and sends only the records still missing. Without ``lookup``, creates
are at-least-once.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# transport(target, action, records_json) -> JSON array text of the affected record IDs.
Transport = Callable[[str, str, str], str]
# lookup(target, keys) -> {key: record_id} for the keys that already have a record.
Lookup = Callable[[str, list[str]], dict[str, str]]

class SendingStopped(RuntimeError):
    """Raised by a transport when no further request can succeed, for example without a connection.

    The writer then sends nothing more and reports the batches that were answered.
    """


OUTCOME_SCHEMA = (
    "target string, action string, batch_no bigint, status string, error string, "
    "record_ids array<string>"
)


def send_batches(
    bodies: DataFrame,
    transport: Transport,
    requests_per_second: float = 5.0,
    writers: int = 1,
    clock: Callable[[], float] = time.monotonic,
    sleep: Callable[[float], None] = time.sleep,
    lookup: Lookup | None = None,
    key_fields: dict[str, str] | None = None,
) -> DataFrame:
    """Send ``bodies`` (target, action, batch_no, records) and return one outcome row per batch.

    ``key_fields`` names, per target, the field of a create document that holds
    the business key (needed with ``lookup``).
    """
    gap = writers / requests_per_second
    keys_of = dict(key_fields or {})

    def create(target: str, records: str) -> list[str]:
        if lookup is None:
            return json.loads(transport(target, "create", records))
        docs = json.loads(records)
        keys = [d["fields"][keys_of[target]] for d in docs]
        found = lookup(target, keys)
        missing = [d for d, k in zip(docs, keys) if k not in found]
        sent = iter(json.loads(transport(target, "create", json.dumps(missing))) if missing else [])
        return [found[k] if k in found else next(sent) for k in keys]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, stopped = None, False
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                if last is not None:
                    wait = gap - (clock() - last)
                    if wait > 0:
                        sleep(wait)
                last = clock()
                try:
                    if row.action == "create":
                        ids = create(row.target, row.records)
                    else:
                        ids = json.loads(transport(row.target, row.action, row.records))
                    out.append((row.target, row.action, row.batch_no, "ok", None, ids))
                except SendingStopped:
                    stopped = True
                    break
                except Exception as exc:  # the outcome row carries the failure
                    out.append((row.target, row.action, row.batch_no, "failed", str(exc) or repr(exc), None))
            yield pd.DataFrame(
                out, columns=["target", "action", "batch_no", "status", "error", "record_ids"]
            )
            if stopped:
                return

    # Each writer gets a contiguous range of batches, sorted, so it sends them in order.
    spread = bodies.repartitionByRange(writers, "target", "action", "batch_no").sortWithinPartitions(
        "target", "action", "batch_no"
    )
    return spread.mapInPandas(run, OUTCOME_SCHEMA)


def record_outcomes(changes: DataFrame, outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per change: its record's ID, the status and error text of its batch, and the columns in ``keep``.

    ``changes`` has ``target, action, key, record_id, rank, batch_no`` (as from
    ``assign_batches``). Created records get the ID that the service reported for
    their place in the batch, null if the batch failed; updates keep their own.
    """
    place = F.row_number().over(Window.partitionBy("target", "action", "batch_no").orderBy("rank"))
    created = F.get(F.col("record_ids"), F.col("slot") - 1)
    return (
        changes.withColumn("slot", place)
        .join(outcomes, ["target", "action", "batch_no"], "inner")
        .select(
            "target",
            "action",
            "key",
            F.when(F.col("action") == "create", created).otherwise(F.col("record_id")).alias("record_id"),
            "batch_no",
            "status",
            "error",
            *keep,
        )
    )

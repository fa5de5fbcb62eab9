"""Global row positions without funnelling rows through one task.

``row_number()`` over a window with no ``PARTITION BY`` moves every row into a
single partition. Here rows are range-partitioned and sorted on the ordering
keys, tagged with their partition and in-partition index, and pinned as a
table in the shared folder. The row count of each partition (and group) is a
table with at most one row per range partition and group, so it is brought to
the driver; the running offsets it gives go back to every row through a
broadcast of that small local table (no exchange, no extra job).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.runtime import pin

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row under ``order`` within its group.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic. Groups in ``partition_by`` compare
    null-safely. Range partitioning splits a large group over many partitions,
    so no group lands in one task.
    """
    groups = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = pin(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_tm_part", F.spark_partition_id())
        .withColumn("_tm_row", F.monotonically_increasing_id())
    )
    counts = (
        tagged.groupBy("_tm_part", *groups)
        .agg(F.min("_tm_row").alias("_tm_first"), F.count(F.lit(1)).alias("_tm_n"))
        .collect()
    )
    running: dict[tuple, int] = defaultdict(int)
    shifts = []
    for row in sorted(counts, key=lambda r: (r["_tm_part"], r["_tm_first"])):
        group = tuple(row[g] for g in groups)
        # position = _tm_row + shift + 1 for every row of this partition and group
        shifts.append((row["_tm_part"], group, running[group] - row["_tm_first"]))
        running[group] += row["_tm_n"]

    fields = [T.StructField("_tm_p", T.IntegerType()), T.StructField("_tm_shift", T.LongType())]
    fields += [
        T.StructField(f"_tm_g{i}", tagged.schema[g].dataType) for i, g in enumerate(groups)
    ]
    rows = [(part, shift, *group) for part, group, shift in shifts]
    table = df.sparkSession.createDataFrame(rows, T.StructType(fields))
    cond = tagged["_tm_part"] == table["_tm_p"]
    for i, g in enumerate(groups):
        cond = cond & tagged[g].eqNullSafe(table[f"_tm_g{i}"])
    out = tagged.join(F.broadcast(table), cond, "inner").withColumn(
        name, (F.col("_tm_row") + F.col("_tm_shift") + F.lit(1)).cast("long")
    )
    return out.select(*df.columns, name)

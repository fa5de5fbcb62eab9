"""A Merkle manifest of a dataset: one digest for all rows, and proofs for single rows.

Rows are leaves. Each tree (for example the rows of one source) joins ``FANOUT``
consecutive digests into the SHA-256 digest of their hexadecimal text, level by
level, until one is left. The digests of all trees are joined in the same way to
the digest of the dataset.

The manifest stores only every ``LEVELS``-th level, as blocks of up to
``FANOUT ** LEVELS`` digests. A proof needs the levels between them too; they are
computed again from the stored digests of a block, used, and forgotten. Blocks,
not trees, are the unit of work, so a tree of any size is dealt over all tasks.

An empty dataset has no digest and no proofs. A tree of one row has that row's
digest. Null trees are one tree. Rows that are equal in ``order`` and digest are
separate leaves beside each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.runtime import pin

#: Digests that are joined into one, as a power of two.
FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
#: One level in so many is stored.
LEVELS = 2
BLOCK_BITS = FANOUT_BITS * LEVELS
BLOCK = 1 << BLOCK_BITS


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's UTF-8 length, a colon and its text, or ``-`` for a null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _joined(digests: Column) -> Column:
    """The digests one level up: one for each run of ``FANOUT`` digests."""
    runs = F.sequence(F.lit(0), F.shiftright(F.size(digests) - 1, FANOUT_BITS))
    return F.transform(
        runs, lambda run: F.sha2(F.array_join(F.slice(digests, run * FANOUT + 1, F.lit(FANOUT)), ""), 256)
    )


def _top(digests: Column, n: Column) -> Column:
    """What a block's digests become ``LEVELS`` levels up, or below that in a tree of few leaves."""
    for level in range(LEVELS):
        digests = F.when(n > FANOUT**level, _let(digests, _joined)).otherwise(digests)
    return digests[0]


def _siblings(digests: Column, place: Column) -> Column:
    """The other digests of the run at ``place``: the text before it and the text after it."""
    inside = place.bitwiseAND(FANOUT - 1)
    return F.struct(
        F.array_join(F.slice(digests, place - inside + 1, inside), "").alias("before"),
        F.array_join(F.slice(digests, place + 2, FANOUT - 1 - inside), "").alias("after"),
    )


def _block_proofs(nodes: Column, n: Column) -> Column:
    """Each node of a block with its siblings in the block, from its own level upwards."""

    def above(levels: list[Column]) -> Column:
        if len(levels) < LEVELS:
            return _let(_joined(levels[-1]), lambda upper: above([*levels, upper]))

        def prove(node: Column, place: Column) -> Column:
            steps = []
            for level, digests in enumerate(levels):
                step = F.array(_siblings(digests, F.shiftright(place, level * FANOUT_BITS)))
                # A tree of few leaves ends below the top of the block.
                steps.append(F.slice(step, F.lit(1), (n > FANOUT**level).cast("int")))
            return F.struct(node.alias("node"), F.concat(*steps).alias("steps"))

        return F.transform(nodes, prove)

    return _let(F.transform(nodes, lambda node: node["digest"]), lambda digests: above([digests]))


def _numbered(nodes: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``nodes`` with their place in their tree under ``order``, from 0, and the tree's size ``n``.

    Rows are dealt and sorted by tree and order, so a large tree spans many tasks. Only
    the row counts of each tree in each task are added up.
    """
    keys = [c.asc_nulls_first() for c in [F.col("tree"), *order]]
    dealt = pin(
        nodes.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"))
    )
    counts = dealt.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    counts = counts.select(
        F.col("tree").alias("t"),
        F.col("task").alias("k"),
        (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"),
    )
    found = dealt.join(counts, (dealt["task"] == counts["k"]) & dealt["tree"].eqNullSafe(counts["t"]))
    return found.select(*nodes.columns, (F.col("row") + F.col("shift")).alias("place"), "n")


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Store the trees over ``nodes`` (``tree, place, n, digest, item``); returns each tree's digest."""
    spark, item, tops = nodes.sparkSession, nodes.schema["item"].dataType, []
    for level in count(0, LEVELS):
        blocks = nodes.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
            F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes")
        )
        blocks.write.parquet(f"{path}/level={level}")
        stored = spark.read.schema(blocks.schema).parquet(f"{path}/level={level}")
        digest = _top(F.transform("nodes", lambda node: node["digest"]), F.col("n"))
        upper = stored.select(
            "tree",
            F.col("block").alias("place"),
            F.shiftright(F.col("n") + (BLOCK - 1), BLOCK_BITS).alias("n"),
            digest.alias("digest"),
            F.lit(None).cast(item).alias("item"),
        )
        tops.append(upper.where("n = 1").select("tree", "digest"))
        nodes = upper.where("n > 1")
        if nodes.isEmpty():
            break
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def _prove(spark: SparkSession, path: str, starts: DataFrame | None = None) -> DataFrame:
    """All lowest nodes with their proofs: ``tree, digest, item, top, proof``.

    ``starts`` has ``tree, top, proof``: each tree's digest, and the proof that continues
    above it, if any does. Blocks pass their proofs down from level to level.
    """
    table = spark.read.parquet(path)
    # An empty dataset has an empty lowest level.
    levels = sorted((r["level"] for r in table.select("level").distinct().collect()), reverse=True) or [0]
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    below = None
    for level in levels:
        blocks = table.where(F.col("level") == level).drop("level")
        ends = blocks.where(F.col("n") <= BLOCK)
        if starts is None:
            found = ends.select("*", F.lit(None).cast("string").alias("top"), no_steps.alias("proof"))
        else:
            above = starts.select(F.col("tree").alias("t"), "top", "proof")
            found = ends.join(above, ends["tree"].eqNullSafe(above["t"])).drop("t")
        if below is not None:
            upper = below.select(F.col("tree").alias("t"), F.col("place").alias("b"), "top", "proof")
            inner = blocks.where(F.col("n") > BLOCK)
            inner = inner.join(upper, (inner["block"] == upper["b"]) & inner["tree"].eqNullSafe(upper["t"]))
            found = found.unionByName(inner.drop("t", "b"))
        proofs = found.select("tree", "top", "proof", F.explode(_block_proofs(F.col("nodes"), F.col("n"))).alias("p"))
        below = proofs.select("tree", "top", "p.node.*", F.concat("p.steps", "proof").alias("proof"))
    return below


def write_manifest(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write the manifest of ``rows`` to ``path``, a folder that all executors share.

    ``rows`` has ``tree``, ``digest`` (see ``row_digest``) and further columns, which
    the manifest keeps with each row. They must be sortable, and leaves follow those
    that ``order`` names.
    """
    item = F.struct(*[c for c in rows.columns if c not in ("tree", "digest")]).alias("item")
    # Stored first: dealing out by range reads its input twice, and the texts behind it are large.
    rows = pin(rows.select("tree", "digest", item))
    leaves = _numbered(rows, [*[F.col("item")[c] for c in order], F.col("digest")])
    trees = _grow(leaves, f"{path}/rows")
    tops = trees.select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("item"))
    _grow(_numbered(tops, [F.col("item")]), f"{path}/trees").select("digest").write.parquet(f"{path}/root")


def dataset_digest(spark: SparkSession, path: str) -> str | None:
    """The digest of the whole dataset, null if it has no rows."""
    row = spark.read.parquet(f"{path}/root").first()
    return row and row["digest"]


def row_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the manifest at ``path`` with its proof.

    Columns: ``tree``, ``digest``, ``item`` with the further columns of the rows,
    ``tree_digest``, and ``proof``: for each level up to the dataset's digest, the
    sibling digests before and after the row's own branch.
    """
    trees = _prove(spark, f"{path}/trees")
    starts = trees.select(F.col("item").alias("tree"), F.col("digest").alias("top"), "proof")
    rows = _prove(spark, f"{path}/rows", starts)
    return rows.select("tree", "digest", "item", F.col("top").alias("tree_digest"), "proof")


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the row upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_digest(digest: Column, proof: Column) -> Column:
    """The dataset's digest as it follows from one row's digest and its proof."""
    return F.aggregate(
        proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256)
    )

"""Manifests and proofs against hashing the trees one by one."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The digest of a tree and, for each leaf, its siblings of every level."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i].append(("".join(digests[run:place]), "".join(digests[place + 1 : run + 16])))
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
        at = [place // 16 for place in at]
    return digests[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = []
    for source in sources:
        own = sorted(((r[0], leaf(*r)) for r in rows if r[1] == source), key=lambda p: (p[0] is not None, p[0] or 0, p[1]))
        top, proofs = tree([digest for _, digest in own])
        parts.append((source, own, top, proofs))
    root, above = tree([part[2] for part in parts])
    found = []
    for (source, own, top, proofs), upper in zip(parts, above):
        found += [(i, source, digest, top, tuple(proof + upper)) for (i, digest), proof in zip(own, proofs)]
    return root, sorted(found, key=repr)


def build(spark, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    digests = docs.select(F.col("source").alias("tree"), manifest.row_digest([F.col(c) for c in docs.columns]).alias("digest"), "doc_id", F.lit(1).alias("n"), F.lit(2).alias("top"), F.lit(3).alias("place"))
    manifest.write_manifest(digests, folder, ["doc_id"])
    return manifest.dataset_digest(spark, folder), manifest.row_proofs(spark, folder)


def test_proofs_equal_hashing_one_by_one(spark, scratch_dir):
    rng = random.Random(2)
    sizes = {"one": 1, "two": 2, "sixteen": 16, "more": 17, "block": 256, "é": 257, None: 273, "": 40, "long": 4130}
    sizes |= {f"s{i}": 1 + i % 3 for i in range(20)}
    rows = []
    for source, n in sizes.items():
        rows += [(rng.randrange(10**6), source, rng.choice([None, "", "Text", "é漢🙂", "x" * 40_000])) for _ in range(n)]
    rows += [rows[5], rows[5], (None, "two", None)]
    root, proofs = build(spark, rows, f"{scratch_dir}/manifest")
    want_root, want = expected(rows)
    found = sorted(((r.item.doc_id, r.tree, r.digest, r.tree_digest, tuple(map(tuple, r.proof))) for r in proofs.collect()), key=repr)
    assert root == want_root and found == want
    folded = proofs.select(
        manifest.folded_digest(F.col("digest"), F.col("proof")).alias("same"),
        manifest.folded_digest(F.sha2("digest", 256), F.col("proof")).alias("other"),
        manifest.siblings_digest(F.col("proof")).alias("siblings"),
        "proof",
    ).collect()
    assert all(r.same == root and r.other != root for r in folded)
    assert all(r.siblings == sha("".join(before + after for before, after in r.proof)) for r in folded)


@pytest.mark.parametrize("rows", [[], [(7, "a", "text")]])
def test_no_row_and_one_row(spark, scratch_dir, rows):
    root, proofs = build(spark, rows, f"{scratch_dir}/manifest")
    assert root == (leaf(*rows[0]) if rows else None)
    assert [(r.digest, r.tree_digest, r.proof) for r in proofs.collect()] == [(root, root, []) for _ in rows]

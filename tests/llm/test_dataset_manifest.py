"""Manifests against a plain recursive Merkle tree, on partitions of one to over 512 rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eddy.llm.dataset_manifest import check_received, dataset_manifest, fold, row_digest

SCHEMA = "id long, part string, text string, tree string, node string, item string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    """Columns named like the operator's own; null and empty partitions, ids that aren't dense."""
    sizes = {None: 1, "": 2, "de": 8, "en": 1200, "é": 65}
    return [(i * i - 5, part, None if i == 3 else f"ä{i}", "t", "n", "i") for part, n in sizes.items() for i in range(n)]


def test_every_leaf_leads_to_the_root(spark, rows):
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    subroots = {p: root([leaf(r[0], r[1], r[2]) for r in sorted(rows, key=lambda r: r[0]) if r[1] == p]) for p in parts}
    top = root([subroots[p] for p in parts])
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = [F.col("id"), F.col("part"), F.when(F.col("id") == 4, "changed").otherwise(F.col("text"))]
    got = check_received(df, ["id", "part", "text"], received, partition="part", order="id").collect()
    assert sorted((r.id, r.leaf, r.subroot) for r in got) == sorted((r[0], leaf(*r[:3]), subroots[r[1]]) for r in rows)
    assert {r.root for r in got} == {top}
    assert all(r.verified == (r.id != 4) == (r.folded_root == top) for r in got)


def test_repeated_rows_null_ids_and_single_partitions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "id long, text string").withColumn("part", F.lit("x"))
    digest = row_digest([F.col("id"), F.col("text")])
    got = dataset_manifest(df, digest, "part", "id", keep=["text"]).withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    nodes = sorted([leaf(None, "b"), leaf(None, None)]) + [leaf(1, "a")] * 2
    assert len(got) == 4 and {r.root for r in got} == {r.folded for r in got} == {r.subroot for r in got} == {root(nodes)}
    assert dataset_manifest(df.limit(0), digest, "part", "id").count() == 0

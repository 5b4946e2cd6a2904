"""Merkle manifest of a dataset: one digest per partition and one for all, with a proof for every row.

Rows of a partition (a language, say) stand in the order of their ids. Their
digests are the lowest level of a tree: every eight nodes in a row have the digest
of their joined hexadecimal digits as parent, up to the partition's root. The roots
of the partitions form one more tree in the same way.

A block of 512 neighbouring nodes is one row of a table, and each level of its
tree is one string, all digests end to end. As digests are equally wide, parents
are hashes of substrings, and a node's siblings are the substrings left and right
of it. The roots of the blocks are the nodes of the next, 512 times smaller table,
until every tree has a single root; siblings further up are found once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.staging import staged

DIGITS = 64
FAN_BITS = 3
LEVELS = 3
BLOCK = 1 << FAN_BITS * LEVELS
_RUN = DIGITS << FAN_BITS
_PATH = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in a row, each as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``position`` along ``order`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted in ranges, so a tree of any size is spread over many tasks; a
    range starts where the tree's earlier ranges end.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id()), "manifest-order")
    ranges = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(starts, ["tree", "range"]).select("tree", "size", (F.col("row") + F.col("shift")).alias("position"), "node", "item")


def blocks_of(nodes: DataFrame) -> DataFrame:
    """One row per ``tree`` and ``block`` with its ``members`` in order, its levels ``l0`` to ``l3``, its ``height`` and ``root``."""
    member = F.array_sort(F.collect_list(F.struct("position", "node", "item")))
    blocks = nodes.groupBy("tree", "size", F.expr(f"position div {BLOCK}").alias("block")).agg(member.alias("members"))
    blocks = blocks.withColumn("l0", F.expr("array_join(members.node, '')"))
    for k in range(LEVELS):
        parents = f"transform(sequence(0, (length(l{k}) - 1) div {_RUN}), r -> sha2(substring(l{k}, r * {_RUN} + 1, {_RUN}), 256))"
        blocks = blocks.withColumn(f"l{k + 1}", F.expr(f"array_join({parents}, '')"))
    height = " ".join(f"when size > {1 << FAN_BITS * k} then {k + 1}" for k in reversed(range(LEVELS)))
    blocks = blocks.withColumn("height", F.expr(f"case {height} else 0 end"))
    return blocks.withColumn("root", F.expr(f"element_at(array({', '.join(f'l{k}' for k in range(LEVELS + 1))}), height + 1)"))


def _siblings(level: int) -> str:
    """SQL for the digests beside the ancestor, at one level of its block, of member ``i``."""
    own, run = f"shiftright(i, {FAN_BITS * level}) * {DIGITS}", f"shiftright(i, {FAN_BITS * (level + 1)}) * {_RUN}"
    left = f"substring(l{level}, {run} + 1, {own} - {run})"
    right = f"substring(l{level}, {own} + {DIGITS + 1}, {run} + {_RUN - DIGITS} - {own})"
    return f"named_struct('left', {left}, 'right', {right})"


def climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item`` and ``node`` with the ``path`` of siblings from each node up and the ``roots`` passed, the highest last.

    ``above`` says the same of the roots of the trees (``tree``, ``position`` and ``node``).
    """
    blocks = staged(blocks_of(nodes), "manifest-blocks")
    size = F.ceil(F.col("size") / BLOCK).alias("size")
    tops = blocks.select("tree", size, F.col("block").alias("position"), F.col("root").alias("node"), F.lit(0).alias("item"))
    more = blocks.where(f"size > {BLOCK}").limit(1).count()
    upper = (climb(tops, above) if more else above(tops)).select("tree", F.col("position").alias("block"), F.col("path").alias("upper"), "roots")
    path = f"concat(slice(array({', '.join(map(_siblings, range(LEVELS)))}), 1, height), upper)"
    rows = f"transform(members, (m, i) -> named_struct('position', m.position, 'item', m.item, 'node', m.node, 'path', {path}, 'roots', roots))"
    return blocks.join(upper, ["tree", "block"]).select("tree", F.expr(f"inline({rows})"))


def dataset_manifest(rows: DataFrame, leaf: Column, partition: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """``leaf``, ``subroot``, ``root`` and ``path`` of every row, and its columns ``keep``.

    ``leaf`` is the row's own digest, ``subroot`` the root of its ``partition`` and
    ``path`` the siblings that ``fold`` needs to get from the leaf to the root.
    Partitions are ordered by the bytes of their names, null first. Rows with equal
    ``order`` stand in the order of their leaves, nulls first; equal rows count as often
    as they occur. Other columns are ignored; an empty table has an empty manifest.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("-"))
    leaves = staged(rows.select(name.alias("tree"), F.col(order).alias("key"), leaf.alias("node"), F.struct(F.lit(0), *keep).alias("item")), "manifest-leaves")
    top = lambda roots: roots.select("tree", "position", F.expr(f"cast(array() as {_PATH})").alias("path"), F.array("node").alias("roots"))

    def over_partitions(roots: DataFrame) -> DataFrame:
        named = roots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "node")
        placed = climb(numbered(named, ["item"]), top)
        return placed.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.concat(F.array("node"), "roots").alias("roots"))

    placed = climb(numbered(leaves, ["key", "node"]), over_partitions)
    return placed.select(
        *[F.col("item")[k].alias(k) for k in keep], F.col("node").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path"
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def check_received(rows: DataFrame, fields: Sequence[str], received: Sequence[Column], partition: str, order: str) -> DataFrame:
    """Whether each row, as it was ``received``, still belongs to the dataset whose manifest the ``fields`` make.

    ``proof_sha256`` is a digest of all siblings on the way up, ``folded_root`` the root
    that the received values lead to; ``verified`` says whether it is the true one.
    """
    leaf, sent = row_digest([F.col(c) for c in fields]), row_digest(received)
    manifest = dataset_manifest(rows.select("*", sent.alias("__received")), leaf, partition, order, keep=[order, "__received"])
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    checked = manifest.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold(F.col("__received"), F.col("path"))})
    return checked.select(order, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

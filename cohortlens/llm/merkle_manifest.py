"""Merkle trees over the rows of a table, to prove that single rows are unchanged.

Every row has a digest.  The rows of each group form a tree in which up to
eight neighbours share a parent, and the groups' roots form one more tree.  A
row's proof holds the digests beside its path to the root, so anyone can check
the row with its proof alone.

Trees are stored as aligned blocks of a few levels; the roots of the blocks are
the lowest level of the next blocks.  A block keeps its nodes in van Emde Boas
order: the upper half of its levels first, then each lower subtree, and the same
within those.  A path then touches few stretches of a block, whatever the size
of a memory page.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Children of a node.
FAN = 8

_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes, so that no two rows run together."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)).cast("binary"), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), "").cast("binary"), 256)


def address(height: int, row: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of a row (0 is the root) in a complete tree of ``height`` rows."""
    if height == 1:
        return np.zeros_like(index)
    upper = height // 2
    if row < upper:
        return address(upper, row, index)
    width = FAN ** (row - upper)
    return size(upper) + index // width * size(height - upper) + address(height - upper, row - upper, index % width)


def size(height: int) -> int:
    """Nodes of a complete tree of ``height`` rows."""
    return (FAN**height - 1) // (FAN - 1)


def block_nodes(leaves: list[str], levels: int) -> bytes:
    """The digests of a block, 32 bytes each, in van Emde Boas order; places without a node are zero."""
    nodes = np.zeros((size(levels + 1), 32), np.uint8)
    for row in range(levels, -1, -1):
        raw = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        nodes[address(levels + 1, row, np.arange(len(leaves)))] = raw
        leaves = [hashlib.sha256("".join(leaves[i:i + FAN]).encode()).hexdigest() for i in range(0, len(leaves), FAN)]
    return nodes.tobytes()


def block_proofs(nodes: bytes, levels: int, leaves: int) -> list[list[tuple[str, str]]]:
    """For every leaf, the digests left and right of its path, level by level up to the block's root."""
    table = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    counts = [leaves]
    for _ in range(levels):
        counts.append(-(-counts[-1] // FAN))
    proofs = [[]]
    for row in range(1, levels + 1):
        count = counts[levels - row]
        digests = table[address(levels + 1, row, np.arange(count))].tobytes().hex()
        proofs = [[(digests[i // FAN * FAN * 64:i * 64], digests[i * 64 + 64:(i // FAN + 1) * FAN * 64]), *proofs[i // FAN]]
                  for i in range(count)]
    return proofs


class Manifest(NamedTuple):
    """A root over a whole table (null if it is empty), its blocks, and one row for each row of the table."""

    root: str | None
    blocks: DataFrame
    rows: DataFrame


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a node's place in its tree, and ``n``, the nodes of that tree; no tree needs to fit one task."""
    placed = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("id", F.monotonically_increasing_id()).withColumn("share", F.spark_partition_id()).checkpoint())
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    shares = placed.groupBy("tree", "share").agg(F.min("id").alias("first"), F.count("*").alias("rows")).select(
        "tree", "share", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(shares, ["tree", "share"]).withColumn("at", F.col("id") + F.col("shift")).drop("id", "share", "shift")


def _blocks(nodes: DataFrame, most_levels: int) -> list[DataFrame]:
    """Blocks of all trees, lowest first.  ``at`` and ``n`` count the blocks of a tree; ``digest`` is a block's root.

    A block with others beside it has all its levels; one alone only as many as it needs.
    """
    width = FAN**most_levels

    def built(table: pa.Table) -> pa.Table:
        table, n = table.sort_by("at"), table["n"][0].as_py()
        levels = next(k for k in range(most_levels + 1) if FAN**k >= min(n, width))
        stored = block_nodes(table["digest"].to_pylist(), levels)
        return pa.table({"tree": table["tree"][:1], "at": [table["at"][0].as_py() // width], "n": [-(-n // width)],
                         "digest": [stored[:32].hex()], "levels": pa.array([levels], pa.int32()),
                         "leaves": pa.array([len(table)], pa.int32()), "nodes": [stored]})

    layers, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes = (nodes.where("n > 1").select("tree", "at", "n", "digest").groupBy("tree", F.floor(F.col("at") / width))
                 .applyInArrow(built, "tree string, at long, n long, digest string, levels int, leaves int, nodes binary")
                 .checkpoint())
        layers.append(nodes)
        most = -(-most // width)
    return layers


def _roots(nodes: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the root of every tree."""
    roots = nodes.where("n = 1").select("tree", "digest")
    for blocks in layers:
        roots = roots.unionByName(blocks.where("n = 1").select("tree", "digest"))
    return roots


def _with_proofs(nodes: DataFrame, layers: list[DataFrame], above: DataFrame, width: int) -> DataFrame:
    """Add ``proof`` and ``subroot``; ``above`` has them for the root of each tree."""
    alone = nodes.where("n = 1").join(above, "tree")
    if not layers:
        return alone
    blocks = _with_proofs(layers[0], layers[1:], above, width).select("tree", "at", "levels", "leaves", "nodes", "proof", "subroot")

    def proved(inside: pa.Table, block: pa.Table) -> pa.Table:
        found = block.to_pylist()[0]
        rest = [(x["left"], x["right"]) for x in found["proof"]]
        proofs = block_proofs(found["nodes"], found["levels"], found["leaves"])
        chosen = [proofs[at % width] + rest for at in inside["at"].to_pylist()]
        edges = np.cumsum([0, *map(len, chosen)])
        left, right = (pa.array([x[side] for p in chosen for x in p], pa.string()) for side in (0, 1))
        proof = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays([left, right], ["left", "right"]))
        return (inside.append_column("subroot", pa.array([found["subroot"]] * len(inside), pa.string()))
                .append_column("proof", proof))

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    inside = (nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / width).alias("block"))
              .cogroup(blocks.groupBy("tree", F.col("at").alias("block")))
              .applyInArrow(proved, f"{names}, subroot string, proof {_PROOF}"))
    return alone.unionByName(inside)


def build_manifest(rows: DataFrame, digest: str, group: str, order: str, levels: int = 4) -> Manifest:
    """Build a tree over the rows of every ``group`` and one over the groups' roots.

    ``digest`` names a column such as ``row_digest`` gives.  Rows ascend by
    ``order`` within their group, null first, repeated ones by their digest;
    groups ascend by name, null first.  ``Manifest.rows`` has all columns of
    ``rows`` under their names in a struct ``row``, with ``digest``, ``subroot``
    (the root of its group) and ``proof``.  ``Manifest.blocks`` has the stored
    nodes, ``levels`` levels in each; the tree named ``groups`` is the one over
    the groups.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row")).checkpoint()
    leaves = _numbered(leaves, ["key", "digest"]).drop("key").checkpoint()
    layers = _blocks(leaves, levels)
    groups = _numbered(_roots(leaves, layers).select(F.lit("groups").alias("tree"), "digest", F.col("tree").alias("group")),
                       ["group"]).checkpoint()
    upper = _blocks(groups, levels)
    root = _roots(groups, upper).select("digest").first()
    top = groups.sparkSession.createDataFrame([("groups", [], "")], f"tree string, proof {_PROOF}, subroot string")
    above = _with_proofs(groups, upper, top, FAN**levels).select(F.col("group").alias("tree"), "proof", F.col("digest").alias("subroot"))
    blocks = leaves.sparkSession.createDataFrame([], "layer int, tree string, at long, levels int, leaves int, nodes binary")
    for number, layer in [*enumerate(layers), *enumerate(upper)]:
        blocks = blocks.unionByName(layer.select(F.lit(number).alias("layer"), "tree", "at", "levels", "leaves", "nodes"))
    proved = _with_proofs(leaves, layers, above.checkpoint(), FAN**levels)
    return Manifest(root and root[0], blocks, proved.select("row", "digest", "subroot", "proof"))

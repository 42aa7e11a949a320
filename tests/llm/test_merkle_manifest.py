"""Trees and proofs, against a plain construction over lists."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.merkle_manifest import address, build_manifest, fold, proof_digest, row_digest, size


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and for each the digests beside its path."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            proof += nodes[at // 8 * 8:at] + nodes[at + 1:at // 8 * 8 + 8]
        places = [at // 8 for at in places]
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """(leaf, subroot, root, digest of the proof) of (id, group, digest) rows."""
    groups = {}
    for key, group, digest in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append(digest)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: plain_tree(groups[name]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return sorted((leaf, trees[name][0], root, sha(*proof, *upper)) for name, upper in zip(names, above)
                  for leaf, proof in zip(groups[name], trees[name][1]))


def test_nodes_have_places_of_their_own():
    for height in range(1, 6):
        places = np.concatenate([address(height, row, np.arange(8**row)) for row in range(height)])
        assert sorted(places) == list(range(size(height)))
    # Two upper rows come first, then each lower subtree in one stretch.
    assert address(4, 3, np.arange(8)).tolist() == [9 + 1 + i for i in range(8)]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_plain_trees(spark, levels):
    """Also with blocks of one level, so that small trees need several layers of them."""
    groups = ["a"] * 600 + ["b"] * 8 + ["é"] * 9 + [None] * 65 + ["B"] + [f"g{i}" for i in range(9)]
    rows = [(i if i % 50 else None, g, sha(str(i % 590))) for i, g in enumerate(groups)]
    frame = spark.createDataFrame(rows, "digest long, tree string, n string").repartition(7)
    manifest = build_manifest(frame, "n", group="tree", order="digest", levels=levels)
    found = manifest.rows.select("digest", "subroot", F.lit(manifest.root), proof_digest(F.col("proof")),
                                 fold(F.col("digest"), F.col("proof")), F.col("row.n")).collect()
    assert sorted(tuple(r[:4]) for r in found) == expected(rows)
    assert all(r[4] == manifest.root and r[5] == r[0] for r in found)
    assert manifest.blocks.where("tree = '=a'").count() == (1 if levels == 4 else 75 + 10 + 2 + 1)


def test_row_digest_and_small_tables(spark):
    frame = spark.createDataFrame([(7, "é", None)], "a long, b string, c string")
    digest = sha("1:7", "2:é", "-")
    assert frame.select(row_digest("a", "b", "c")).first()[0] == digest
    one = build_manifest(frame.withColumn("d", row_digest("a", "b", "c")), "d", group="b", order="a")
    row = one.rows.first()
    assert (one.root, row.subroot, row.proof) == (digest, digest, [])
    none = build_manifest(frame.limit(0).withColumn("d", F.lit("")), "d", group="b", order="a")
    assert none.root is None and none.rows.count() == none.blocks.count() == 0

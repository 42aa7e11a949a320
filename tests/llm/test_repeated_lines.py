"""Dropped lines, against a brute-force count of the lines of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.repeated_lines import later_owners, pack_bitmap, remove_repeated_lines, unpack_bitmap

from .texts import frame, lower


def brute_force(texts, least=5, length=40):
    keys = {}
    split = [(i, (t or "").split("\n")) for i, t in texts]
    for i, lines in split:
        for x in lines:
            keys.setdefault(lower(x.strip(" \t\n\x0b\f\r")), set()).add(i)
    for i, lines in split:
        kept = [x for x in lines if len(key := lower(x.strip(" \t\n\x0b\f\r"))) < length
                or len(keys[key]) < least or i == max(keys[key])]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def made_up(count=300, seed=7):
    rng = random.Random(seed)
    common = ["Home | About | Contact | Terms of use | Help", "é" * 40, "y" * 39, "All rights reserved by the owners of this site.",
              "Z" * 200]
    for i in range(count):
        lines = [rng.choice([f"Line {rng.random()} with some text of its own", "", "short"]) for _ in range(rng.randrange(12))]
        for k, x in enumerate(common):
            if rng.random() < 0.9 / (k + 1) ** 2:
                lines.insert(rng.randrange(len(lines) + 1), rng.choice([x, f" {x}\r", x.upper() if k != 1 else x]))
        yield i * 5 - 70, "\n".join(lines)


def test_dropped_lines_match_brute_force(spark):
    texts = list(made_up()) + [(9_001, None), (9_002, ""), (9_003, "\n" * 50_000 + "Z" * 200 + "\n\n")]
    for parts in (2, 40):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts == 2)
        found = remove_repeated_lines(frame(spark, texts)).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(texts))
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r.n_dropped for r in found) > 300


def test_rows_of_one_id_count_as_one_document(spark):
    notice = "A notice that is long enough to be looked at."
    rows = [(1, f"a\n{notice}"), (1, f"a\n{notice}"), (1, f"{notice}\nb"), (None, notice), (2, notice), (3, notice)]
    four = spark.createDataFrame(rows, "doc_id long, text string")
    assert remove_repeated_lines(four).agg(F.sum("n_dropped")).first()[0] == 0
    five = four.unionByName(spark.createDataFrame([(4, notice)], four.schema))
    found = sorted(map(tuple, remove_repeated_lines(five).fillna(0).collect()))
    assert found == [(0, 1, 1, ""), (1, 2, 1, "a"), (1, 2, 1, "a"), (1, 2, 1, "b"), (2, 1, 1, ""), (3, 1, 1, ""), (4, 1, 0, notice)]
    assert remove_repeated_lines(four.limit(0)).count() == 0


def test_lines_are_followed_through_batches(spark):
    """Batches of any size give the same rows."""
    rng = np.random.default_rng(1)
    rows = np.sort(rng.integers(0, 9, (400, 2)), axis=0)
    rows = rows[np.lexsort((-rows[:, 1], rows[:, 0]))]
    import pyarrow as pa
    whole = pa.record_batch({"line": rows[:, 0], "more": rows[:, 0], "owner": rows[:, 1], "digest": rows[:, 1],
                             "at": np.arange(400, dtype=np.int32)})
    expected = [i for i, (line, owner) in enumerate(rows) for owners in [set(rows[rows[:, 0] == line, 1])]
                if len(owners) >= 3 and owner != max(owners)]
    for size in (1, 7, 400):
        parts = [whole.slice(i, size) for i in range(0, 400, size)]
        assert sorted(x for b in later_owners(parts, 3) for x in b["at"].to_pylist()) == expected


def test_bitmaps_round_trip():
    for dropped in ([0], [7], [8, 3], list(range(0, 5000, 3))):
        keeps = unpack_bitmap(pack_bitmap(np.array(dropped)))
        assert np.flatnonzero(~keeps).tolist() == sorted(dropped) and len(keeps) == max(dropped) + 1

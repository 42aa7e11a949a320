"""Turn counted rows back into rows.

Aggregating identical rows first (map-side) is the cheap way to find
duplicates, but some outputs need one row per copy again.  Expanding a count
with a single ``explode(sequence(...))`` would build an array as long as the
largest group inside one task; instead a count above ``chunk`` is cut into
chunks, the chunks are spread over tasks, and each chunk expands to at most
``chunk`` rows.  Rows with smaller counts expand where they are, unshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def replicate(df: DataFrame, count_col: str, chunk: int = CHUNK, most: int | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count of 0 or less vanish).

    Small and large counts are taken from ``df`` one after the other, so it is
    computed twice.  If no count is above ``most`` and that is within a chunk,
    there are no large ones, and ``df`` is computed once.
    """
    n = F.col(count_col).cast("long")
    small = df.where((n > 0) & (n <= chunk)).withColumn(
        "_i", F.explode(F.sequence(F.lit(1).cast("long"), n))).drop("_i")
    if most is not None and most <= chunk:
        return small
    chunks = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition(*[F.col(c) for c in df.columns], F.col("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    large = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_i")
    return small.unionByName(large)

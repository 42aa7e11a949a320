"""Exact quantiles by linear interpolation, per group.

Two strategies give the same numbers:

* ``method="hash"`` uses Spark's ``percentile`` aggregate.  Its buffer is a
  map from distinct value to count, merged map-side, so it is fast and
  skew-proof when a group has few distinct values (days, cycles, doses).
* ``method="scan"`` counts (group, value) pairs, locates the range buckets
  holding the needed order statistics from a small table of bucket totals,
  and ranks the values of those buckets only.  Memory never depends on the
  number of distinct values in a group, so it suits arbitrary columns.

Quantile ``q`` of ``n`` sorted values sits at zero-based position
``(n - 1) q``; between two order statistics the value is interpolated, so
the median of an even count is the mean of the middle two.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ordered import BUCKET, null_safe_join, with_bucket


def _qname(q: float) -> str:
    return "q_" + f"{q:g}".replace(".", "_")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    method: str = "hash", weight: str | None = None) -> DataFrame:
    """One row per group of ``by`` with a non-NULL value: ``n`` and one column per quantile.

    Column names are ``q_0_5`` for 0.5 and so on.  NULL and NaN values are skipped.
    ``weight`` names a positive integer column saying how many rows each row
    stands for (counted copies); by default every row counts once.
    """
    by = list(by)
    v = F.col(value).cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    clean = df.select(*by, v.alias("_v"), w.alias("_w")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if method == "hash":
        return clean.groupBy(*by).agg(
            F.sum("_w").cast("long").alias("n"),
            *[F.percentile("_v", q, F.col("_w")).alias(_qname(q)) for q in probs],
        )
    if method != "scan":
        raise ValueError(f"unknown method {method!r}")
    counts = clean.groupBy(*by, "_v").agg(F.sum("_w").cast("long").alias("_c"))
    return _picked_by_bucket(counts, by, probs)


def _picked_by_bucket(counts: DataFrame, by: list[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles from (group, distinct value, count) rows, sorting only the buckets that hold them.

    Values fall into monotone range buckets (``value_bucket``).  The table of
    bucket totals - small, bounded by the bucket count per group - gives each
    bucket's first rank, which locates the buckets holding the order
    statistics a quantile needs (at most two per probability).  Only those
    buckets' values are ranked, so the sort never covers a whole group.
    """
    bucketed = with_bucket(counts, "_v")
    totals = bucketed.groupBy(*by, BUCKET).agg(F.sum("_c").alias("_bc"))
    w_group = Window.partitionBy(*by)
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    located = totals.select(*by, BUCKET, "_bc", F.sum("_bc").over(w_group).alias("_n"),
                            F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_start"))

    def holds(rank):
        return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_bc"))

    positions = [(F.col("_n") - 1) * F.lit(q) for q in probs]
    needed = located.where(reduce(lambda a, b: a | b, [holds(F.floor(p)) | holds(F.ceil(p)) for p in positions]))
    inside = null_safe_join(bucketed, needed, [*by, BUCKET])
    within = Window.partitionBy(*by, BUCKET).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_last", F.col("_start") + F.sum("_c").over(within) - 1)
    first, last, n = F.col("_last") - F.col("_c") + 1, F.col("_last"), F.col("_n")
    aggs = [F.max(n).alias("n")]
    for q in probs:
        pos = (n - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((first <= lo) & (lo <= last), F.col("_v"))).alias(f"_lo{_qname(q)}"))
        aggs.append(F.max(F.when((first <= hi) & (hi <= last), F.col("_v"))).alias(f"_hi{_qname(q)}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{_qname(q)}"))
    picked = ranked.groupBy(*by).agg(*aggs)
    return picked.select(
        *by, F.col("n").cast("long").alias("n"),
        *[(F.col(f"_lo{_qname(q)}") + (F.col(f"_hi{_qname(q)}") - F.col(f"_lo{_qname(q)}"))
           * F.col(f"_fr{_qname(q)}")).alias(_qname(q)) for q in probs],
    )


def qcol(q: float) -> str:
    """Name of the output column holding quantile ``q``."""
    return _qname(q)

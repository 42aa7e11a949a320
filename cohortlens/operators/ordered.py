"""Running totals over a global order, computed in parallel.

A window with no partition key sends every row to one task.  ``ordered_scan``
instead cuts the order into range buckets, computes running values inside
each bucket in parallel, and adds each bucket's offset from a small table of
bucket totals.

Buckets are a fixed monotone function of the value - 32 per power of two of
its magnitude, mirrored for negative values - so they need no pass over the
data to find boundaries, are identical in every branch of a plan and on every
retry, and number at most about 140,000 per group whatever the row count:
the bucket-total table stays small, while the per-bucket windows spread the
rows over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
PER_BINADE = 32
_EXPONENT_LIMIT = 1100


def value_bucket(col: Column | str, per_binade: int = PER_BINADE) -> Column:
    """Monotone range bucket of a numeric value: 0 for zero, positive above, negative below."""
    v = (F.col(col) if isinstance(col, str) else col).cast("double")
    mag = F.least(F.greatest(F.log2(F.abs(v)), F.lit(-_EXPONENT_LIMIT)), F.lit(_EXPONENT_LIMIT))
    pos = F.floor(mag * per_binade) + (_EXPONENT_LIMIT * per_binade + 1)
    return F.when(v > 0, pos).when(v < 0, -pos).otherwise(F.lit(0)).cast("long")


def with_bucket(df: DataFrame, order_col: str, per_binade: int = PER_BINADE) -> DataFrame:
    """Add the ``_bucket`` column of ``order_col`` (see ``value_bucket``)."""
    return df.withColumn(BUCKET, value_bucket(order_col, per_binade))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; the result keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def ordered_scan(df: DataFrame, order_col: str, *, by: Sequence[str] = (), sums: Sequence[str] = (),
                 products: Sequence[str] = (), leads: Sequence[str] = ()) -> DataFrame:
    """Add running values to a table with one row per (``by``, ``order_col``).

    For each column ``s`` in ``sums``: ``cum_s`` (sum over rows up to and
    including this one) and ``tot_s`` (sum over the group).  For each ``p`` in
    ``products``: ``cumprod_p``.  For each ``l`` in ``leads``: ``next_l``, the
    value on the following row, NULL on the last row of the group.  A
    ``_bucket`` column already present (from ``with_bucket``) is reused, so
    several scans over one table share one bucketing.
    """
    by = list(by)
    staged = df if BUCKET in df.columns else with_bucket(df, order_col)
    part = [*by, BUCKET]
    w_run = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    w_ord = Window.partitionBy(*part).orderBy(order_col)

    local = staged
    for s in sums:
        local = local.withColumn(f"_loc_{s}", F.sum(s).over(w_run))
    for p in products:
        local = local.withColumn(f"_locp_{p}", F.product(p).over(w_run))
    if leads:
        local = local.withColumn("_last", F.lead(order_col).over(w_ord).isNull())
        for lcol in leads:
            local = local.withColumn(f"_locn_{lcol}", F.lead(lcol).over(w_ord))

    aggs = [F.sum(s).alias(f"_bs_{s}") for s in sums]
    aggs += [F.product(p).alias(f"_bp_{p}") for p in products]
    aggs += [F.min_by(lcol, order_col).alias(f"_bf_{lcol}") for lcol in leads]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    totals = staged.groupBy(*part).agg(*aggs)
    w_b = Window.partitionBy(*by).orderBy(BUCKET)
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    offs = totals
    for s in sums:
        offs = offs.withColumn(f"_off_{s}", F.coalesce(F.sum(f"_bs_{s}").over(w_before), F.lit(0)))
        offs = offs.withColumn(f"tot_{s}", F.sum(f"_bs_{s}").over(w_all))
    for p in products:
        offs = offs.withColumn(f"_offp_{p}", F.coalesce(F.product(f"_bp_{p}").over(w_before), F.lit(1.0)))
    for lcol in leads:
        offs = offs.withColumn(f"_nf_{lcol}", F.lead(f"_bf_{lcol}").over(w_b))
    offs = offs.select(*part, *[c for c in offs.columns
                                if c.startswith(("_off_", "tot_", "_offp_", "_nf_"))])

    out = null_safe_join(local, offs, part)
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.col(f"_loc_{s}"))
    for p in products:
        out = out.withColumn(f"cumprod_{p}", F.col(f"_offp_{p}") * F.col(f"_locp_{p}"))
    for lcol in leads:
        out = out.withColumn(f"next_{lcol}",
                             F.when(F.col("_last"), F.col(f"_nf_{lcol}")).otherwise(F.col(f"_locn_{lcol}")))
    keep = [*df.columns, *[f"cum_{s}" for s in sums], *[f"tot_{s}" for s in sums],
            *[f"cumprod_{p}" for p in products], *[f"next_{lcol}" for lcol in leads]]
    return out.select(*keep)

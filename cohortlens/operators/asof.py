"""As-of join: each event gets the values of the latest mark on or before it.

Events and marks are stacked and scanned once in time order, so no event is
paired with every mark of its key.  A key's rows meet in one task; callers
first reduce both sides to one row per key and day, which the calendar bounds
however many events there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(events: DataFrame, marks: DataFrame, by: Sequence[str], event_time: str, mark_time: str,
              values: Sequence[str]) -> DataFrame:
    """``events`` with the columns ``values`` of the latest mark at or before ``event_time``.

    They are NULL for events without a time or an earlier mark.  Marks without
    a time are ignored; of several at the same time the one with the greatest
    values counts.  ``values`` must not be columns of ``events``.
    """
    by = list(by)
    left = events.select(*by, F.col(event_time).alias("_time"), F.lit(None).alias("_mark"), F.struct("*").alias("_event"))
    right = marks.where(F.col(mark_time).isNotNull()).select(
        *by, F.col(mark_time).alias("_time"), F.struct(*values).alias("_mark"))
    in_order = (Window.partitionBy(*by).orderBy(F.asc_nulls_first("_time"), F.col("_mark").isNull(), "_mark")
                .rowsBetween(Window.unboundedPreceding, 0))
    stacked = right.unionByName(left, allowMissingColumns=True)
    found = stacked.withColumn("_latest", F.last("_mark", ignorenulls=True).over(in_order))
    return found.where(F.col("_event").isNotNull()).select("_event.*", *[F.col(f"_latest.{v}").alias(v) for v in values])

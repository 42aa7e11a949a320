"""Patient incidence tables.

The numerator of an incidence cell is the number of *patients* with at least
one qualifying event, not the number of events, and a class subtotal counts
each patient once however many of its terms they had.

Distinct counting is done in two aggregation steps instead of
``count(DISTINCT ...)``: first one row per (cell, patient) holding the max of
each flag, then counts per cell.  The first step is keyed by patient too, so a
term that holds a large share of all events is still spread over many tasks,
and events that are already partitioned by patient aren't shuffled again.  For
class subtotals, a patient counts in the first of their rows of the class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBTOTAL = "is_subtotal"


def patient_counts(events: DataFrame, id_col: str, keys: Sequence[str], flags: Mapping[str, Column],
                   subtotal_keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct patients per cell for each flag.

    ``flags`` maps an output name to a boolean column over ``events``; a patient
    counts in ``n_<name>`` if any of their events in the cell has the flag.
    With ``subtotal_keys`` (a prefix of ``keys``), rows for those coarser cells
    are added, marked by ``is_subtotal``; their finer keys are NULL.
    """
    keys = list(keys)
    flagged = events.select(*keys, id_col, *[F.coalesce(c, F.lit(False)).cast("int").alias(f"_f_{k}")
                                             for k, c in flags.items()])
    per_patient_aggs = [F.max(f"_f_{k}").alias(f"_f_{k}") for k in flags]
    if subtotal_keys is None:
        per_patient = flagged.groupBy(*keys, id_col).agg(*per_patient_aggs).withColumn(SUBTOTAL, F.lit(False))
    else:
        finer = [k for k in keys if k not in subtotal_keys]
        coarse = Window.partitionBy(*subtotal_keys, id_col).orderBy(*finer)
        whole = coarse.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        once = flagged.groupBy(*keys, id_col).agg(*per_patient_aggs).select("*", *[
            F.when(F.row_number().over(coarse) == 1, F.max(f"_f_{k}").over(whole)).alias(f"_c_{k}") for k in flags])
        is_subtotal = F.grouping(finer[0]) == 1
        return once.groupingSets([keys, list(subtotal_keys)], *keys).agg(
            is_subtotal.alias(SUBTOTAL),
            *[F.when(is_subtotal, F.sum(f"_c_{k}")).otherwise(F.sum(f"_f_{k}")).cast("long").alias(f"n_{k}") for k in flags])
    return per_patient.groupBy(*keys, SUBTOTAL).agg(
        *[F.sum(f"_f_{k}").cast("long").alias(f"n_{k}") for k in flags])


def with_percent(df: DataFrame, flags: Sequence[str], denominator: Column) -> DataFrame:
    """Add ``pct_<flag> = 100 n_<flag> / denominator`` (NULL for a zero denominator)."""
    for k in flags:
        df = df.withColumn(f"pct_{k}", F.try_divide(F.col(f"n_{k}") * F.lit(100.0), denominator.cast("double")))
    return df


def class_term_order(df: DataFrame, class_col: str, term_col: str, count_col: str) -> DataFrame:
    """Number rows from 1: classes by their subtotal count descending then name, the subtotal
    first, then terms by count descending then name; names by code point with NULL last.

    The table has one row per class and term, so it is small whatever the event count.
    """
    class_n = F.max(F.when(F.col(SUBTOTAL), F.col(count_col))).over(Window.partitionBy(class_col))
    ranked = df.withColumn("_class_n", class_n)
    order = Window.orderBy(
        F.col("_class_n").desc_nulls_last(), F.col(class_col).asc_nulls_last(),
        F.col(SUBTOTAL).desc(), F.col(count_col).desc(), F.col(term_col).asc_nulls_last())
    return ranked.withColumn("row_order", F.row_number().over(order).cast("long")).drop("_class_n")


def count_order(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Number rows from 1 by count descending, then key by code point."""
    order = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc_nulls_last())
    return df.withColumn("row_order", F.row_number().over(order).cast("long"))

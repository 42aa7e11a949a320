"""Kaplan-Meier survival (Kaplan and Meier 1958) with Greenwood's variance.

At each distinct time ``t``: ``n_risk`` counts rows with time >= t (rows
censored at t are still at risk), ``n_event`` the deaths at t.  Survival is
the running product of ``1 - n_event / n_risk``; Greenwood's sum
``G = sum n_event / (n_risk (n_risk - n_event))`` gives the standard error
``S sqrt(G)`` and log-transformed 95% limits ``S exp(+-1.959964 sqrt(G))``,
the upper capped at 1; where S is 0 they are NULL.

Rows are first reduced to one per distinct time (a map-side aggregation),
then the running sums and products come from ``ordered_scan``, which works in
parallel range buckets of time instead of one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ordered import BUCKET, ordered_scan, with_bucket

Z95 = 1.959964
MEDIAN_TOLERANCE = 1.5e-8
CURVE_COLUMNS = ("time", "n_risk", "n_event", "n_censor", "surv", "std_err", "lower", "upper")


def usable(df: DataFrame, time_col: str = "time", event_col: str = "event") -> DataFrame:
    """Rows with a time and an event flag."""
    return df.where(F.col(time_col).isNotNull() & ~F.isnan(time_col) & F.col(event_col).isNotNull())


def counts_by_time(df: DataFrame, time_col: str = "time", event_col: str = "event", by: Sequence[str] = ()) -> DataFrame:
    """Rows, deaths and censored rows (``n_at``, ``n_event``, ``n_censor``) at every distinct time."""
    return usable(df, time_col, event_col).groupBy(*by, F.col(time_col).cast("double").alias("time")).agg(
        F.count(F.lit(1)).alias("n_at"),
        F.sum(F.when(F.col(event_col) == 1, 1).otherwise(0)).cast("long").alias("n_event"),
        F.sum(F.when(F.col(event_col) == 0, 1).otherwise(0)).cast("long").alias("n_censor"),
    )


def km_curve(df: DataFrame, time_col: str = "time", event_col: str = "event", by: Sequence[str] = ()) -> DataFrame:
    """Product-limit curve: one row per (``by``, distinct time) with the columns of ``CURVE_COLUMNS``."""
    return curve_of_counts(counts_by_time(df, time_col, event_col, by), by)


def curve_of_counts(per_time: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``km_curve`` of the table of ``counts_by_time``, which it reads several times."""
    by = list(by)
    staged = with_bucket(per_time, "time")
    at_risk = ordered_scan(staged, "time", by=by, sums=["n_at"])
    at_risk = at_risk.withColumn("n_risk", (F.col("tot_n_at") - F.col("cum_n_at") + F.col("n_at")).cast("long"))
    nr = F.col("n_risk").cast("double")
    ne = F.col("n_event").cast("double")
    terms = at_risk.select(
        *by, "time", BUCKET, "n_risk", "n_event", "n_censor",
        (F.lit(1.0) - ne / nr).alias("factor"),
        F.when(F.col("n_event") == 0, F.lit(0.0)).otherwise(F.try_divide(ne, nr * (nr - ne))).alias("gw"),
    )
    scanned = ordered_scan(terms, "time", by=by, sums=["gw"], products=["factor"])
    surv = F.col("cumprod_factor")
    root_g = F.sqrt(F.col("cum_gw"))
    positive = surv > 0
    return scanned.select(
        *by, "time", "n_risk", "n_event", "n_censor",
        surv.alias("surv"),
        F.when(positive, surv * root_g).alias("std_err"),
        F.when(positive, surv * F.exp(-Z95 * root_g)).alias("lower"),
        F.when(positive, F.least(F.lit(1.0), surv * F.exp(Z95 * root_g))).alias("upper"),
    )


def _first_crossing(col: str, tol: float):
    below = F.col(col) <= 0.5 + tol
    t1 = F.min(F.when(below, F.col("time")))
    s1 = F.max(F.when(below, F.col(col)))
    t2 = F.min(F.when(F.col(col) < 0.5 - tol, F.col("time")))
    return (F.when(t1.isNull(), F.lit(None).cast("double"))
            .when(F.abs(s1 - 0.5) <= tol, F.coalesce((t1 + t2) / 2.0, t1))
            .otherwise(t1))


def median_times(curve: DataFrame, by: Sequence[str] = (), tol: float = MEDIAN_TOLERANCE) -> DataFrame:
    """Median survival and its limits: the first time a curve is at or below 0.5.

    Where the curve sits exactly on 0.5 (within ``tol``) the median is the
    midpoint of that time and the next time the curve drops.  NULL entries of
    the limit curves are ignored; a curve that never reaches 0.5 gives NULL.
    """
    return curve.groupBy(*by).agg(
        _first_crossing("surv", tol).alias("median"),
        _first_crossing("lower", tol).alias("lower_limit"),
        _first_crossing("upper", tol).alias("upper_limit"),
    )


def life_table(curve: DataFrame) -> DataFrame:
    """Curve rows at times with at least one death."""
    return curve.where(F.col("n_event") > 0).drop("n_censor")


def risk_table(df: DataFrame, step: float = 6.0, time_col: str = "time", event_col: str = "event") -> DataFrame:
    """Patients at risk at times 0, step, 2 step, ... up to the largest time.

    ``n_risk`` counts rows with time >= break, ``n_event_before`` deaths before it.
    Rows are binned by break interval first; the scan runs over the bins, whose
    number is the time range divided by ``step``.
    """
    rows = usable(df, time_col, event_col)
    t = F.col(time_col).cast("double")
    binned = rows.groupBy(F.when(t < 0, F.lit(-1)).otherwise(F.floor(t / step)).cast("long").alias("k")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(event_col) == 1, 1).otherwise(0)).alias("events"),
    )
    top = rows.agg(F.floor(F.max(t) / step).cast("long").alias("top"))
    breaks = top.where(F.col("top") >= 0).select(F.explode(F.sequence(F.lit(0).cast("long"), "top")).alias("k"))
    grid = breaks.unionByName(binned.select("k")).distinct().join(binned, "k", "left").fillna(0, ["rows", "events"])
    w_before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy()
    grid = grid.select(
        "k",
        (F.sum("rows").over(w_all) - F.coalesce(F.sum("rows").over(w_before), F.lit(0))).cast("long").alias("n_risk"),
        F.coalesce(F.sum("events").over(w_before), F.lit(0)).cast("long").alias("n_event_before"),
    )
    return grid.join(breaks, "k", "left_semi").select(
        (F.col("k") * F.lit(step)).cast("double").alias("break_time"), "n_risk", "n_event_before")


def curve_points(curve: DataFrame) -> DataFrame:
    """Plot-ready steps: an origin at time 0 with survival 1, then one step per curve time.

    ``t_to`` is the next curve time (NULL on the last step); ``n_censor_mark``
    is the number censored at the step's start.  A curve time equal to 0
    replaces the origin.
    """
    steps = curve.select(F.col("time").alias("t_from"), "surv", "lower", "upper",
                         F.col("n_censor").cast("long").alias("n_censor_mark"))
    origin = curve.agg(F.count(F.when(F.col("time") == 0, 1)).alias("_zero")).where(F.col("_zero") == 0).select(
        F.lit(0.0).alias("t_from"), F.lit(1.0).alias("surv"), F.lit(1.0).alias("lower"), F.lit(1.0).alias("upper"),
        F.lit(0).cast("long").alias("n_censor_mark"))
    points = steps.unionByName(origin)
    scanned = ordered_scan(points, "t_from", leads=["t_from"])
    return scanned.select("t_from", F.col("next_t_from").alias("t_to"), "surv", "lower", "upper", "n_censor_mark")

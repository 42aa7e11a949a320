"""Cox proportional-hazards fits with Breslow ties.

``fit_cox`` takes any number of numeric covariates: each Newton-Raphson step is
one pass over the rows, which sums the weights, their products with the
covariates and those with pairs of covariates over every risk set.

``fit_binary_cox`` is for one binary covariate, which needs no more passes: the
partial likelihood depends on the data only through, at each distinct death
time, the deaths ``d``, the deaths with x = 1 ``s``, and the numbers at
risk with x = 0 and x = 1 (``r0``, ``r1``).  Spark reduces the rows to that
per-time table (running sums come from ``ordered_scan``); the table is
checkpointed and each Newton-Raphson step is one aggregate over it, so only
two numbers per step reach the driver.

With ``r = r1 e^b / (r0 + r1 e^b)`` the score is ``sum (s - d r)`` and the
information ``sum d r (1 - r)``.  The log-likelihood is concave, so a finite
maximum exists exactly when the score is positive as b -> -inf and negative
as b -> +inf.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.newton import FLAT, LONGEST_STEP, newton_maximum
from cohortlens.operators.ordered import ordered_scan
from cohortlens.operators.survival import Z95, usable


def risk_sets(df: DataFrame, time_col: str = "time", event_col: str = "event", x_col: str = "x") -> DataFrame:
    """Per distinct death time: d, s, r0, r1."""
    per_time = usable(df, time_col, event_col).groupBy(F.col(time_col).cast("double").alias("time")).agg(
        F.sum(F.when(F.col(x_col) == 0, 1).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col(x_col) == 1, 1).otherwise(0)).alias("n1"),
        F.sum(F.when(F.col(event_col) == 1, 1).otherwise(0)).alias("d"),
        F.sum(F.when((F.col(event_col) == 1) & (F.col(x_col) == 1), 1).otherwise(0)).alias("s"),
    )
    scanned = ordered_scan(per_time, "time", sums=["n0", "n1"])
    return scanned.where(F.col("d") > 0).select(
        "time",
        F.col("d").cast("double").alias("d"),
        F.col("s").cast("double").alias("s"),
        (F.col("tot_n0") - F.col("cum_n0") + F.col("n0")).cast("double").alias("r0"),
        (F.col("tot_n1") - F.col("cum_n1") + F.col("n1")).cast("double").alias("r1"),
    )


def _score_info(table: DataFrame, beta: float) -> tuple[float, float, float]:
    # Divided by the larger of 1 and e^b, so that no coefficient overflows.
    w0, w1 = math.exp(-max(beta, 0.0)), math.exp(min(beta, 0.0))
    risk = F.col("r0") * F.lit(w0) + F.col("r1") * F.lit(w1)
    r = F.col("r1") * F.lit(w1) / risk
    row = table.agg(
        F.sum(F.col("s") - F.col("d") * r).alias("u"),
        F.sum(F.col("d") * r * (F.lit(1.0) - r)).alias("i"),
        F.sum(F.col("s") * F.lit(beta) - F.col("d") * (F.log(risk) + F.lit(max(beta, 0.0)))).alias("ll"),
    ).first()
    return float(row["u"] or 0.0), float(row["i"] or 0.0), float(row["ll"] or 0.0)


def fit_binary_cox(table: DataFrame, max_iter: int = 50, tol: float = 1e-9) -> dict:
    """Newton-Raphson with step halving on a ``risk_sets`` table; returns coef, se and the tests."""
    ends = table.agg(
        F.sum(F.col("s") - F.col("d") * (F.col("r1") > 0).cast("double")).alias("u_hi"),
        F.sum(F.col("s") - F.col("d") * (F.col("r0") == 0).cast("double")).alias("u_lo"),
    ).first()
    empty = {"coef": None, "hr": None, "se": None, "lower": None, "upper": None, "z": None, "p_value": None}
    if ends["u_hi"] is None or not (ends["u_lo"] > 1e-12 and ends["u_hi"] < -1e-12):
        return empty
    beta = 0.0
    u, info, ll = _score_info(table, beta)
    for _ in range(max_iter):
        if info <= 0:
            return empty
        step = max(-LONGEST_STEP, min(LONGEST_STEP, u / info))
        new_beta = beta + step
        nu, ninfo, nll = _score_info(table, new_beta)
        halvings = 0
        while nll < ll - 1e-12 and halvings < 30:
            step /= 2.0
            new_beta = beta + step
            nu, ninfo, nll = _score_info(table, new_beta)
            halvings += 1
        beta, u, info, ll = new_beta, nu, ninfo, nll
        if abs(step) < tol:
            break
    else:
        raise ArithmeticError(f"the Cox fit did not converge in {max_iter} steps")
    if info <= 0:
        return empty
    return wald(beta, 1.0 / math.sqrt(info))


def standardized(df: DataFrame, covariates: Sequence[str], time_col: str = "time",
                 event_col: str = "event") -> tuple[DataFrame, list[float]]:
    """Time, event and covariates ``z0``, ``z1``, ... with mean 0 and deviation 1, and the deviations."""
    rows = usable(df, time_col, event_col)
    found = rows.agg(*[f(F.col(c).cast("double")) for c in covariates for f in (F.avg, F.stddev_pop)]).first()
    means, scales = found[0::2], [x or 0.0 for x in found[1::2]]
    return rows.select(
        F.col(time_col).cast("double").alias("time"), (F.col(event_col) == 1).cast("double").alias("event"),
        *[((F.col(c) - F.lit(m)) / F.lit(s or 1.0)).alias(f"z{i}")
          for i, (c, m, s) in enumerate(zip(covariates, means, scales))]), scales


def _derivatives(rows: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, its gradient and the observed information at ``beta``."""
    k = len(beta)
    z = [F.col(f"z{i}") for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    weight = F.exp(reduce(add, [F.lit(float(b)) * x for b, x in zip(beta, z)]))
    per_time = rows.withColumn("w", weight).groupBy("time").agg(
        F.sum("event").alias("d"), *[F.sum(F.col("event") * z[i]).alias(f"d{i}") for i in range(k)],
        F.sum("w").alias("s"), *[F.sum(F.col("w") * z[i]).alias(f"s{i}") for i in range(k)],
        *[F.sum(F.col("w") * z[i] * z[j]).alias(f"s{i}_{j}") for i, j in pairs])
    # Running sums from the last time down are the sums over those still at risk.
    sums = ["s", *[f"s{i}" for i in range(k)], *[f"s{i}_{j}" for i, j in pairs]]
    at_risk = ordered_scan(per_time.withColumn("before_end", -F.col("time")), "before_end", sums=sums).where("d > 0")
    mean = [F.col(f"cum_s{i}") / F.col("cum_s") for i in range(k)]
    row = at_risk.agg(
        F.sum(reduce(add, [F.lit(float(b)) * F.col(f"d{i}") for i, b in enumerate(beta)]) - F.col("d") * F.log("cum_s")),
        *[F.sum(F.col(f"d{i}") - F.col("d") * mean[i]) for i in range(k)],
        *[F.sum(F.col("d") * (F.col(f"cum_s{i}_{j}") / F.col("cum_s") - mean[i] * mean[j])) for i, j in pairs]).first()
    information = np.zeros((k, k))
    for (i, j), value in zip(pairs, row[k + 1:]):
        information[i, j] = information[j, i] = value or 0.0
    return row[0] or 0.0, np.array([x or 0.0 for x in row[1:k + 1]]), information


def fit_cox(rows: DataFrame, scales: Sequence[float], deaths: int, max_iter: int = 100,
            tol: float = 1e-9) -> list[tuple[float, float]] | None:
    """Coefficient and standard error of each covariate of ``standardized`` rows, which are read once per step.

    None if the likelihood has no unique finite maximum: a covariate is
    constant or follows from others, or some combination of them tells the
    deaths from all others at risk.  Newton steps then run into a flat stretch.
    """
    if not deaths or not all(scales):
        return None
    found = newton_maximum(lambda beta: _derivatives(rows, beta), len(scales), FLAT * deaths, max_iter, tol)
    if found is None:
        return None
    beta, covariance = found
    return [(float(b / s), float(e / s)) for b, e, s in zip(beta, np.sqrt(np.diag(covariance)), scales)]


def wald(coef: float, se: float) -> dict:
    """Hazard ratio with 95% limits, z and two-sided p of a coefficient."""
    z = coef / se
    return {"coef": coef, "hr": math.exp(coef), "se": se, "lower": math.exp(coef - Z95 * se),
            "upper": math.exp(coef + Z95 * se), "z": z, "p_value": math.erfc(abs(z) / math.sqrt(2.0))}

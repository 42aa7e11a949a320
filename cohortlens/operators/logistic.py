"""Logistic regression without penalty: every Newton step is one aggregate over the rows.

Only sums cross to the driver, one for each covariate and pair of covariates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.newton import FLAT, newton_maximum


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients and standard errors, the intercept's first."""

    covariates: tuple[str, ...]
    coef: tuple[float, ...]
    se: tuple[float, ...]

    def risk(self) -> Column:
        """The predicted probability of a row with these covariates."""
        terms = [F.lit(b) * F.col(c) for b, c in zip(self.coef[1:], self.covariates)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(add, terms, F.lit(self.coef[0]))))


def fit_logistic(rows: DataFrame, covariates: Sequence[str], case: str) -> LogisticFit | None:
    """Fit the probability of the boolean column ``case``; ``rows`` are read once per step, so store them first.

    None if the likelihood has no unique finite maximum: all rows or none are
    cases, a covariate is constant or follows from others, or some combination
    of them tells the cases from the rest.
    """
    k = len(covariates)
    found = rows.agg(F.count(F.lit(1)), F.count_if(case), *[
        f(F.col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in covariates]).first()
    n, cases, means, scales = found[0], found[1], found[2:2 + k], found[2 + k:]
    if not 0 < cases < n or not all(scales):
        return None
    z = [F.lit(1.0), *[F.col(f"z{i}") for i in range(k)]]
    scaled = rows.select(F.col(case).cast("double").alias("y"), *[
        ((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(covariates, means, scales))])
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]

    def derivatives(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        placed = scaled.withColumn("s", reduce(add, [F.lit(float(b)) * x for b, x in zip(beta, z)]))
        # exp(-|s|) can't overflow, and keeps the weights of very certain rows exact.
        small = placed.withColumn("e", F.exp(-F.abs("s")))
        error = F.col("y") - F.when(F.col("s") < 0, F.col("e")).otherwise(1.0) / (1 + F.col("e"))
        weight = F.col("e") / ((1 + F.col("e")) * (1 + F.col("e")))
        row = small.withColumns({"error": error, "weight": weight}).agg(
            F.sum(F.col("y") * F.col("s") - F.greatest("s", F.lit(0.0)) - F.log1p("e")),
            *[F.sum(F.col("error") * x) for x in z], *[F.sum(F.col("weight") * z[i] * z[j]) for i, j in pairs]).first()
        information = np.zeros((k + 1, k + 1))
        for (i, j), value in zip(pairs, row[k + 2:]):
            information[i, j] = information[j, i] = value
        return row[0], np.array(row[1:k + 2]), information

    best = newton_maximum(derivatives, k + 1, FLAT * min(cases, n - cases))
    if best is None:
        return None
    # Back from covariates of mean 0 and deviation 1 to their own units.
    units = np.diag([1.0, *(1 / np.array(scales))])
    units[0, 1:] = -np.array(means) / np.array(scales)
    beta, covariance = best
    return LogisticFit(tuple(covariates), tuple(map(float, units @ beta)),
                       tuple(map(float, np.sqrt(np.diag(units @ covariance @ units.T)))))

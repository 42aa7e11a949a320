"""Logistic regression against a direct calculation, and febrile neutropenia on made-up patients."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators.logistic import fit_logistic
from cohortlens.plans.cohorts import subject_table_all_patients
from cohortlens.plans.reactions import PREDICTED_RISKS, febrile_neutropenia_risk
from cohortlens.sources import stored_table
from tests.study import write_study


def direct_logistic(x, y):
    """Newton-Raphson on the likelihood, straight from the rows; the first column of ``x`` is 1."""
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(information, x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
    raise ArithmeticError


def fitted(spark, x, y):
    names = [f"x{i}" for i in range(x.shape[1])]
    return fit_logistic(spark.createDataFrame(pd.DataFrame(dict(zip(names, x.T)) | {"y": y.astype(bool)})), names, "y")


def test_fit_equals_direct_calculation(spark):
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.integers(0, 2, 300), rng.normal(500, 20, 300), rng.integers(0, 5, 300)]).astype(float)
    y = rng.random(300) < 1 / (1 + np.exp(2 - x[:, 0] - 0.03 * (x[:, 1] - 500)))
    shifted = np.column_stack([np.ones(300), x - [0, 500, 0]])
    beta, errors = direct_logistic(shifted, y)
    fit = fitted(spark, x, y)
    assert fit.coef[1:] == pytest.approx(beta[1:], rel=1e-6) and fit.se[1:] == pytest.approx(errors[1:], rel=1e-6)
    assert fit.coef[0] == pytest.approx(beta[0] - 500 * beta[2], rel=1e-6)
    row = spark.createDataFrame([tuple(map(float, x[0]))], "x0 double, x1 double, x2 double").select(fit.risk()).first()
    assert row[0] == pytest.approx(1 / (1 + math.exp(-shifted[0] @ beta)), rel=1e-6)


def test_no_estimate_without_a_unique_finite_maximum(spark):
    noise, y = np.array([1.0, 0, 0, 1, 0, 1, 1, 0]), np.array([1, 1, 1, 1, 0, 0, 0, 0])
    order = np.arange(8.0)
    assert fitted(spark, noise[:, None], np.zeros(8)) is None and fitted(spark, noise[:, None], np.ones(8)) is None
    assert fitted(spark, np.column_stack([noise, np.full(8, 0.1)]), y) is None      # constant
    assert fitted(spark, np.column_stack([noise, 3 - 2 * noise]), y) is None        # follows from the other
    assert fitted(spark, np.column_stack([noise, order]), y) is None                # tells all cases from the rest
    assert fitted(spark, np.maximum(order - 4, 0)[:, None], y) is None              # tells some of them for certain
    assert fitted(spark, noise[:, None], y) is not None


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_study_folders_equal_direct_calculation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {t: pd.read_parquet(f"{folder}/{t}.parquet").assign(patid=lambda t: t.patid.str.zfill(10))
              for t in ("safety_flags", "adverse_events", "prior_chemo", "prior_hormone")}
    flags, events = tables["safety_flags"], tables["adverse_events"]
    prior = pd.concat([tables[t].drop_duplicates().patid for t in ("prior_chemo", "prior_hormone")]).value_counts()
    rows = subject_table_all_patients(spark, folder).select("patid", "trtgrp", "prepsa_a").toPandas()
    rows = rows[rows.patid.isin(flags[flags.saf == 1].patid) & rows.trtgrp.notna() & (rows.prepsa_a > 0) & np.isfinite(rows.prepsa_a)]
    y = rows.patid.isin(events[(events.aerl == 2) & (events.aeflg == 1) & (events.aekbn2 == 1)].patid).to_numpy()
    x = np.column_stack([np.ones(len(rows)), rows.trtgrp == "20<x", np.log(rows.prepsa_a), rows.patid.map(prior).fillna(0)]).astype(float)
    beta, errors = direct_logistic(x, y)
    found = febrile_neutropenia_risk(spark, folder).collect()
    assert [r.covariate for r in found] == ["intercept", "high_dose", "log_psa", "prior_episodes"]
    for r, b, e in zip(found, beta, errors):
        assert (r.n, r.cases) == (len(rows), y.sum())
        assert tuple(r)[3:8] == pytest.approx(
            (b, math.exp(b), e, math.exp(b - 1.959964 * e), math.exp(b + 1.959964 * e)), rel=1e-5)
        assert r.p_value == pytest.approx(math.erfc(abs(b / e) / math.sqrt(2)), abs=1e-6)
    # At the maximum the predicted risks add up to the cases.
    risks = stored_table(spark, folder, PREDICTED_RISKS).toPandas()
    assert len(risks) == len(rows) and risks.risk.sum() == pytest.approx(y.sum(), rel=1e-6)


def test_patients_without_a_fit_keep_their_rows(spark, scratch):
    folder = write_study(
        spark, scratch, safety_flags=[{"patid": "1", "saf": 1}], dosing=[{"patid": "0000000001", "jetcycle": 1, "jetdosen": 1.0}],
        baseline=[{"patid": "0000000001", "fstdosen": 25.0, "prepsa_a": 3.0}])
    assert [tuple(r)[1:] for r in febrile_neutropenia_risk(spark, folder).collect()] == [(1, 0, *[None] * 6)] * 4
    assert [r.risk for r in stored_table(spark, folder, PREDICTED_RISKS).collect()] == [None]

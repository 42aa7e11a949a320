"""Adjusted Cox fits against a direct calculation, and survival by earlier treatment on hand-worked patients.

The patients are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators.cox import fit_cox, standardized, wald
from cohortlens.plans.survival import ADJUSTED_COVARIATES, cox_adjusted_survival, median_survival, survival_by_prior_sequence
from tests.study import write_study


def direct_cox(time, event, x):
    """Newton-Raphson on the Breslow partial likelihood of several covariates, straight from the rows."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        gradient, information = np.zeros(len(beta)), np.zeros((len(beta), len(beta)))
        for t in np.unique(time[event == 1]):
            at_risk, dead = x[time >= t], x[(time == t) & (event == 1)]
            w = np.exp(at_risk @ beta)
            mean = w @ at_risk / w.sum()
            gradient += dead.sum(0) - len(dead) * mean
            information += len(dead) * ((at_risk * w[:, None]).T @ at_risk / w.sum() - np.outer(mean, mean))
        step = np.linalg.solve(information, gradient)
        beta += step
        if np.abs(step).max() < 1e-12:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
    raise ArithmeticError


def fitted(spark, time, event, x):
    names = [f"x{i}" for i in range(x.shape[1])]
    frame = spark.createDataFrame(pd.DataFrame({"time": time, "event": event} | dict(zip(names, x.T))))
    return fit_cox(*standardized(frame, names), int(event.sum()))


def test_fit_equals_direct_calculation(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 2, 150), rng.normal(50, 20, 150), rng.integers(0, 5, 150)]).astype(float)
    time = np.ceil(rng.exponential(20 * np.exp(-0.8 * x[:, 0] + 0.01 * x[:, 1]))) / 2   # many ties
    event = rng.integers(0, 4, 150).clip(0, 1)
    beta, errors = direct_cox(time, event, x)
    found = np.array(fitted(spark, time, event, x))
    assert found == pytest.approx(np.column_stack([beta, errors]), rel=1e-6)


def test_no_estimate_without_a_unique_finite_maximum(spark):
    time, event = np.arange(1.0, 9), np.ones(8, int)
    noise = np.array([1.0, 0, 0, 1, 0, 1, 1, 0])
    assert fitted(spark, time, event, np.column_stack([noise, np.ones(8)])) is None          # constant
    assert fitted(spark, time, event, np.column_stack([noise, 3 - 2 * noise])) is None       # follows from the other
    assert fitted(spark, time, event, np.column_stack([noise, -time])) is None               # tells who dies next
    assert fitted(spark, time, np.zeros(8, int), noise[:, None]) is None                     # nobody died


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_study_folders_equal_direct_calculation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in ("survival", "baseline", "prior_chemo", "prior_hormone")}
    prior = pd.concat([tables[t].drop_duplicates().patid.str.zfill(10) for t in ("prior_chemo", "prior_hormone")]).value_counts()
    rows = (tables["survival"].assign(patid=lambda t: t.patid.str.zfill(10)).dropna(subset=["os_4l_cabz", "censored"])
            .merge(tables["baseline"].assign(patid=lambda t: t.patid.str.zfill(10))[["patid", "fstdosen", "prepsa_a"]], on="patid"))
    rows = rows[rows.fstdosen.notna() & (rows.prepsa_a > 0)]
    x = np.column_stack([rows.fstdosen > 20, np.log(rows.prepsa_a), rows.patid.map(prior).fillna(0)]).astype(float)
    beta, errors = direct_cox(rows.os_4l_cabz.to_numpy(float), 1 - rows.censored.to_numpy(int), x)
    found = cox_adjusted_survival(spark, folder).collect()
    assert [r.covariate for r in found] == list(ADJUSTED_COVARIATES)
    for r, b, e in zip(found, beta, errors):
        assert (r.n, r.events) == (len(rows), int((rows.censored == 0).sum()))
        expected = wald(b, e)
        assert [r[c] for c in expected] == pytest.approx(list(expected.values()), rel=1e-5, abs=1e-9)
        assert r.p_value == pytest.approx(2 - 2 * 0.5 * (1 + math.erf(abs(r.z) / math.sqrt(2))), abs=1e-9)


def therapy(patid, start, code=None):
    keys = {"verno": 1, "patid": patid.zfill(10), "pageno": 1, "recordno": 1}
    names = ("pchedfdt", "pchedtdt") if code is None else ("phor2fdt", "phor2tdt")
    return keys | dict(zip(names, (start, ""))) | ({} if code is None else {"phor2": code})


def test_survival_by_sequence_of_hand_worked_patients(spark, scratch):
    folder = write_study(
        spark, scratch,
        prior_chemo=[therapy("1", "20180101"), therapy("1", "20180101"), therapy("2", "20180101"), therapy("3", "20210101")],
        prior_hormone=[therapy("1", "20190101", 2), therapy("2", "20190101", 2), therapy("5", "20190101", 1),
                       therapy("6", "20189901", 1)],
        study_drug_starts=[{"verno": 1, "patid": p.zfill(10), "pageno": 1, "recordno": 1, "jetcycle": 1, "jetfdt": "20200101"}
                           for p in "1234"],
        survival=[{"patid": p, "os_4l_cabz": t, "censored": c} for p, t, c in
                  [("1", 2.0, 0), ("2", 4.0, 0), ("3", 3.0, 1), ("4", 5.0, 0), ("5", 6.0, 0), ("6", 7.0, 1), ("1", None, 0)]])
    found = {r.prior: tuple(r)[1:4] for r in survival_by_prior_sequence(spark, folder).collect()}
    # Patient 3 had chemotherapy only after the study drug, 4 nothing, and 6 at an unreadable date.
    assert found == {"Dox>Abi": (2, 2, 3.0), "none": (3, 1, 5.0), "Enz": (1, 1, 6.0)}


def test_groups_add_up_to_all_patients(spark, small_dir):
    groups = survival_by_prior_sequence(spark, small_dir).toPandas()
    whole = median_survival(spark, small_dir).first()
    assert (groups.n.sum(), groups.events.sum()) == (whole.n, whole.events)

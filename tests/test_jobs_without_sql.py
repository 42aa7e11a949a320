"""Jobs whose result SQL cannot state exactly: checked against brute force in Python, exact
counterparts, round trips and stated error bounds."""

from __future__ import annotations

import collections
import math
import os
import shutil
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import cohorts, quality, safety, summaries, survival
from cohortlens.sources import publish_csv
from cohortlens.sources.landing import land_adverse_events, landed
from cohortlens.streaming import land_event_stream, live_incidence


def breslow_cox(time, event, x):
    """Newton-Raphson on the Breslow partial likelihood, straight from the rows."""
    beta = 0.0
    death_times = np.unique(time[event == 1])
    for _ in range(100):
        u = info = 0.0
        for t in death_times:
            at_risk = time >= t
            dead = (time == t) & (event == 1)
            w = np.exp(beta * x[at_risk])
            s0, s1 = w.sum(), (w * x[at_risk]).sum()
            d = dead.sum()
            u += x[dead].sum() - d * s1 / s0
            info += d * (s1 / s0 - (s1 / s0) ** 2)
        step = u / info
        beta += step
        if abs(step) < 1e-12:
            break
    return beta, 1 / math.sqrt(info)


def test_cox_matches_direct_partial_likelihood(spark, odd_dir):
    rows = survival.survival_analysis_input(spark, odd_dir).where(
        F.col("time").isNotNull() & F.col("event").isNotNull() & F.col("trtgrp").isNotNull()).toPandas()
    x = (rows["trtgrp"] == "20<x").astype(float).to_numpy()
    beta, se = breslow_cox(rows["time"].to_numpy(), rows["event"].to_numpy(), x)
    fit = survival.cox_hazard_ratio_dose_group(spark, odd_dir).first()
    assert fit.n == len(rows) and fit.events == int(rows["event"].sum())
    assert fit.coef == pytest.approx(beta, abs=1e-7)
    assert fit.se == pytest.approx(se, rel=1e-6)
    assert fit.hr == pytest.approx(math.exp(beta), rel=1e-6)
    assert fit.p_value == pytest.approx(math.erfc(abs(beta / se) / math.sqrt(2)), rel=1e-6)


def test_cox_without_finite_maximum_is_null(spark):
    from cohortlens.operators.cox import fit_binary_cox, risk_sets
    # Every death is in the higher group: the likelihood rises without bound.
    df = spark.createDataFrame([(1.0, 1, 1), (2.0, 1, 1), (3.0, 0, 0), (4.0, 0, 0)], "time double, event int, x int")
    assert fit_binary_cox(risk_sets(df))["coef"] is None


def test_term_spelling_variants_match_python(spark, odd_dir):
    terms = pd.read_parquet(f"{odd_dir}/adverse_events.parquet", columns=["com_e_pt_j"])["com_e_pt_j"].dropna()
    counts = terms.value_counts()
    norm = {t: unicodedata.normalize("NFKC", t).strip() for t in counts.index}
    groups = collections.Counter(norm.values())
    expected = sorted((t, norm[t], int(counts[t]), groups[norm[t]]) for t in counts.index if groups[norm[t]] > 1)
    got = sorted(tuple(r) for r in safety.term_spelling_variants(spark, odd_dir).collect())
    assert got == expected and len(got) > 0


def test_duplicate_event_report_matches_pandas(spark, odd_dir):
    ae = pd.read_parquet(f"{odd_dir}/adverse_events.parquet")
    sizes = ae.astype(object).where(ae.notna(), "<NULL>").groupby(list(ae.columns)).size()
    report = quality.duplicate_event_report(spark, odd_dir)
    got = report.toPandas()
    assert sorted(got["copies"].tolist()) == sorted(sizes[sizes > 1].tolist())
    assert got["row_hash"].is_unique
    assert int((got["copies"] - 1).sum()) == len(ae) - len(sizes)


def test_approx_distinct_within_stated_error(spark, odd_dir):
    exact = {(r.soc, r.term, r.is_subtotal): r for r in safety.ae_incidence_all(spark, odd_dir).collect()}
    approx = safety.approx_distinct_patients_per_term(spark, odd_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.soc, r.term, r.is_subtotal)]
        for est, true in ((r.est_any, e.n_any), (r.est_g3, e.n_g3)):
            assert abs(est - true) <= (0.05 * true if true >= 100 else 5)


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    subj = cohorts.subject_analysis_table(spark, odd_dir).where(F.col("trtgrp").isNotNull()).toPandas()
    got = summaries.approx_exposure_quantiles(spark, odd_dir).toPandas()
    for _, r in got.iterrows():
        part = subj if r.grp == "Overall" else subj[subj.trtgrp == r.grp]
        values = np.sort(part[r.variable].dropna().to_numpy(dtype=float))
        n = len(values)
        assert r.n == n
        target = math.ceil(r.q * n)
        lo = np.searchsorted(values, r.value, side="left") + 1
        hi = np.searchsorted(values, r.value, side="right")
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _split_events(odd_dir: str, folder: str, parts: int) -> list[str]:
    """Write the odd adverse events as ``parts`` extract files (made up by splitting the table)."""
    ae = pd.read_parquet(f"{odd_dir}/adverse_events.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    bounds = np.linspace(0, len(ae), parts + 1).astype(int)
    for i, chunk in enumerate(ae.iloc[a:b] for a, b in zip(bounds[:-1], bounds[1:])):
        path = f"{folder}/adverse_events_{i:02d}.parquet"
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_incremental_landing_survives_restarts(spark, odd_dir, scratch):
    incoming, staged = f"{scratch}/incoming", f"{scratch}/staged"
    files = _split_events(odd_dir, staged, 3)
    os.makedirs(incoming)
    sink, ckpt = f"{scratch}/landed", f"{scratch}/ckpt"
    source = f"{incoming}/adverse_events*.parquet"
    for path in files:
        shutil.copy(path, incoming)
        land_event_stream(spark, source, sink, ckpt)
        land_event_stream(spark, source, sink, ckpt)
    got = sorted(map(tuple, spark.read.parquet(sink).fillna(-1).fillna("~").collect()))
    want = sorted(map(tuple, land_adverse_events(spark, odd_dir).fillna(-1).fillna("~").collect()))
    assert got == want


def test_waiting_files_land_in_one_batch(spark, odd_dir, scratch):
    _split_events(odd_dir, f"{scratch}/incoming", 3)
    source = f"{scratch}/incoming/adverse_events*.parquet"
    landed = land_event_stream(spark, source, f"{scratch}/landed", f"{scratch}/ckpt")
    assert landed.count() == land_adverse_events(spark, odd_dir).count()
    assert [x for x in os.listdir(f"{scratch}/ckpt/commits") if x.isdigit()] == ["0"]


def test_streaming_incidence_equals_batch(spark, odd_dir, scratch):
    incoming = f"{scratch}/incoming"
    files = _split_events(odd_dir, f"{scratch}/staged", 4)
    os.makedirs(incoming)
    population = cohorts.safety_ids(spark, odd_dir)
    table, ckpt = f"{scratch}/incidence", f"{scratch}/ckpt"
    for path in reversed(files):
        shutil.copy(path, incoming)
        out = live_incidence(spark, f"{incoming}/adverse_events*.parquet", population, table, ckpt)
        out = live_incidence(spark, f"{incoming}/adverse_events*.parquet", population, table, ckpt)
    cols = ["soc", "term", "is_subtotal", "n_any", "pct_any", "n_g3", "pct_g3"]
    batch = safety.ae_incidence_all(spark, odd_dir).select(*cols)
    assert sorted(map(tuple, out.fillna("~").collect())) == sorted(map(tuple, batch.fillna("~").collect()))


def test_patient_master_upsert_is_idempotent(spark, odd_dir):
    first = sorted(map(tuple, quality.patient_master_upsert(spark, odd_dir).collect()))
    second = sorted(map(tuple, quality.patient_master_upsert(spark, odd_dir).collect()))
    assert first == second
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys))


def test_merge_by_key_updates_and_inserts(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    merged = sorted(map(tuple, quality.merge_by_key(old, new, "k").collect()))
    assert merged == [("a", 1), ("b", 20), ("c", 30)]


def test_landing_turns_nan_into_null_and_pads_keys(spark):
    df = spark.createDataFrame([("123", float("nan"), "下痢　")], "PATID string, `Neut.Base` double, term string")
    row = landed(df).first()
    assert row.asDict() == {"patid": "0000000123", "neut_base": None, "term": "下痢　"}


def test_csv_export_writes_na_and_reads_back(spark, scratch):
    df = spark.createDataFrame([("1_Dox", None, 3)], "source string, target string, n long")
    back = publish_csv(df, scratch, "links")
    assert back.collect()[0].asDict() == {"source": "1_Dox", "target": None, "n": 3}
    folder = [p for p in os.listdir(os.path.dirname(back.inputFiles()[0].replace("file:", "")))]
    text = "".join(open(os.path.join(os.path.dirname(back.inputFiles()[0].replace("file:", "")), f)).read()
                   for f in folder if f.endswith(".csv"))
    assert "source,target,n" in text and "1_Dox,NA,3" in text


def test_dose_validation_keeps_valid_rows(spark, odd_dir):
    quarantine = quality.dose_record_validation(spark, odd_dir)
    from cohortlens.sources import stored_table
    valid = stored_table(spark, odd_dir, "dosing_valid")
    total = spark.read.parquet(f"{odd_dir}/dosing.parquet").count()
    assert valid.count() + quarantine.count() == total

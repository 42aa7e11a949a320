"""Properties of the generic operators against brute force, and checks of the physical plans."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators.ordered import ordered_scan, value_bucket, with_bucket
from cohortlens.operators.quantiles import exact_quantiles, qcol
from cohortlens.operators.replicate import replicate
from cohortlens.plans import cohorts, pathways, reactions, safety, survival
from cohortlens.sources import tables

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

groups = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50), st.integers(0, 5)),
                  min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(rows=groups, per_binade=st.sampled_from([1, 4, 32]))
def test_ordered_scan_matches_sequential(spark, rows, per_binade):
    df = spark.createDataFrame(rows, "g string, t int, v int").withColumn("f", F.col("v") / 10.0)
    staged = with_bucket(df, "t", per_binade)
    out = ordered_scan(staged, "t", by=["g"], sums=["v"], products=["f"], leads=["t"]).collect()
    for r in out:
        mine = sorted((t, v) for g, t, v in rows if g == r.g)
        upto = [v for t, v in mine if t <= r.t]
        later = [t for t, _ in mine if t > r.t]
        assert r.cum_v == sum(upto) and r.tot_v == sum(v for _, v in mine)
        assert r.cumprod_f == pytest.approx(float(np.prod([v / 10.0 for v in upto])), abs=1e-12)
        assert r.next_t == (min(later) if later else None)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-20, 20).map(float)), min_size=1, max_size=50))
def test_quantile_methods_agree_with_numpy(spark, values):
    df = spark.createDataFrame([("k", v) for v in values], "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    present = [v for v in values if v is not None]
    for method in ("hash", "scan"):
        got = exact_quantiles(df, ["k"], "v", probs, method=method).collect()
        if not present:
            assert got == []
            continue
        r = got[0]
        assert r.n == len(present)
        for q in probs:
            assert r[qcol(q)] == pytest.approx(float(np.quantile(present, q)), abs=1e-9)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                               st.one_of(st.floats(-1e12, 1e12, allow_nan=False), st.integers(-3, 3).map(float)),
                               st.integers(1, 3)), min_size=1, max_size=60))
def test_weighted_quantiles_over_wide_ranges_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double, w long")
    probs = [0.0, 0.1, 0.5, 0.75, 1.0]
    for method in ("hash", "scan"):
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, method=method, weight="w").collect()}
        assert set(got) == {g for g, _, _ in rows}
        for g, r in got.items():
            values = [v for k, v, w in rows if k == g for _ in range(w)]
            assert r.n == len(values)
            for q in probs:
                assert r[qcol(q)] == pytest.approx(float(np.quantile(values, q)), rel=1e-9, abs=1e-6)


def test_replicate_expands_counts_in_chunks(spark):
    df = spark.createDataFrame([("x", 5), ("y", 0), ("z", 23)], "k string, n long")
    out = replicate(df, "n", chunk=4).groupBy("k").count().collect()
    assert sorted(map(tuple, out)) == [("x", 5), ("z", 23)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pathway_plan_prunes_columns_and_stays_in_jvm(spark, small_dir):
    plan = _plan(pathways.counted_lines_of(pathways.therapy_episodes(spark, small_dir)))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<verno:int,patid:string,pageno:int,recordno:int,pchedfdt:string,pchedtdt:string>" in plan
    assert "EqualTo(jetcycle,1)" in plan and "Not(StringContains(pchedfdt,99))" in plan
    # Copies, patient-days and patients; nothing is read or joined twice.
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan
    assert plan.count("Sort [") == 1


def test_incidence_plan_pushes_filters_and_avoids_python(spark, small_dir):
    events = safety.population_events(spark, small_dir, "all")
    plan = _plan(events)
    assert "EqualTo(aerl,2)" in plan and "EqualTo(aeflg,1)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_parts_of_a_population_do_not_grow_with_its_events(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    events = safety.population_events(spark, small_dir, "all")
    parts = [r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) > 2000 and max(parts) < 300


def test_parts_of_the_subject_table_do_not_grow_with_the_doses(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    tasks = tables.tasks_for(tables.read_extract(spark, small_dir, "dosing"))
    for table in (cohorts.drug_exposure_per_patient, cohorts.subject_analysis_table):
        parts = [r["count"] for r in table(spark, small_dir).groupBy(F.spark_partition_id()).count().collect()]
        assert tasks / 2 < len(parts) <= tasks and max(parts) < 50


def test_class_and_term_counts_shuffle_no_events_of_known_patients(spark, small_dir):
    events = safety.population_events(spark, small_dir, "all")
    table = safety.incidence_table(events, "com_e_soc_j", "com_e_pt_j", F.lit(1))
    by_patient = [sum("Exchange" in line and "patid" in line for line in _plan(x).splitlines()) for x in (events, table)]
    assert by_patient[0] == by_patient[1] > 0


def test_treatment_course_reads_each_table_once(spark, small_dir):
    assert _plan(reactions._cycle_outcomes(spark, small_dir)).count("FileScan parquet") == 3


def test_event_listing_sorts_by_range_and_pushes_filters(spark, small_dir):
    plan = _plan(safety.adverse_event_listing(spark, small_dir))
    assert "rangepartitioning(patid" in plan
    assert "Window" not in plan
    assert "EqualTo(aerl,2)" in plan and "EqualTo(aeflg,1)" in plan


def test_survival_curve_has_no_single_partition_window_over_rows(spark, small_dir):
    # Running windows over the per-time rows are partitioned by range bucket; only the
    # table of bucket totals (at most 64 rows) is scanned in a single partition.
    plan = _plan(survival.kaplan_meier_curve(spark, small_dir))
    assert "hashpartitioning(_bucket" in plan


def test_value_bucket_is_monotone(spark):
    values = [float("-inf"), -1e300, -3.5, -1.0, -1e-300, 0.0, 1e-300, 0.5, 1.0, 1.01, 2.0, 1e300, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r[0] for r in df.select(value_bucket("v")).collect()]
    assert buckets == sorted(buckets) and buckets[5] == 0

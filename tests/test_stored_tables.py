"""Stored tables survive reruns and interrupted writes; jobs read only the extracts they need."""

from __future__ import annotations

import math
import os

import pytest

from cohortlens.operators.cox import fit_binary_cox, risk_sets
from cohortlens.plans import cohorts, safety, survival
from cohortlens.sources import dataset_dir, landing, output_root, publish, stored_table


def test_earlier_results_stay_readable(spark, odd_dir):
    first = landing.land_adverse_events(spark, odd_dir)
    before = first.count()
    landing.land_study_extracts(spark, odd_dir)
    assert landing.land_adverse_events(spark, odd_dir).count() == before == first.count()


def test_interrupted_write_loses_no_patient(spark, scratch):
    assert stored_table(spark, scratch, "patients") is None
    publish(spark.createDataFrame([(1,), (2,)], "patid int"), scratch, "patients")
    os.makedirs(f"{dataset_dir(spark, scratch)}/patients/run-99999999999999999999-partial")
    assert stored_table(spark, scratch, "patients").count() == 2


def test_no_shared_output_folder_is_an_error():
    class Unset:
        class conf:
            get = staticmethod(lambda key, default=None: "/local" if "warehouse" in key else default)

    with pytest.raises(RuntimeError):
        output_root(Unset)


@pytest.mark.parametrize("job", [survival.kaplan_meier_curve, survival.survival_life_table, survival.survival_risk_table,
                                 survival.survival_curve_points, survival.median_survival])
def test_curves_read_the_worksheet_alone(spark, odd_dir, job):
    assert "baseline" not in str(job(spark, odd_dir).inputFiles())


def test_cox_fit_with_a_very_small_group(spark):
    # Every patient of the small group dies first, but for one who dies last.
    rows = [(float(i + 1), 1, 1) for i in range(9)] + [(30000.0, 1, 1)]
    rows += [(20.0 + i % 500, 1, 0) for i in range(20000)]
    table = risk_sets(spark.createDataFrame(rows, "time double, event int, x int")).toPandas()
    fit = fit_binary_cox(spark.createDataFrame(table))
    low, high = -30.0, 30.0
    for _ in range(200):  # the score falls with the coefficient: halve the range
        middle = (low + high) / 2
        risk = table.r1 / (table.r0 * math.exp(-middle) + table.r1)
        low, high = (middle, high) if (table.s - table.d * risk).sum() > 0 else (low, middle)
    assert fit["coef"] == pytest.approx(low, abs=1e-6)


def _extracts(spark, folder, **tables):
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_neutropenia_grades_by_hand(spark, scratch):
    rows = [("0000000001", 4, 1, 0.4), ("1", 4, 1, 0.4), ("0000000002", 4, 1, 0.5), ("0000000003", None, 1, 1.5),
            ("0000000004", 2, 1, float("nan")), ("0000000005", 2, 0, 0.1), ("0000000006", 1, None, 0.1)]
    _extracts(spark, scratch, adverse_events=("patid string, ctcgr int, aekbn1 int, neutmin double", rows))
    found = {tuple(r) for r in safety.neutropenia_grade_check(spark, scratch).collect()}
    assert found == {(4, 4, 2, 1, 0), (4, 3, 1, 1, 1), (None, 1, 1, 1, None), (2, None, 1, 1, None)}


def test_subject_table_holds_all_treated_patients(spark, odd_dir):
    table = cohorts.subject_table_all_patients(spark, odd_dir)
    cohort = {r.patid for r in cohorts.subject_analysis_table(spark, odd_dir).select("patid").collect()}
    rows = table.collect()
    assert cohort < {r.patid for r in rows} and {r.adr_stop for r in rows} == {0, 1}

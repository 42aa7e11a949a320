"""The set of reports equals the single reports, and is replaced as a whole or not at all."""

from __future__ import annotations

import pytest

from cohortlens.plans import cohorts, pathways, reports, safety, summaries, survival
from cohortlens.plans.reports import packaged_report, study_report_package
from tests.study import write_study

SINGLE = {
    "cohort_characteristics_report": summaries, "ae_incidence_cohort": safety, "ae_incidence_cohort_regrouped": safety,
    "aesi_incidence_cohort": safety, "ae_incidence_all": safety, "ae_incidence_all_regrouped": safety,
    "aesi_incidence_all": safety, "survival_life_table": survival, "survival_curve_points": survival,
    "survival_risk_table": survival, "median_survival": survival, "treatment_pathway_links": pathways,
    "treatment_pathway_nodes": pathways}


def rows_of(table):
    return sorted(repr([round(x, 9) if isinstance(x, float) else x for x in r]) for r in table.collect())


def test_reports_equal_the_single_ones(spark, odd_dir):
    manifest = {r.report: (r.rows, r.patients) for r in study_report_package(spark, odd_dir).collect()}
    assert set(manifest) == set(SINGLE)
    for name, plans in SINGLE.items():
        single, packaged = getattr(plans, name)(spark, odd_dir), packaged_report(spark, odd_dir, name)
        assert packaged.dtypes == single.dtypes, name
        assert rows_of(packaged) == rows_of(single), name
        assert manifest[name][0] == single.count()
    population = {r.population: r["count"] for r in cohorts.safety_cohort_population(spark, odd_dir).groupBy("population").count().collect()}
    assert manifest["ae_incidence_all"][1] == population["safety"]
    assert manifest["aesi_incidence_cohort"][1] == population["cohort"]
    again = study_report_package(spark, odd_dir)
    assert {r.report: (r.rows, r.patients) for r in again.collect()} == manifest


def test_incidence_reports_move_patients_once(spark, small_dir):
    _, tables = reports._incidence("all", cohorts.safety_ids)(spark, small_dir)
    for name, table in tables.items():
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert sum("Exchange" in line and "patid#" in line for line in plan.splitlines()) == 1, name


def test_failed_or_outdated_runs_leave_the_earlier_set(spark, scratch, monkeypatch):
    folder = write_study(spark, scratch, safety_flags=[{"patid": "1", "saf": 1}])
    with pytest.raises(LookupError):
        packaged_report(spark, folder, "median_survival")
    first = {r.report: (r.rows, r.patients) for r in study_report_package(spark, folder).collect()}
    assert len(first) == 13 and first["ae_incidence_all"] == (0, 1) and first["treatment_pathway_links"] == (0, 0)
    stored = packaged_report(spark, folder, "median_survival").inputFiles()

    def broken(spark, data_dir):
        raise ValueError("no such column")

    with monkeypatch.context() as patch:
        patch.setattr(reports, "SECTIONS", (*reports.SECTIONS, broken))
        with pytest.raises(ValueError):
            study_report_package(spark, folder)
    assert packaged_report(spark, folder, "median_survival").inputFiles() == stored

    def replaced(spark, data_dir):
        """An extract that arrives while the reports are made."""
        spark.createDataFrame([("2",)], "patid string").write.mode("append").parquet(f"{folder}/cohort_list.parquet")
        return spark.createDataFrame([], "patid string"), {}

    with monkeypatch.context() as patch:
        patch.setattr(reports, "SECTIONS", (*reports.SECTIONS, replaced))
        with pytest.raises(RuntimeError, match="changed during the run"):
            study_report_package(spark, folder)
    assert packaged_report(spark, folder, "median_survival").inputFiles() == stored

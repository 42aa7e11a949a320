"""Every job with reference SQL returns exactly what the SQL states, on the small study folder
and on the odd one (NULLs, repeated rows, repeated and unpadded keys)."""

from __future__ import annotations

import pytest

from cohortlens.plans import cohorts, pathways, quality, safety, summaries, survival
from cohortlens.sources import landing
from tests.helpers import assert_same

JOBS = {
    pathways: ["therapy_episodes", "patient_therapy_lines", "treatment_pathway_links", "treatment_pathway_nodes",
               "overlapping_therapy_episodes", "therapy_lines_wide", "pathway_flows_by_cohort",
               "pathway_sequence_counts", "transition_gap_days", "partial_date_quarantine",
               "pathway_nodes_by_cohort", "pathway_flows_by_dose_group"],
    cohorts: ["safety_cohort_population", "drug_exposure_per_patient", "exposure_profile", "exposure_histograms",
              "adr_discontinuation_flag", "subject_analysis_table", "subject_table_profile",
              "exposure_baseline_reconciliation"],
    summaries: ["dose_group_continuous_summary", "dose_group_categorical_summary", "cohort_characteristics_report"],
    safety: ["aesi_category_per_event", "term_regrouping", "drug_reaction_flags", "ae_incidence_cohort",
             "ae_incidence_cohort_regrouped", "aesi_incidence_cohort", "ae_incidence_all",
             "ae_incidence_all_regrouped", "aesi_incidence_all", "ae_incidence_by_dose_group",
             "grade_distribution_by_term", "time_to_first_adr", "ae_onset_day_by_term", "patient_safety_summary",
             "exposure_adjusted_event_rate", "adr_discontinuation_by_term", "adverse_event_listing"],
    survival: ["survival_analysis_input", "kaplan_meier_curve", "survival_life_table", "survival_risk_table",
               "survival_curve_points", "median_survival", "kaplan_meier_by_dose_group"],
    quality: ["patient_key_registry", "orphan_patient_report", "dose_record_validation",
              "events_after_treatment_end", "patient_master_upsert", "date_text_quality", "raw_table_profiles",
              "dose_by_cycle", "study_drug_cycle_delays", "cohort_list_reconciliation"],
    landing: ["land_adverse_events", "land_followup_worksheet", "land_study_extracts"],
}
CASES = [(m, name) for m, names in JOBS.items() for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_job_matches_reference_sql(spark, request, folder, module, name):
    data_dir = request.getfixturevalue(folder)
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, data_dir), sql, data_dir)

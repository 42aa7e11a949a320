"""All published reports of a study as one set, made from one state of the extracts."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id
from cohortlens.operators.flow import flow_nodes, index_links, transition_links
from cohortlens.operators.survival import curve_points, life_table, usable
from cohortlens.plans.cohorts import cohort_ids, safety_ids
from cohortlens.plans.pathways import LINK_COLUMNS, NODE_COLUMNS, counted_lines_of, therapy_episodes
from cohortlens.plans.safety import aesi_table, incidence_table, population_events
from cohortlens.plans.summaries import characteristics_cells, grouped_subjects
from cohortlens.plans.survival import follow_up, kaplan_meier_curve, median_survival, survival_risk_table
from cohortlens.sources import extracts_state, latest_run, materialize, new_run, read_extract, tasks_for

PACKAGE = "study_reports"

Reports = dict[str, DataFrame]


def _characteristics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Reports]:
    subjects = grouped_subjects(spark, data_dir)
    return subjects, {"cohort_characteristics_report": characteristics_cells(subjects)}


def _incidence(population: str, members: Callable) -> Callable[[SparkSession, str], tuple[DataFrame, Reports]]:
    def reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Reports]:
        """Three tables from one scan of the events, reduced to what each patient had."""
        coding = ["patid", "com_e_soc_j", "com_e_pt_j", "soc_grouped", "term_grouped", "aesi"]
        had = materialize(population_events(spark, data_dir, population).groupBy(*coding).agg(F.max("g3").alias("g3")), data_dir)
        patients = materialize(members(spark, data_dir), data_dir)
        size = F.lit(patients.count())
        had = had.repartition(tasks_for(read_extract(spark, data_dir, "adverse_events")), "patid")
        return patients, {
            f"ae_incidence_{population}": incidence_table(had, "com_e_soc_j", "com_e_pt_j", size),
            f"ae_incidence_{population}_regrouped": incidence_table(had, "soc_grouped", "term_grouped", size),
            f"aesi_incidence_{population}": aesi_table(had, size)}
    return reports


def _survival(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Reports]:
    curve = materialize(kaplan_meier_curve(spark, data_dir), data_dir)
    return usable(follow_up(spark, data_dir)), {
        "survival_life_table": life_table(curve), "survival_curve_points": curve_points(curve),
        "survival_risk_table": survival_risk_table(spark, data_dir), "median_survival": median_survival(spark, data_dir)}


def _pathways(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Reports]:
    episodes = therapy_episodes(spark, data_dir)
    links = materialize(transition_links(counted_lines_of(episodes)), data_dir)
    nodes = materialize(flow_nodes(links), data_dir)
    return episodes, {"treatment_pathway_links": index_links(links, nodes).select(*LINK_COLUMNS),
                      "treatment_pathway_nodes": nodes.select(*NODE_COLUMNS)}


SECTIONS = (_characteristics, _incidence("cohort", cohort_ids), _incidence("all", safety_ids), _survival, _pathways)


def study_report_package(spark: SparkSession, data_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Store all thirteen reports of the study as one set; return its manifest of rows and patients per report.

    Patients are all those that a report is about, with or without events.
    The manifest is written last, and only if the extracts' files are still
    those of the start; a set without one is never read.  So a failed run, or
    one during which extracts were replaced, leaves the earlier set in place.
    """
    run, state = new_run(spark, data_dir, PACKAGE), extracts_state(spark, data_dir)

    def store(section: Callable) -> list[tuple[str, int, int]]:
        patients, reports = section(spark, data_dir)
        about = patients.agg(F.count_distinct(canonical_id("patid"))).first()[0]
        for name, report in reports.items():
            report.write.parquet(f"{run}/{name}")
        return [(name, spark.read.parquet(f"{run}/{name}").count(), about) for name in reports]

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = [row for section in pool.map(store, SECTIONS) for row in section]
    if extracts_state(spark, data_dir) != state:
        raise RuntimeError(f"the extracts in {data_dir} changed during the run; the earlier reports stay")
    spark.createDataFrame(rows, "report string, rows long, patients long").coalesce(1).write.parquet(f"{run}/manifest")
    return spark.read.parquet(f"{run}/manifest")


def packaged_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One report of the latest complete set."""
    run = latest_run(spark, data_dir, PACKAGE, last_written="manifest")
    if run is None:
        raise LookupError(f"no reports of {data_dir} yet")
    return spark.read.parquet(f"{run}/{name}")

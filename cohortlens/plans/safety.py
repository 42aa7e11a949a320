"""Adverse-event safety tables: reaction flags, incidence, grades, onset and rates.

Drug-related events (aerl = 2, counted aeflg = 1) are kept for two analysis
populations: everyone in the safety population, and the analysis cohort
(where the event's own safety flag must also be 1).  Incidence numerators count patients, computed with the two-step
distinct count of ``operators.incidence``; denominators are whole
populations, including patients without events, and enter as scalar
subqueries rather than joins.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import (
    aesi_category,
    aesi_flag_count,
    canonical_id,
    is_grade3,
    parse_date_text,
    reassign_class,
    regroup_term,
)
from cohortlens.operators.incidence import (
    SUBTOTAL,
    class_term_order,
    count_order,
    patient_counts,
    with_percent,
)
from cohortlens.operators.quantiles import exact_quantiles, qcol
from cohortlens.plans.cohorts import (
    adr_stop_ids,
    cohort_ids,
    drug_exposure_per_patient,
    population_members,
    safety_ids,
    subject_analysis_table,
)
from cohortlens.plans.sqlparts import (
    AESI_CASE,
    AESI_COUNT,
    EXPOSURE,
    REACTIONS,
    REASSIGN_CASE,
    REGROUP_CASE,
    SUBJECT,
    aesi_sql,
    canonical,
    cohort_population,
    incidence_sql,
    parse_date,
)
from cohortlens.sources import publish, read_extract, tasks_for

INCIDENCE_COLUMNS = ("soc", "term", SUBTOTAL, "n_any", "pct_any", "n_g3", "pct_g3")
AESI_COLUMNS = ("aesi", "n_any", "pct_any", "n_g3", "pct_g3")
REACTION_COLUMNS = ("population", "patid", "com_e_pt_j", "com_e_soc_j", "ctcgr", "g3", "aesi",
                    "term_grouped", "soc_grouped")


def _drug_related() -> Column:
    return (F.col("aerl") == 2) & (F.col("aeflg") == 1)


def aesi_category_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each adverse event with the first special-interest category whose flag is set."""
    ae = read_extract(spark, data_dir, "adverse_events")
    return ae.select("patid", "com_e_pt_j", "com_e_soc_j", aesi_category().alias("aesi"),
                     aesi_flag_count().cast("int").alias("n_flags"))


def term_regrouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (term, class) pairs with their starred family and reassigned class."""
    ae = read_extract(spark, data_dir, "adverse_events")
    pairs = ae.groupBy("com_e_pt_j", "com_e_soc_j").agg(F.count(F.lit(1)).alias("n_events"))
    return pairs.select("com_e_pt_j", "com_e_soc_j", regroup_term("com_e_pt_j").alias("term_grouped"),
                        reassign_class("com_e_pt_j", "com_e_soc_j").alias("soc_grouped"), "n_events")


def _related_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "adverse_events").where(_drug_related()).withColumn("patid", canonical_id("patid"))


def _coded(events: DataFrame, *more: str | Column) -> DataFrame:
    """Events with severity, special-interest category and regrouped coding, behind the columns ``more``."""
    return events.select(
        *more, "patid", "com_e_pt_j", "com_e_soc_j", "ctcgr", is_grade3("ctcgr").alias("g3"), aesi_category().alias("aesi"),
        regroup_term("com_e_pt_j").alias("term_grouped"), reassign_class("com_e_pt_j", "com_e_soc_j").alias("soc_grouped"),
        "aebegday", "aebeg", "jettr4")


def population_events(spark: SparkSession, data_dir: str, population: str) -> DataFrame:
    """Drug-related events of ``all`` safety patients, or of the ``cohort``, with severity, category and coding.

    They come partitioned by patient, in parts of bounded size, so counts per patient need no further shuffle.
    """
    events, members = _related_events(spark, data_dir), safety_ids(spark, data_dir)
    if population != "all":
        events, members = events.where(F.col("saf") == 1), cohort_ids(spark, data_dir)
    tasks = tasks_for(read_extract(spark, data_dir, "adverse_events"))
    return _coded(events.repartition(tasks, "patid").join(members.repartition(tasks, "patid"), "patid"))


def drug_reaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-related events kept for the cohort and for everyone, flagged and recoded."""
    joined = _related_events(spark, data_dir).join(population_members(spark, data_dir), "patid")
    cohort_too = F.col("in_cohort") & F.coalesce(F.col("saf") == 1, F.lit(False))
    pops = F.when(cohort_too, F.array(F.lit("all"), F.lit("cohort"))).otherwise(F.array(F.lit("all")))
    return _coded(joined, F.explode(pops).alias("population")).select(*REACTION_COLUMNS)


LISTING_COLUMNS = ("patid", "onset_day", "onset_date", "onset_text", "soc", "term", "soc_grouped", "term_grouped",
                   "grade", "g3", "aesi", "ended_treatment")
LISTING_ORDER = ("patid", "onset_day", "onset_date", "soc", "term", "grade")


def adverse_event_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug-related event of the safety population, one row per report, in medical-review order.

    Each row carries the onset (treatment day, parsed date and raw text), the
    original and regrouped class and term, the grade with its grade >= 3 flag,
    the special-interest category and whether the event ended treatment.
    Rows are sorted by patient, onset day, onset date, class, term and grade
    (NULL last) with Spark's range-partitioned sort, so a patient with very
    many events is spread over several tasks rather than one.
    """
    events = population_events(spark, data_dir, "all")
    listing = events.select(
        "patid", F.col("aebegday").alias("onset_day"), parse_date_text("aebeg").alias("onset_date"),
        F.col("aebeg").alias("onset_text"), F.col("com_e_soc_j").alias("soc"), F.col("com_e_pt_j").alias("term"),
        "soc_grouped", "term_grouped", F.col("ctcgr").alias("grade"), "g3", "aesi",
        F.coalesce(F.col("jettr4") == -1, F.lit(False)).alias("ended_treatment"))
    return listing.orderBy(*[F.col(c).asc_nulls_last() for c in LISTING_ORDER])


def _population_size(spark: SparkSession, data_dir: str, population: str) -> Column:
    members = safety_ids(spark, data_dir) if population == "all" else cohort_ids(spark, data_dir)
    return members.agg(F.count(F.lit(1))).scalar()


def incidence_table(events: DataFrame, soc: str, term: str, denominator: Column) -> DataFrame:
    """Patients with any and grade >= 3 events per class and term, class subtotals first in order."""
    cells = events.select(F.col(soc).alias("soc"), F.col(term).alias("term"), "patid", "g3")
    counts = patient_counts(cells, "patid", ["soc", "term"], {"any": F.lit(True), "g3": F.col("g3")},
                            subtotal_keys=["soc"])
    table = with_percent(counts, ["any", "g3"], denominator)
    return class_term_order(table, "soc", "term", "n_any").select(*INCIDENCE_COLUMNS, "row_order")


def aesi_table(events: DataFrame, denominator: Column) -> DataFrame:
    """Patients per special-interest category, any grade and grade >= 3."""
    cells = events.where(F.col("aesi").isNotNull()).select("aesi", "patid", "g3")
    counts = patient_counts(cells, "patid", ["aesi"], {"any": F.lit(True), "g3": F.col("g3")})
    table = with_percent(counts, ["any", "g3"], denominator)
    return count_order(table, "aesi", "n_any").select(*AESI_COLUMNS, "row_order")


def _incidence_job(spark, data_dir, population, regrouped, name):
    events = population_events(spark, data_dir, population)
    soc, term = ("soc_grouped", "term_grouped") if regrouped else ("com_e_soc_j", "com_e_pt_j")
    table = incidence_table(events, soc, term, _population_size(spark, data_dir, population))
    return publish(table, data_dir, name)


def ae_incidence_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort incidence of drug-related events by class and term."""
    return _incidence_job(spark, data_dir, "cohort", False, "ae_incidence_cohort")


def ae_incidence_cohort_regrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort incidence after merging synonymous terms and moving them to the blood class."""
    return _incidence_job(spark, data_dir, "cohort", True, "ae_incidence_cohort_regrouped")


def ae_incidence_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence by class and term over the whole safety population."""
    return _incidence_job(spark, data_dir, "all", False, "ae_incidence_all")


def ae_incidence_all_regrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence by regrouped term and class over the whole safety population."""
    return _incidence_job(spark, data_dir, "all", True, "ae_incidence_all_regrouped")


def _aesi_job(spark, data_dir, population, name):
    events = population_events(spark, data_dir, population)
    return publish(aesi_table(events, _population_size(spark, data_dir, population)), data_dir, name)


def aesi_incidence_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort incidence of events of special interest by category."""
    return _aesi_job(spark, data_dir, "cohort", "aesi_incidence_cohort")


def aesi_incidence_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety-population incidence of events of special interest by category."""
    return _aesi_job(spark, data_dir, "all", "aesi_incidence_all")


def ae_incidence_by_dose_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort incidence by term within each first-dose group, over that group's patients."""
    groups = subject_analysis_table(spark, data_dir).where(F.col("trtgrp").isNotNull()).select("patid", "trtgrp")
    sizes = groups.groupBy("trtgrp").agg(F.count(F.lit(1)).alias("_n_g"))
    events = population_events(spark, data_dir, "cohort").join(groups, "patid", "inner").select(
        "trtgrp", F.col("com_e_soc_j").alias("soc"), F.col("com_e_pt_j").alias("term"), "patid", "g3")
    counts = patient_counts(events, "patid", ["trtgrp", "soc", "term"], {"any": F.lit(True), "g3": F.col("g3")})
    with_n = counts.join(sizes, "trtgrp", "inner")
    return with_n.select(
        "trtgrp", "soc", "term", "n_any",
        F.try_divide(F.col("n_any") * 100.0, F.col("_n_g").cast("double")).alias("pct_any"), "n_g3",
        F.try_divide(F.col("n_g3") * 100.0, F.col("_n_g").cast("double")).alias("pct_g3"))


def grade_distribution_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients by their worst grade for each drug-related term in the safety population."""
    events = population_events(spark, data_dir, "all")
    worst = events.groupBy(F.col("com_e_soc_j").alias("soc"), F.col("com_e_pt_j").alias("term"), "patid").agg(
        F.max("ctcgr").alias("worst_grade"))
    return worst.groupBy("soc", "term", "worst_grade").agg(F.count(F.lit(1)).alias("patients")).select(
        "soc", "term", F.col("worst_grade").cast("int"), "patients")


def time_to_first_adr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per safety patient with a drug-related event: event count, first onset day and its term."""
    events = population_events(spark, data_dir, "all")
    first = F.min(F.when(F.col("aebegday").isNotNull(),
                         F.struct("aebegday", F.col("com_e_pt_j").isNull().alias("_nt"), "com_e_pt_j")))
    per = events.groupBy("patid").agg(F.count(F.lit(1)).alias("n_events"), first.alias("_first"))
    return per.select("patid", "n_events", F.col("_first.aebegday").alias("first_day"),
                      F.col("_first.com_e_pt_j").alias("first_term"))


def ae_onset_day_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset-day statistics of drug-related events per preferred term."""
    events = population_events(spark, data_dir, "all").select("com_e_pt_j", "aebegday")
    stats = events.groupBy("com_e_pt_j").agg(
        F.count(F.lit(1)).alias("events"), F.count("aebegday").alias("n_day"),
        F.min("aebegday").alias("min_day"), F.max("aebegday").alias("max_day"))
    med = exact_quantiles(events, ["com_e_pt_j"], "aebegday", [0.5]).select(
        F.col("com_e_pt_j").alias("_t"), F.col(qcol(0.5)).alias("median_day"))
    joined = stats.join(med, stats["com_e_pt_j"].eqNullSafe(med["_t"]), "left")
    return joined.select("com_e_pt_j", "events", "n_day", "median_day", "min_day", "max_day")


def approx_distinct_patients_per_term(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of patients per class and term (and class subtotals).

    Each cell keeps a fixed-size sketch, merged map-side, so memory and
    shuffle volume do not grow with the number of patients.  At ``rsd`` 0.01
    the typical relative error is about 1%.
    """
    events = population_events(spark, data_dir, "all").select(
        F.col("com_e_soc_j").alias("soc"), F.col("com_e_pt_j").alias("term"), "patid", "g3")
    est = events.groupingSets([["soc", "term"], ["soc"]], "soc", "term").agg(
        (F.grouping("term") == 1).alias(SUBTOTAL),
        F.approx_count_distinct("patid", rsd).cast("double").alias("est_any"),
        F.approx_count_distinct(F.when(F.col("g3"), F.col("patid")), rsd).cast("double").alias("est_g3"))
    n = _population_size(spark, data_dir, "all")
    return est.select("soc", "term", SUBTOTAL, "est_any", "est_g3",
                      F.try_divide(F.col("est_any") * 100.0, n.cast("double")).alias("pct_est"))


def patient_safety_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per safety patient: event, severe-event and term counts, worst grade, treatment stop."""
    events = population_events(spark, data_dir, "all")
    per = events.groupBy("patid").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("g3").cast("long")).alias("n_g3"),
        F.count_distinct("com_e_pt_j").alias("n_terms"),
        F.max("ctcgr").alias("worst_grade"))
    stops = adr_stop_ids(spark, data_dir).withColumn("stopped", F.lit(True))
    out = safety_ids(spark, data_dir).join(per, "patid", "left").join(stops, "patid", "left")
    return out.select(
        "patid", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_g3", F.lit(0)).cast("long").alias("n_g3"),
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
        F.col("worst_grade").cast("int"), F.coalesce("stopped", F.lit(False)).alias("stopped"))


def exposure_adjusted_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-related events per 100 patient-cycles of exposure, per preferred term."""
    exposure = (drug_exposure_per_patient(spark, data_dir).join(safety_ids(spark, data_dir), "patid", "left_semi")
                .agg(F.sum("max_cyc").cast("long")).scalar())
    events = population_events(spark, data_dir, "all")
    per_patient = events.groupBy("com_e_pt_j", "patid").agg(F.count(F.lit(1)).alias("_e"))
    per_term = per_patient.groupBy("com_e_pt_j").agg(
        F.sum("_e").cast("long").alias("events"), F.count(F.lit(1)).alias("patients"))
    return per_term.select(
        "com_e_pt_j", "events", "patients", exposure.alias("exposure_cycles"),
        F.try_divide(F.col("events") * 100.0, exposure.cast("double")).alias("rate"))


def adr_discontinuation_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and events per class and term among drug-related events that ended treatment."""
    ae = read_extract(spark, data_dir, "adverse_events")
    hit = (F.col("saf") == 1) & _drug_related() & (F.col("jettr4") == -1)
    rows = ae.where(hit).select("com_e_soc_j", "com_e_pt_j", canonical_id("patid").alias("patid"))
    per_patient = rows.groupBy("com_e_soc_j", "com_e_pt_j", "patid").agg(F.count(F.lit(1)).alias("_e"))
    per_term = per_patient.groupBy("com_e_soc_j", "com_e_pt_j").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("_e").cast("long").alias("events"))
    stopped = adr_stop_ids(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    return per_term.select("com_e_soc_j", "com_e_pt_j", "patients", "events",
                           F.try_divide(F.col("patients") * 100.0, stopped.cast("double")).alias("share"))


def normalise_term(text: str | None) -> str | None:
    """NFKC-normalise a term and strip leading/trailing white space (full-width space included)."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip()


def _normalise_terms_udf():
    """Vectorised ``normalise_term``, built as a closure so executors need only the standard library."""

    def normalise(terms: pd.Series) -> pd.Series:
        import unicodedata as ud

        return terms.map(lambda t: None if t is None else ud.normalize("NFKC", t).strip())

    return F.pandas_udf(normalise, "string")


def term_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw preferred terms that collapse onto one term after width and white-space normalisation.

    Normalisation runs once per distinct term (a vocabulary-sized table), not per event.
    """
    ae = read_extract(spark, data_dir, "adverse_events").where(F.col("com_e_pt_j").isNotNull())
    terms = ae.groupBy("com_e_pt_j").agg(F.count(F.lit(1)).alias("events"))
    normed = terms.withColumn("norm_term", _normalise_terms_udf()("com_e_pt_j"))
    variants = normed.groupBy("norm_term").agg(F.count(F.lit(1)).alias("variants"))
    out = normed.join(variants.where(F.col("variants") > 1), "norm_term", "inner").select(
        "com_e_pt_j", "norm_term", "events", "variants")
    return publish(out, data_dir, "term_spelling_variants")


def neutropenia_grade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neutropenia events by reported grade and the grade that the lowest neutrophil count (10^9/L) supports.

    ``grade_diff`` above 0 means that events were graded more severely than the count supports.
    """
    lowest = F.nanvl(F.col("neutmin"), F.lit(None).cast("double"))
    lab = F.when(lowest < 0.5, 4).when(lowest < 1.0, 3).when(lowest < 1.5, 2).when(lowest >= 1.5, 1)
    events = read_extract(spark, data_dir, "adverse_events").where(F.col("aekbn1") == 1)
    # Events per patient first, so that a grade held by most events is spread over many tasks.
    per_patient = events.groupBy(F.col("ctcgr").cast("int").alias("ctcgr"), lab.alias("lab_grade"),
                                 canonical_id("patid").alias("patid")).agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("ctcgr", "lab_grade").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("patients")).withColumn(
        "grade_diff", F.col("ctcgr") - F.col("lab_grade"))


# Reference SQL (DuckDB dialect, extracts registered as views by name), for tests.
_BASE = f"WITH {cohort_population()}, {REACTIONS}"
_SAFETY_N = "SELECT count(*) FROM safety"
_COHORT_N = "SELECT count(*) FROM cohort_pop"

AESI_CATEGORY_PER_EVENT_SQL = f"""SELECT patid, com_e_pt_j, com_e_soc_j, {AESI_CASE} AS aesi,
       CAST({AESI_COUNT} AS INTEGER) AS n_flags FROM adverse_events"""

TERM_REGROUPING_SQL = f"""SELECT com_e_pt_j, com_e_soc_j, {REGROUP_CASE} AS term_grouped,
       {REASSIGN_CASE} AS soc_grouped, count(*) AS n_events FROM adverse_events GROUP BY ALL"""

DRUG_REACTION_FLAGS_SQL = _BASE + f"""
SELECT {", ".join(REACTION_COLUMNS)} FROM reactions"""

ADVERSE_EVENT_LISTING_SQL = _BASE + f"""
SELECT patid, aebegday AS onset_day, {parse_date('aebeg')} AS onset_date, aebeg AS onset_text, com_e_soc_j AS soc,
       com_e_pt_j AS term, soc_grouped, term_grouped, ctcgr AS grade, g3, aesi,
       coalesce(jettr4 = -1, false) AS ended_treatment
FROM reactions WHERE population = 'all'"""

AE_INCIDENCE_COHORT_SQL = _BASE + incidence_sql("cohort", "com_e_soc_j", "com_e_pt_j", _COHORT_N)
AE_INCIDENCE_COHORT_REGROUPED_SQL = _BASE + incidence_sql("cohort", "soc_grouped", "term_grouped", _COHORT_N)
AE_INCIDENCE_ALL_SQL = _BASE + incidence_sql("all", "com_e_soc_j", "com_e_pt_j", _SAFETY_N)
AE_INCIDENCE_ALL_REGROUPED_SQL = _BASE + incidence_sql("all", "soc_grouped", "term_grouped", _SAFETY_N)
STREAMING_AE_INCIDENCE_SQL = _BASE + incidence_sql("all", "com_e_soc_j", "com_e_pt_j", _SAFETY_N, row_order=False)
AESI_INCIDENCE_COHORT_SQL = _BASE + aesi_sql("cohort", _COHORT_N)
AESI_INCIDENCE_ALL_SQL = _BASE + aesi_sql("all", _SAFETY_N)

AE_INCIDENCE_BY_DOSE_GROUP_SQL = f"""WITH {SUBJECT}, {REACTIONS},
groups AS (SELECT patid, trtgrp FROM subject WHERE trtgrp IS NOT NULL),
sizes AS (SELECT trtgrp, count(*) AS n_g FROM groups GROUP BY trtgrp),
per AS (
  SELECT g.trtgrp, r.com_e_soc_j AS soc, r.com_e_pt_j AS term, r.patid, max(CAST(r.g3 AS INTEGER)) AS g3
  FROM reactions r JOIN groups g USING (patid) WHERE r.population = 'cohort' GROUP BY ALL
)
SELECT p.trtgrp, soc, term, count(*) AS n_any, CAST(count(*) AS DOUBLE) * 100.0 / max(s.n_g) AS pct_any,
       CAST(sum(g3) AS BIGINT) AS n_g3, CAST(sum(g3) AS DOUBLE) * 100.0 / max(s.n_g) AS pct_g3
FROM per p JOIN sizes s USING (trtgrp) GROUP BY p.trtgrp, soc, term"""

GRADE_DISTRIBUTION_BY_TERM_SQL = _BASE + """
SELECT soc, term, CAST(worst_grade AS INTEGER) AS worst_grade, count(*) AS patients
FROM (SELECT com_e_soc_j AS soc, com_e_pt_j AS term, patid, max(ctcgr) AS worst_grade FROM reactions
      WHERE population = 'all' GROUP BY ALL)
GROUP BY ALL"""

TIME_TO_FIRST_ADR_SQL = _BASE + """
SELECT patid, count(*) AS n_events, min(aebegday) AS first_day,
       min(com_e_pt_j) FILTER (WHERE aebegday = fd) AS first_term
FROM (SELECT *, min(aebegday) OVER (PARTITION BY patid) AS fd FROM reactions WHERE population = 'all')
GROUP BY patid"""

AE_ONSET_DAY_BY_TERM_SQL = _BASE + """
SELECT com_e_pt_j, count(*) AS events, count(aebegday) AS n_day, median(aebegday) AS median_day,
       min(aebegday) AS min_day, max(aebegday) AS max_day
FROM reactions WHERE population = 'all' GROUP BY com_e_pt_j"""

PATIENT_SAFETY_SUMMARY_SQL = f"""WITH {cohort_population()}, {REACTIONS},
adr AS (SELECT DISTINCT {canonical('patid')} AS patid FROM adverse_events
        WHERE saf = 1 AND aerl = 2 AND aeflg = 1 AND jettr4 = -1),
per AS (
  SELECT patid, count(*) AS n_events, sum(CAST(g3 AS BIGINT)) AS n_g3, count(DISTINCT com_e_pt_j) AS n_terms,
         max(ctcgr) AS worst_grade
  FROM reactions WHERE population = 'all' GROUP BY patid
)
SELECT s.patid, coalesce(p.n_events, 0) AS n_events, CAST(coalesce(p.n_g3, 0) AS BIGINT) AS n_g3,
       coalesce(p.n_terms, 0) AS n_terms, CAST(p.worst_grade AS INTEGER) AS worst_grade,
       s.patid IN (SELECT patid FROM adr) AS stopped
FROM safety s LEFT JOIN per p USING (patid)"""

EXPOSURE_ADJUSTED_EVENT_RATE_SQL = f"""WITH {cohort_population()}, {REACTIONS}, {EXPOSURE},
total AS (SELECT CAST(sum(max_cyc) AS BIGINT) AS cycles FROM exposure WHERE patid IN (SELECT patid FROM safety))
SELECT com_e_pt_j, count(*) AS events, count(DISTINCT patid) AS patients, max(t.cycles) AS exposure_cycles,
       CAST(count(*) AS DOUBLE) * 100.0 / max(t.cycles) AS rate
FROM reactions, total t WHERE population = 'all' GROUP BY com_e_pt_j"""

ADR_DISCONTINUATION_BY_TERM_SQL = f"""WITH stops AS (
  SELECT com_e_soc_j, com_e_pt_j, {canonical('patid')} AS patid FROM adverse_events
  WHERE saf = 1 AND aerl = 2 AND aeflg = 1 AND jettr4 = -1
)
SELECT com_e_soc_j, com_e_pt_j, count(DISTINCT patid) AS patients, count(*) AS events,
       CAST(count(DISTINCT patid) AS DOUBLE) * 100.0 / (SELECT count(DISTINCT patid) FROM stops) AS share
FROM stops GROUP BY ALL"""

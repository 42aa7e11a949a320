"""Cohorts, drug exposure and the per-patient analysis table.

Every join here is on the canonical patient key.  Per-patient aggregation
happens before any join (the dosing records are reduced to one row per
patient first), so the joins only ever see patient-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id, dose_group, parse_date_text
from cohortlens.functions.codes import DOSE_GROUPS
from cohortlens.operators.profile import NUMERIC_STATS, TEXT_STATS, distributions, histograms, profile_tables
from cohortlens.operators.quantiles import exact_quantiles, qcol
from cohortlens.plans.sqlparts import ADR_STOP, EXPOSURE, SUBJECT, canonical, cohort_population, numeric_profile
from cohortlens.plans.sqlparts import text_profile
from cohortlens.sources import materialize, publish, read_extract, read_text_csv, tasks_for

BASELINE_COLUMNS = ("patid", "fstdosen", "fstdosec", "fstdosec2", "fstdate", "enddate", "obsterm", "doses",
                    "dosecyc", "rdi", "prepsa_a", "psaeff2_a", "stopum", "stop_ae", "ttf")
EXPOSURE_COLUMNS = ("max_cyc", "max_dur", "cumdose")


def safety_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical ids of the safety population (saf = 1)."""
    flags = read_extract(spark, data_dir, "safety_flags")
    return flags.where(F.col("saf") == 1).select(canonical_id("patid").alias("patid")).distinct()


def cohort_list_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical ids named in the hand-kept cohort list."""
    return read_extract(spark, data_dir, "cohort_list").select(canonical_id("patid").alias("patid")).distinct()


def population_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety-population patients with an ``in_cohort`` flag: one row per canonical id."""
    cohort = cohort_list_ids(spark, data_dir).withColumn("in_cohort", F.lit(True))
    return (safety_ids(spark, data_dir).join(cohort, "patid", "left")
            .select("patid", F.coalesce("in_cohort", F.lit(False)).alias("in_cohort")))


def cohort_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical ids of the analysis cohort: safety patients on the cohort list."""
    return population_members(spark, data_dir).where("in_cohort").select("patid")


def safety_cohort_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The safety population and the analysis cohort within it, as (population, patid) rows."""
    members = population_members(spark, data_dir)
    pops = F.when(F.col("in_cohort"), F.array(F.lit("safety"), F.lit("cohort"))).otherwise(F.array(F.lit("safety")))
    return members.select(F.explode(pops).alias("population"), "patid")


def exposure_from_doses(dosing: DataFrame, id_col: str = "patid", cycle: str = "jetcycle",
                        dose: str = "jetdosen", skip_nulls: bool = False) -> DataFrame:
    """Per patient: last cycle and the peak running sum of doses in cycle order.

    The running peak differs from the plain sum only after a negative
    correction.  Unless ``skip_nulls``, one missing dose makes it NULL.

    Records move once, to their patient's part; parts are of bounded size.
    There, identical records are first collapsed with a count, so the window by
    patient runs over distinct (cycle, dose) pairs, never over a patient's raw
    copies.  Within a run of ``k`` equal doses ``d`` the running sum peaks at
    the run's end when ``d >= 0`` and at its first copy otherwise.
    """
    keyed = dosing.select(canonical_id(id_col).alias("patid"), F.col(cycle).alias("_cyc"), F.col(dose).alias("_dose"))
    runs = keyed.repartition(tasks_for(dosing), "patid").groupBy("patid", "_cyc", "_dose").agg(F.count(F.lit(1)).alias("_k"))
    w = (Window.partitionBy("patid").orderBy(F.col("_cyc").asc_nulls_last(), F.col("_dose").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, 0))
    run_total = F.col("_dose") * F.col("_k")
    running = runs.withColumn("_run", F.sum(run_total).over(w))
    peak_in_run = F.when(F.col("_dose") >= 0, F.col("_run")).otherwise(F.col("_run") - run_total + F.col("_dose"))
    peak = F.max(peak_in_run)
    if not skip_nulls:
        peak = F.when(F.sum(F.when(F.col("_dose").isNull(), F.col("_k")).otherwise(0)) == 0, peak)
    return running.groupBy("patid").agg(F.max("_cyc").alias("max_cyc"), peak.alias("cumdose"))


def drug_exposure_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last cycle, days on treatment (last minus first dose date) and cumulative dose per patient."""
    doses = exposure_from_doses(read_extract(spark, data_dir, "dosing"))
    flags = read_extract(spark, data_dir, "safety_flags").select(
        canonical_id("patid").alias("patid"),
        F.datediff(parse_date_text("enddate"), parse_date_text("fstdate")).cast("long").alias("max_dur"))
    return doses.join(flags, "patid", "inner").select(
        "patid", F.col("max_cyc").cast("int").alias("max_cyc"), "max_dur", F.col("cumdose").cast("double"))


def _profile_rows(df: DataFrame, kinds: bool) -> DataFrame:
    prof = profile_tables([("t", df)])
    cols = ["variable", *(["kind"] if kinds else []), "n_missing", "complete_rate", *NUMERIC_STATS,
            *(TEXT_STATS if kinds else [])]
    return prof.select(*cols)


def exposure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts, mean, sd and quartiles of each exposure column."""
    return _profile_rows(drug_exposure_per_patient(spark, data_dir).select(*EXPOSURE_COLUMNS), kinds=False)


HISTOGRAM_BINS = 5


def exposure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width bins of last cycle, days on treatment and cumulative dose, with counts."""
    return histograms(drug_exposure_per_patient(spark, data_dir), EXPOSURE_COLUMNS, bins=HISTOGRAM_BINS)


def adr_stop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical ids with a counted, drug-related event that ended treatment."""
    ae = read_extract(spark, data_dir, "adverse_events")
    hit = (F.col("saf") == 1) & (F.col("aerl") == 2) & (F.col("aeflg") == 1) & (F.col("jettr4") == -1)
    return ae.where(hit).select(canonical_id("patid").alias("patid")).distinct()


def adr_discontinuation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who stopped the study drug because of a drug-related event (adr_stop = 1)."""
    return adr_stop_ids(spark, data_dir).select("patid", F.lit(1).alias("adr_stop"))


def subject_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cohort patient with baseline, exposure, first-dose group and ADR discontinuation.

    All tables are joined in the parts in which the exposure comes, so a larger study means more parts and not larger ones.
    """
    tasks = tasks_for(read_extract(spark, data_dir, "dosing"))
    base = read_extract(spark, data_dir, "baseline").select(
        canonical_id("patid").alias("patid"), *BASELINE_COLUMNS[1:])
    members, stopped = (x(spark, data_dir).repartition(tasks, "patid") for x in (cohort_ids, adr_discontinuation_flag))
    cohort = base.repartition(tasks, "patid").join(members, "patid", "left_semi")
    with_exposure = cohort.join(drug_exposure_per_patient(spark, data_dir), "patid", "inner")
    flagged = with_exposure.join(stopped, "patid", "left")
    return flagged.select(*BASELINE_COLUMNS, *EXPOSURE_COLUMNS, dose_group("fstdosen").alias("trtgrp"), "adr_stop")


def subject_table_all_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per treated patient: all baseline columns, exposure, first-dose group and a 0/1 discontinuation flag."""
    base = read_extract(spark, data_dir, "baseline").withColumn("patid", canonical_id("patid"))
    treated = base.join(drug_exposure_per_patient(spark, data_dir), "patid")
    flagged = treated.join(adr_discontinuation_flag(spark, data_dir), "patid", "left")
    return flagged.select(*BASELINE_COLUMNS, "os", "os_csr", *EXPOSURE_COLUMNS, dose_group("fstdosen").alias("trtgrp"),
                          F.coalesce("adr_stop", F.lit(0)).alias("adr_stop"))


def subject_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the subject analysis table."""
    return _profile_rows(materialize(subject_analysis_table(spark, data_dir), data_dir), kinds=True)


def subject_table_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the numeric columns and the four most frequent values of the text columns of the analysis table."""
    return distributions(materialize(subject_analysis_table(spark, data_dir), data_dir), leave_out=["patid"])


PLANNED_DOSE = 25.0
CYCLE_DAYS = 21


def dose_intensity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative dose intensity from the dosing records, in percent of 25 mg/m2 every 21 days, by first-dose group.

    Doses are given in mg, so body surface turns them into mg/m2.  The last
    cycle lasts as long as the others.  Patients without a usable dose,
    duration or body surface count as ``unknown``.
    """
    base = read_extract(spark, data_dir, "baseline").select(
        canonical_id("patid").alias("patid"), dose_group("fstdosen").alias("trtgrp")).where(F.col("trtgrp").isNotNull())
    size = read_extract(spark, data_dir, "body_size").select(canonical_id("patid").alias("patid"), "bsa")
    periods = (F.col("max_dur") + CYCLE_DAYS) / F.lit(float(CYCLE_DAYS))
    planned = F.lit(PLANNED_DOSE) * F.col("bsa") * periods
    usable = (F.col("bsa") > 0) & ~F.isnan("bsa") & (periods > 0)
    patients = (base.join(drug_exposure_per_patient(spark, data_dir), "patid").join(size, "patid", "left")
                .select(F.explode(F.array("trtgrp", F.lit("Overall"))).alias("grp"),
                        F.when(usable, F.col("cumdose") * 100.0 / planned).alias("rdi")))
    stored = materialize(patients, data_dir)
    counts = stored.groupBy("grp").agg(F.count(F.lit(1)).alias("subjects"), F.count("rdi").alias("n"),
                                       F.avg("rdi").alias("mean"), F.min("rdi").alias("min"), F.max("rdi").alias("max"))
    middle = exact_quantiles(stored, ["grp"], "rdi", [0.5], method="scan").select("grp", F.col(qcol(0.5)).alias("median"))
    groups = spark.createDataFrame([(g,) for g in (*DOSE_GROUPS, "Overall")], "grp string")
    subjects, n = (F.coalesce(c, F.lit(0)).cast("long") for c in ("subjects", "n"))
    return groups.join(counts, "grp", "left").join(middle, "grp", "left").select(
        "grp", subjects.alias("subjects"), n.alias("n"), (subjects - n).alias("unknown"), "mean", "median", "min", "max")


def import_cohort_csv(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """The hand-kept cohort list from a CSV file with the column PATID, one row per record.

    ``raw_patid`` is the entry exactly as written; ``patid`` is its canonical
    form, and ``in_safety`` marks patients of the safety population.
    """
    entries = read_text_csv(spark, path).select(F.col("PATID").alias("raw_patid"), canonical_id("PATID").alias("patid"))
    safety = safety_ids(spark, data_dir).withColumn("in_safety", F.lit(True))
    return entries.join(safety, "patid", "left").select(
        "raw_patid", "patid", F.coalesce("in_safety", F.lit(False)).alias("in_safety"))


def exposure_baseline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose dosing records disagree with the cycles or cumulative dose in baseline."""
    exposure = drug_exposure_per_patient(spark, data_dir)
    base = read_extract(spark, data_dir, "baseline").select(canonical_id("patid").alias("patid"), "dosecyc", "doses")
    both = exposure.join(base, "patid", "inner")

    def one_null(a, b):
        return F.col(a).isNull() != F.col(b).isNull()

    differs = (F.coalesce(F.col("max_cyc") != F.col("dosecyc"), F.lit(False))
               | F.coalesce(F.abs(F.col("cumdose") - F.col("doses")) > 0.5, F.lit(False))
               | one_null("max_cyc", "dosecyc") | one_null("cumdose", "doses"))
    mismatches = both.where(differs).select(
        "patid", "max_cyc", "dosecyc", "cumdose", "doses",
        (F.col("max_cyc") - F.col("dosecyc")).alias("cycle_diff"),
        (F.col("cumdose") - F.col("doses")).alias("dose_diff"))
    return publish(mismatches, data_dir, "exposure_baseline_mismatches")


# Reference SQL (DuckDB dialect, extracts registered as views by name), for tests.
SAFETY_COHORT_POPULATION_SQL = f"""WITH {cohort_population()}
SELECT 'safety' AS population, patid FROM safety
UNION ALL SELECT 'cohort' AS population, patid FROM cohort_pop"""

DRUG_EXPOSURE_PER_PATIENT_SQL = f"WITH {EXPOSURE} SELECT patid, max_cyc, max_dur, cumdose FROM exposure"

EXPOSURE_PROFILE_SQL = f"WITH {EXPOSURE} " + " UNION ALL ".join(
    numeric_profile("exposure", c) for c in EXPOSURE_COLUMNS)

EXPOSURE_HISTOGRAMS_SQL = f"""WITH {EXPOSURE},
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, CAST({c} AS DOUBLE) AS value FROM exposure WHERE {c} IS NOT NULL"
    for c in EXPOSURE_COLUMNS) + f"""),
ranges AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM long GROUP BY variable),
binned AS (
  SELECT l.variable, CAST(CASE WHEN r.hi = r.lo THEN 0
              ELSE least(floor((l.value - r.lo) / ((r.hi - r.lo) / {float(HISTOGRAM_BINS)})), {HISTOGRAM_BINS - 1}) END
              AS INTEGER) AS bin
  FROM long l JOIN ranges r USING (variable)
),
counts AS (SELECT variable, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT variable, lo, hi, CAST(unnest(range({HISTOGRAM_BINS})) AS INTEGER) AS bin FROM ranges)
SELECT g.variable, g.bin, g.lo + g.bin * ((g.hi - g.lo) / {float(HISTOGRAM_BINS)}) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / {float(HISTOGRAM_BINS)}) + (g.hi - g.lo) / {float(HISTOGRAM_BINS)} AS upper,
       coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counts c USING (variable, bin)"""

ADR_DISCONTINUATION_FLAG_SQL = f"WITH {ADR_STOP} SELECT patid, adr_stop FROM adr"

SUBJECT_ANALYSIS_TABLE_SQL = f"WITH {SUBJECT} SELECT * FROM subject"

_SUBJECT_TEXT = ("patid", "fstdosec", "fstdosec2", "fstdate", "enddate", "trtgrp")
SUBJECT_TABLE_PROFILE_SQL = f"WITH {SUBJECT} " + " UNION ALL ".join(
    text_profile("subject", c) if c in _SUBJECT_TEXT else numeric_profile("subject", c, kinds=True)
    for c in (*BASELINE_COLUMNS, *EXPOSURE_COLUMNS, "trtgrp", "adr_stop"))

EXPOSURE_BASELINE_RECONCILIATION_SQL = f"""WITH {EXPOSURE},
both_sides AS (
  SELECT e.patid, e.max_cyc, b.dosecyc, e.cumdose, b.doses
  FROM exposure e JOIN baseline b ON {canonical('b.patid')} = e.patid
)
SELECT patid, max_cyc, dosecyc, cumdose, doses, max_cyc - dosecyc AS cycle_diff, cumdose - doses AS dose_diff
FROM both_sides
WHERE coalesce(max_cyc <> dosecyc, false) OR coalesce(abs(cumdose - doses) > 0.5, false)
   OR ((max_cyc IS NULL) <> (dosecyc IS NULL)) OR ((cumdose IS NULL) <> (doses IS NULL))"""

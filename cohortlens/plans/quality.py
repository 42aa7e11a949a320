"""Data management and quality: key registry, orphans, duplicates, dose checks, date text,
profiles, late events, cycle delays and the patient master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id, date_text_outcome, dose_group, parse_date_text
from cohortlens.operators.profile import PROFILE_COLUMNS, profile_tables
from cohortlens.operators.quantiles import exact_quantiles, qcol
from cohortlens.operators.replicate import replicate
from cohortlens.plans.sqlparts import canonical, numeric_profile, text_profile
from cohortlens.plans.sqlparts import dose_group as sql_dose_group
from cohortlens.plans.sqlparts import parse_date as sql_parse_date
from cohortlens.sources import EXTRACTS, extract_columns, materialize, publish, read_extract, stored_table

CYCLE_DAYS = 21


def patient_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical patient id seen in any extract, with the extracts it appears in.

    Each extract contributes (raw key, table bit); identical pairs collapse
    map-side, so the shuffles carry distinct keys, not rows.
    """
    parts = [read_extract(spark, data_dir, t).select(F.col("patid").cast("string").alias("raw"),
                                                     F.lit(1 << i).alias("bits"))
             for i, t in enumerate(EXTRACTS)]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    per_raw = keys.groupBy("raw").agg(F.bit_or("bits").alias("bits"))
    per_id = per_raw.groupBy(canonical_id("raw").alias("patid")).agg(
        F.count(F.lit(1)).alias("raw_forms"), F.bit_or("bits").alias("bits"))
    flags = [((F.col("bits").bitwiseAND(1 << i)) != 0).alias(f"in_{t}") for i, t in enumerate(EXTRACTS)]
    table = per_id.select("patid", *flags, "raw_forms").withColumn("enrolled", F.col("in_safety_flags"))
    return publish(table, data_dir, "patient_key_registry")


def enrolled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "safety_flags").select(canonical_id("patid").alias("patid")).distinct()


def orphan_patient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient references in extracts that match no enrolled patient, with their row counts."""
    parts = [read_extract(spark, data_dir, t).select(F.lit(t).alias("source_table"),
                                                     F.col("patid").cast("string").alias("raw_patid"))
             for t in EXTRACTS if t != "safety_flags"]
    refs = parts[0]
    for p in parts[1:]:
        refs = refs.unionByName(p)
    counted = refs.groupBy("source_table", "raw_patid").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counted.withColumn("patid", canonical_id("raw_patid"))
    orphans = keyed.join(enrolled_ids(spark, data_dir), "patid", "left_anti").select(
        "source_table", "raw_patid", "patid", "rows")
    return publish(orphans, data_dir, "orphan_patient_report")


def row_hash(columns) -> F.Column:
    """SHA-256 of the row's values as JSON (NULL fields kept), in hex."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse-event rows repeated identically (NULL equal to NULL), with their number of copies."""
    ae = read_extract(spark, data_dir, "adverse_events")
    groups = ae.groupBy(*ae.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    report = groups.select("patid", "com_e_pt_j", "aebeg", "copies", row_hash(ae.columns).alias("row_hash"))
    return publish(report, data_dir, "duplicate_event_report")


def dose_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dosing rows that are missing, negative, repeated or leave a cycle gap.

    Reasons, first that applies: null_dose, negative_dose, repeat (all but one
    copy of identical rows), cycle_gap (no row for the previous cycle).  The
    rows that pass are stored as ``dosing_valid``.
    """
    dosing = read_extract(spark, data_dir, "dosing")
    groups = dosing.groupBy("patid", "jetcycle", "jetdosen").agg(F.count(F.lit(1)).alias("copies"))
    prev = groups.select("patid", (F.col("jetcycle") + 1).alias("jetcycle")).distinct().withColumn(
        "_has_prev", F.lit(True))
    checked = groups.join(prev, ["patid", "jetcycle"], "left")
    bad_value = (F.when(F.col("jetdosen").isNull(), F.lit("null_dose"))
                 .when(F.col("jetdosen") < 0, F.lit("negative_dose")))
    gap = (F.col("jetcycle") > 1) & F.col("_has_prev").isNull()
    checked = checked.withColumn("_bad", bad_value).withColumn("_gap", gap)
    value_rows = checked.where(F.col("_bad").isNotNull()).select(
        "patid", "jetcycle", "jetdosen", F.col("_bad").alias("reason"), F.col("copies").alias("_n"))
    good = checked.where(F.col("_bad").isNull())
    repeat_rows = good.select("patid", "jetcycle", "jetdosen", F.lit("repeat").alias("reason"),
                              (F.col("copies") - 1).alias("_n"))
    gap_rows = good.where("_gap").select("patid", "jetcycle", "jetdosen", F.lit("cycle_gap").alias("reason"),
                                         F.lit(1).cast("long").alias("_n"))
    quarantine = replicate(value_rows.unionByName(repeat_rows).unionByName(gap_rows), "_n").drop("_n")
    valid = good.where(~F.col("_gap")).select("patid", "jetcycle", "jetdosen")
    publish(valid, data_dir, "dosing_valid")
    return publish(quarantine, data_dir, "dose_record_quarantine")


def events_after_treatment_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse events whose onset date lies after the patient's last dose date."""
    ae = read_extract(spark, data_dir, "adverse_events").select(
        canonical_id("patid").alias("patid"), "com_e_pt_j", parse_date_text("aebeg").alias("aebeg"))
    ends = read_extract(spark, data_dir, "safety_flags").select(
        canonical_id("patid").alias("patid"), parse_date_text("enddate").alias("enddate"))
    joined = ae.join(ends, "patid", "inner").where(F.col("aebeg") > F.col("enddate"))
    return joined.select("patid", "com_e_pt_j", "aebeg", "enddate",
                         F.datediff("aebeg", "enddate").cast("int").alias("days_after"))


DATE_COLUMNS = (
    ("prior_chemo", ("pchedfdt", "pchedtdt")),
    ("prior_hormone", ("phor2fdt", "phor2tdt")),
    ("study_drug_starts", ("jetfdt",)),
    ("safety_flags", ("fstdate", "enddate")),
    ("baseline", ("fstdate", "enddate")),
    ("adverse_events", ("aebeg",)),
)


def date_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every date column's text parses: valid, partial, malformed, empty or null counts."""
    parts = []
    for table, cols in DATE_COLUMNS:
        df = read_extract(spark, data_dir, table)
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in cols])).alias("_c")
        ).select("table_name", "_c.column_name", "_c.text"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    classified = long.withColumn("_date", parse_date_text("text")).select(
        "table_name", "column_name", date_text_outcome("text", F.col("_date")).alias("outcome"),
        F.year("_date").between(1990, 1999).alias("_in_1990s"))
    return classified.groupBy("table_name", "column_name", "outcome").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when((F.col("outcome") == "valid") & F.col("_in_1990s"), 1).otherwise(0)).cast("long")
        .alias("valid_1990s"))


def raw_table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of every extract."""
    tables = [(t, read_extract(spark, data_dir, t)) for t in EXTRACTS]
    return profile_tables(tables).select(*PROFILE_COLUMNS)


def dose_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle number: patients, records, dose statistics and negative corrections."""
    dosing = read_extract(spark, data_dir, "dosing").select(
        canonical_id("patid").alias("patid"), "jetcycle", "jetdosen")
    stats = dosing.groupBy("jetcycle").agg(
        F.count(F.lit(1)).alias("records"), F.count("jetdosen").alias("n_dose"),
        F.avg("jetdosen").alias("mean_dose"), F.min("jetdosen").alias("min_dose"),
        F.max("jetdosen").alias("max_dose"),
        F.sum(F.when(F.col("jetdosen") < 0, 1).otherwise(0)).cast("long").alias("n_negative"))
    patients = dosing.select("jetcycle", "patid").distinct().groupBy("jetcycle").agg(
        F.count(F.lit(1)).alias("patients"))
    med = exact_quantiles(dosing, ["jetcycle"], "jetdosen", [0.5]).select(
        "jetcycle", F.col(qcol(0.5)).alias("median_dose"))
    out = stats.join(patients, "jetcycle", "left").join(med, "jetcycle", "left")
    return out.select("jetcycle", "patients", "records", "n_dose", "median_dose", "mean_dose", "min_dose",
                      "max_dose", "n_negative")


def study_drug_cycle_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive study-drug cycle starts, and the delay against the 21-day schedule.

    Repeats are removed and each cycle reduced to its earliest start with
    map-side aggregation, so the window by patient sees one row per cycle
    however many copies a patient's rows have.
    """
    starts = read_extract(spark, data_dir, "study_drug_starts").where(F.col("jetcycle").isNotNull()).distinct()
    per_cycle = starts.groupBy("patid", "jetcycle").agg(F.min(parse_date_text("jetfdt")).alias("_start"))
    w = Window.partitionBy("patid").orderBy("jetcycle")
    lagged = (per_cycle.withColumn("_prev_cycle", F.lag("jetcycle").over(w))
              .withColumn("_prev_start", F.lag("_start").over(w)))
    consecutive = lagged.where((F.col("jetcycle") > 1) & (F.col("_prev_cycle") == F.col("jetcycle") - 1))
    gap = F.datediff("_start", "_prev_start").cast("int")
    return consecutive.select("patid", "jetcycle", gap.alias("gap_days"), (gap - CYCLE_DAYS).alias("deviation"))


def cohort_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed patient: how often and in how many forms listed, whether enrolled and in safety."""
    listed = read_extract(spark, data_dir, "cohort_list").select(
        canonical_id("patid").alias("patid"), F.col("patid").alias("raw"))
    per = listed.groupBy("patid", "raw").agg(F.count(F.lit(1)).alias("_n")).groupBy("patid").agg(
        F.sum("_n").cast("long").alias("times_listed"), F.count(F.lit(1)).alias("raw_forms"))
    flags = read_extract(spark, data_dir, "safety_flags").groupBy(canonical_id("patid").alias("patid")).agg(
        F.lit(True).alias("enrolled"), F.max(F.coalesce(F.col("saf") == 1, F.lit(False))).alias("in_safety"))
    out = per.join(flags, "patid", "left").select(
        "patid", "times_listed", "raw_forms", F.coalesce("enrolled", F.lit(False)).alias("enrolled"),
        F.coalesce("in_safety", F.lit(False)).alias("in_safety"))
    return publish(out, data_dir, "cohort_list_reconciliation")


MASTER_COLUMNS = ("patid", "saf", "fstdate", "enddate", "fstdosen", "trtgrp", "in_cohort")


def patient_master_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per canonical id in enrolment or baseline, with cohort membership."""
    enrol = read_extract(spark, data_dir, "safety_flags").select(
        canonical_id("patid").alias("patid"), "saf", "fstdate", "enddate")
    base = read_extract(spark, data_dir, "baseline").select(
        canonical_id("patid").alias("patid"), "fstdosen", dose_group("fstdosen").alias("trtgrp"))
    cohort = read_extract(spark, data_dir, "cohort_list").select(
        canonical_id("patid").alias("patid")).distinct().withColumn("in_cohort", F.lit(True))
    merged = enrol.join(base, "patid", "full").join(cohort, "patid", "left")
    return merged.select("patid", "saf", "fstdate", "enddate", "fstdosen", "trtgrp",
                         F.coalesce("in_cohort", F.lit(False)).alias("in_cohort"))


def merge_by_key(existing: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace rows of ``existing`` with the same key; new keys are added."""
    if existing is None:
        return updates
    kept = existing.select(*updates.columns).join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


def patient_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge enrolment, baseline and cohort membership into the stored patient table by key.

    Each merge reads the latest complete table and stores a new one beside it,
    so an interrupted run loses no patient.  Merging the same inputs again
    stores identical content.
    """
    existing = stored_table(spark, data_dir, "patient_master")
    merged = merge_by_key(existing, patient_master_source(spark, data_dir), "patid")
    return publish(merged.select(*MASTER_COLUMNS), data_dir, "patient_master")


# Reference SQL (DuckDB dialect, extracts registered as views by name), for tests.
PATIENT_KEY_REGISTRY_SQL = "WITH refs AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT CAST(patid AS VARCHAR) AS raw, '{t}' AS tbl FROM {t}" for t in EXTRACTS) + f""")
SELECT {canonical('raw')} AS patid, {", ".join(f"bool_or(tbl = '{t}') AS in_{t}" for t in EXTRACTS)},
       count(DISTINCT raw) AS raw_forms, bool_or(tbl = 'safety_flags') AS enrolled
FROM refs GROUP BY 1"""

ORPHAN_PATIENT_REPORT_SQL = "WITH refs AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(patid AS VARCHAR) AS raw_patid FROM {t}"
    for t in EXTRACTS if t != "safety_flags") + f""")
SELECT source_table, raw_patid, {canonical('raw_patid')} AS patid, count(*) AS rows FROM refs
WHERE {canonical('raw_patid')} NOT IN (SELECT {canonical('patid')} FROM safety_flags)
GROUP BY ALL"""

DOSE_RECORD_VALIDATION_SQL = """WITH g AS (SELECT patid, jetcycle, jetdosen, count(*) AS copies FROM dosing GROUP BY ALL),
prev AS (SELECT DISTINCT patid, jetcycle + 1 AS jetcycle FROM g),
c AS (SELECT g.*, p.patid IS NOT NULL AS has_prev FROM g LEFT JOIN prev p USING (patid, jetcycle)),
out AS (
  SELECT patid, jetcycle, jetdosen, CASE WHEN jetdosen IS NULL THEN 'null_dose' ELSE 'negative_dose' END AS reason,
         copies AS n FROM c WHERE jetdosen IS NULL OR jetdosen < 0
  UNION ALL SELECT patid, jetcycle, jetdosen, 'repeat', copies - 1 FROM c WHERE jetdosen >= 0
  UNION ALL SELECT patid, jetcycle, jetdosen, 'cycle_gap', 1 FROM c
            WHERE jetdosen >= 0 AND jetcycle > 1 AND NOT has_prev
)
SELECT patid, jetcycle, jetdosen, reason FROM (SELECT *, unnest(range(n)) AS i FROM out)"""

EVENTS_AFTER_TREATMENT_END_SQL = f"""WITH ae AS (
  SELECT {canonical('patid')} AS patid, com_e_pt_j, {sql_parse_date('aebeg')} AS aebeg FROM adverse_events
), ends AS (
  SELECT {canonical('patid')} AS patid, {sql_parse_date('enddate')} AS enddate FROM safety_flags
)
SELECT patid, com_e_pt_j, aebeg, enddate, CAST(aebeg - enddate AS INTEGER) AS days_after
FROM ae JOIN ends USING (patid) WHERE aebeg > enddate"""

PATIENT_MASTER_UPSERT_SQL = f"""WITH enrol AS (
  SELECT {canonical('patid')} AS patid, saf, fstdate, enddate FROM safety_flags
), base AS (
  SELECT {canonical('patid')} AS patid, fstdosen, {sql_dose_group('fstdosen')} AS trtgrp FROM baseline
)
SELECT coalesce(e.patid, b.patid) AS patid, e.saf, e.fstdate, e.enddate, b.fstdosen, b.trtgrp,
       coalesce(e.patid, b.patid) IN (SELECT {canonical('patid')} FROM cohort_list) AS in_cohort
FROM enrol e FULL OUTER JOIN base b ON e.patid = b.patid"""


def _outcome_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN length({c}) = 0 THEN 'empty' "
            f"WHEN regexp_full_match({c}, '[0-9]{{8}}') AND (substr({c}, 5, 2) = '99' OR substr({c}, 7, 2) = '99') "
            f"THEN 'partial' WHEN {sql_parse_date(c)} IS NOT NULL THEN 'valid' ELSE 'malformed' END")


DATE_TEXT_QUALITY_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS text FROM {t}"
    for t, cols in DATE_COLUMNS for c in cols) + f""")
SELECT table_name, column_name, {_outcome_sql('text')} AS outcome, count(*) AS rows,
       count(*) FILTER (WHERE {_outcome_sql('text')} = 'valid'
                        AND year({sql_parse_date('text')}) BETWEEN 1990 AND 1999) AS valid_1990s
FROM long GROUP BY ALL"""

RAW_TABLE_PROFILES_SQL = " UNION ALL ".join(
    (text_profile(t, c, table=t) if ty == "string" else numeric_profile(t, c, table=t, kinds=True))
    for t in EXTRACTS for c, ty in extract_columns(t))

DOSE_BY_CYCLE_SQL = f"""SELECT jetcycle, count(DISTINCT {canonical('patid')}) AS patients, count(*) AS records,
       count(jetdosen) AS n_dose, median(jetdosen) AS median_dose, avg(jetdosen) AS mean_dose,
       min(jetdosen) AS min_dose, max(jetdosen) AS max_dose, count(*) FILTER (WHERE jetdosen < 0) AS n_negative
FROM dosing GROUP BY jetcycle"""

STUDY_DRUG_CYCLE_DELAYS_SQL = f"""WITH s AS (SELECT DISTINCT * FROM study_drug_starts WHERE jetcycle IS NOT NULL),
c AS (SELECT patid, jetcycle, min({sql_parse_date('jetfdt')}) AS st FROM s GROUP BY ALL),
l AS (SELECT *, lag(jetcycle) OVER w AS pc, lag(st) OVER w AS ps FROM c
      WINDOW w AS (PARTITION BY patid ORDER BY jetcycle))
SELECT patid, jetcycle, CAST(st - ps AS INTEGER) AS gap_days, CAST(st - ps - 21 AS INTEGER) AS deviation
FROM l WHERE jetcycle > 1 AND pc = jetcycle - 1"""

COHORT_LIST_RECONCILIATION_SQL = f"""WITH listed AS (SELECT {canonical('patid')} AS patid, patid AS raw FROM cohort_list),
flags AS (SELECT {canonical('patid')} AS patid, bool_or(coalesce(saf = 1, false)) AS in_safety
          FROM safety_flags GROUP BY 1)
SELECT l.patid, count(*) AS times_listed, count(DISTINCT raw) AS raw_forms,
       bool_or(f.patid IS NOT NULL) AS enrolled, coalesce(bool_or(f.in_safety), false) AS in_safety
FROM listed l LEFT JOIN flags f USING (patid) GROUP BY l.patid"""

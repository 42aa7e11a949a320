"""Medical review: everything dated about one patient, and the running study's safety by half-year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id, half_year, hormone_drug, parse_date_text, possible_days
from cohortlens.functions.codes import CHEMO_DRUG
from cohortlens.plans.cohorts import safety_ids
from cohortlens.plans.quality import DATE_COLUMNS
from cohortlens.plans.safety import population_events
from cohortlens.sources import materialize, parts_by_patient, publish, read_extract

TIMELINE_ORDER = ("date_from", "date_to", "source", "detail", "grade", "date_text")


def _dated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row and date column of every extract, with what the date belongs to."""
    details = {"prior_chemo": F.lit(CHEMO_DRUG), "prior_hormone": hormone_drug("phor2"),
               "study_drug_starts": F.col("jetcycle").cast("string"), "adverse_events": F.col("com_e_pt_j")}
    grades = {"adverse_events": F.col("ctcgr")}
    return reduce(DataFrame.unionByName, [
        read_extract(spark, data_dir, table).select(
            canonical_id("patid").alias("patid"), details.get(table, F.lit(None)).cast("string").alias("detail"),
            grades.get(table, F.lit(None)).cast("int").alias("grade"),
            F.inline(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source"), F.col(c).alias("date_text")) for c in columns])))
        for table, columns in DATE_COLUMNS])


def in_order_of_time(entries: DataFrame) -> DataFrame:
    """Dated entries numbered per patient, equal ones as one row with their number as ``copies``.

    Entries move once, to the others of their patient; there they are counted
    and put in order.
    """
    counted = parts_by_patient(entries).groupBy(*entries.columns).agg(F.count(F.lit(1)).alias("copies"))
    first, last = possible_days("date_text")
    in_order = Window.partitionBy("patid").orderBy(*[F.asc_nulls_last(c) for c in TIMELINE_ORDER])
    return counted.withColumns({"date_from": first, "date_to": last}).select(
        "patid", F.row_number().over(in_order).cast("long").alias("seq"), "date_from", "date_to", "source", "detail",
        "grade", "date_text", "copies")


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's dated records from all extracts in order of time, stored as a table.

    Partly known dates stand for all the days they can mean, and unreadable
    ones come last, so no record is lost.  Equal records are one row with their
    number as ``copies``; they are counted before anything is sorted, so a
    patient's sort is bounded by the distinct records, not by repeats.
    """
    return publish(in_order_of_time(_dated_entries(spark, data_dir)), data_dir, "patient_timeline")


def periodic_safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-related events per half-year and regrouped term, in the period and in total up to its end.

    Totals count a patient once, in the first period with an event of the term,
    and stand beside the patients treated by then.  Events without a readable
    onset have rows without a period or totals, so all events are accounted for.
    """
    events = population_events(spark, data_dir, "all").select(
        "patid", F.col("term_grouped").alias("term"), half_year(parse_date_text("aebeg")).alias("period_start"), "g3")
    per_patient = events.groupBy("patid", "term", "period_start").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("g3").alias("n_g3"))
    is_first = F.min("period_start").over(Window.partitionBy("patid", "term")) == F.col("period_start")
    cells = materialize(per_patient.withColumn("is_first", is_first).groupBy("period_start", "term").agg(
        F.sum("events").alias("events"), F.sum("n_g3").alias("n_g3"), F.count(F.lit(1)).alias("patients"),
        F.count_if("is_first").alias("first_time")), data_dir)

    starts = (read_extract(spark, data_dir, "safety_flags")
              .groupBy(canonical_id("patid").alias("patid")).agg(F.min(parse_date_text("fstdate")).alias("start"))
              .join(safety_ids(spark, data_dir), "patid", "left_semi"))
    # Periods with events but without new patients need a row too; there are no more rows than half-years.
    periods = (starts.select(half_year("start").alias("period"), F.lit(1).alias("started"))
               .unionByName(cells.select(F.col("period_start").alias("period"), F.lit(0).alias("started")))
               .where(F.col("period").isNotNull()).groupBy("period").agg(F.sum("started").alias("started")))
    treated = periods.select("period", F.sum("started").over(Window.orderBy("period")).alias("treated_total"))

    so_far = Window.partitionBy("term").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.col("period_start").isNotNull()

    def total(column: str) -> F.Column:
        return F.when(dated, F.sum(F.when(dated, F.col(column))).over(so_far))

    report = cells.withColumns({"events_total": total("events"), "patients_total": total("first_time")}).join(
        treated, F.col("period_start") == F.col("period"), "left")
    return publish(report.select("period_start", "term", "events", "n_g3", "patients", "events_total", "patients_total",
                                 "treated_total"), data_dir, "periodic_safety_report")

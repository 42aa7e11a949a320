"""When drug-related reactions begin, which occur together, and how the dose groups compare.

All jobs count patients, not reports.  Events are reduced to one row per
patient and day, term or outcome before anything is joined or counted, so a
patient with very many reports costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id, parse_date_text
from cohortlens.functions.codes import AESI_CATEGORIES, HIGH_DOSE_GROUP, LOW_DOSE_GROUP
from cohortlens.operators.asof import asof_join
from cohortlens.operators.cox import wald
from cohortlens.operators.logistic import fit_logistic
from cohortlens.operators.survival import Z95
from cohortlens.plans.cohorts import safety_ids, subject_analysis_table, subject_table_all_patients
from cohortlens.plans.safety import population_events
from cohortlens.plans.survival import ADJUSTED_COVARIATES, prior_episode_counts
from cohortlens.sources import materialize, publish, read_extract, tasks_for


def start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``patid``, ``jetcycle`` and ``start`` of every record of a cycle's start; unreadable dates are NULL."""
    return read_extract(spark, data_dir, "study_drug_starts").select(
        canonical_id("patid").alias("patid"), "jetcycle", parse_date_text("jetfdt").alias("start"))


def cycle_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``patid``, ``jetcycle`` and ``start``: each patient's earliest readable start date of each cycle."""
    return (start_records(spark, data_dir).where(F.col("jetcycle").isNotNull() & F.col("start").isNotNull())
            .groupBy("patid", "jetcycle").agg(F.min("start").alias("start")))


def adr_onset_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose drug-related events, any and severe, began in each treatment cycle, of those treated in it.

    An event belongs to the latest cycle that started on or before its onset.
    The row with a NULL cycle holds events without a readable onset or an
    earlier start, so the events add up to all events.
    """
    members = safety_ids(spark, data_dir)
    starts = cycle_starts(spark, data_dir).join(members, "patid", "left_semi")
    events = population_events(spark, data_dir, "all").select("patid", parse_date_text("aebeg").alias("onset"), "g3")
    days = events.groupBy("patid", "onset").agg(
        F.count(F.lit(1)).alias("events"), F.max("g3").alias("g3"))
    placed = asof_join(days, starts, ["patid"], "onset", "start", ["jetcycle"])
    per_patient = placed.groupBy("jetcycle", "patid").agg(F.sum("events").alias("events"), F.max("g3").alias("g3"))
    found = per_patient.groupBy(F.col("jetcycle").alias("cycle")).agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("n_any"), F.count_if("g3").alias("n_g3"))
    no_cycle = spark.createDataFrame([(None, None)], "jetcycle int, treated long")
    cycles = starts.groupBy("jetcycle").agg(F.count(F.lit(1)).alias("treated")).unionByName(no_cycle)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("events", "n_any", "n_g3")]
    table = cycles.join(found, F.col("jetcycle").eqNullSafe(F.col("cycle")), "left").select("jetcycle", "treated", *counts)
    return table.select("*", (F.col("n_any") * 100.0 / F.col("treated")).alias("pct_any"),
                        (F.col("n_g3") * 100.0 / F.col("treated")).alias("pct_g3"))


CYCLE_DAYS = 21


def _cycle_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each started cycle of the safety population: ``continued``, its dose and the next one's, and the next one's delay.

    Starts and doses are stacked and move once, to the other records of their
    patient; the next cycle is then the next row.
    """
    starts = start_records(spark, data_dir).withColumn("listed", F.lit(True))
    doses = read_extract(spark, data_dir, "dosing").where((F.col("jetdosen") > 0) & ~F.isnan("jetdosen")).select(
        canonical_id("patid").alias("patid"), "jetcycle", F.col("jetdosen").alias("dose"))
    records = starts.unionByName(doses, allowMissingColumns=True).where(F.col("jetcycle").isNotNull())
    tasks = tasks_for(read_extract(spark, data_dir, "study_drug_starts"))
    cycles = (records.repartition(tasks, "patid")
              .join(safety_ids(spark, data_dir).repartition(tasks, "patid"), "patid")
              .groupBy("patid", "jetcycle").agg(F.min("start").alias("start"), F.max("dose").alias("dose"),
                                                F.max("listed").alias("listed")))
    in_order = Window.partitionBy("patid").orderBy("jetcycle")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def following(column: str) -> F.Column:
        return F.when(F.lead("jetcycle").over(in_order) - 1 == F.col("jetcycle"), F.lead(column).over(in_order))

    last_cycle = F.max(F.when(F.col("listed"), F.col("jetcycle"))).over(whole)
    return cycles.select(
        "patid", "jetcycle", "start", (last_cycle > F.col("jetcycle")).alias("continued"), "dose",
        following("dose").alias("next_dose"), (F.datediff(following("start"), "start") - CYCLE_DAYS).alias("delay")).where(
        F.col("start").isNotNull())


def treatment_after_severe_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How treatment went on after cycles with a severe drug-related reaction, per term and for any, and after all others.

    A reaction counts for the cycle in which it began, if within 21 days of the
    cycle's start.  A dose counts as reduced if the next cycle's is lower.
    """
    cycles = materialize(_cycle_outcomes(spark, data_dir), data_dir)
    severe = population_events(spark, data_dir, "all").where("g3").select(
        "patid", parse_date_text("aebeg").alias("onset"), F.col("term_grouped").alias("term")).distinct()
    placed = asof_join(severe, cycles, ["patid"], "onset", "start", ["jetcycle", "start"])
    # One row per cycle with all its terms, NULL among them, so cycles are joined once.
    hit = placed.where(F.datediff("onset", "start") < CYCLE_DAYS).groupBy("patid", "jetcycle").agg(
        F.collect_set(F.struct(F.lit("term").alias("kind"), "term")).alias("terms"))

    def one(kind: str) -> F.Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("term")))

    sets = cycles.join(hit, ["patid", "jetcycle"], "left").select(
        F.inline(F.coalesce(F.concat(one("any"), "terms"), one("none"))), *cycles.columns)
    both_doses = F.col("dose").isNotNull() & F.col("next_dose").isNotNull()
    found = sets.groupBy("kind", "term").agg(
        F.count(F.lit(1)).alias("cycles"), F.count_if("continued").alias("continued"), F.count_if(both_doses).alias("n_dose"),
        F.count_if(F.col("next_dose") < F.col("dose")).alias("n_reduced"), F.avg("delay").alias("mean_delay"))
    always = spark.createDataFrame([("any",), ("none",)], "kind string").join(found.where("kind <> 'term'"), "kind", "left")
    table = found.where("kind = 'term'").unionByName(always.fillna(0, ["cycles", "continued", "n_dose", "n_reduced"]))
    return table.select("kind", "term", "cycles", "continued",
                        F.try_divide(F.col("continued") * 100.0, F.col("cycles").cast("double")).alias("pct_continued"),
                        "n_dose", "n_reduced", "mean_delay")


def adr_term_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of regrouped terms that the same patients have, with how often chance would bring them together.

    ``lift`` above 1 means more often than chance.  Patients with the same set
    of terms are counted first, so pairs are written out once per distinct set;
    a set is bounded by the vocabulary of terms.
    """
    events = population_events(spark, data_dir, "all").where(F.col("term_grouped").isNotNull())
    terms = events.groupBy("patid").agg(F.array_sort(F.collect_set("term_grouped")).alias("terms"))
    sets = materialize(terms.groupBy("terms").agg(F.count(F.lit(1)).alias("patients")), data_dir)
    single = sets.select(F.explode("terms").alias("term"), "patients").groupBy("term").agg(F.sum("patients").alias("n"))
    later = F.transform("terms", lambda a, i: F.transform(
        F.slice("terms", i + 2, F.size("terms")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))))
    both = (sets.select(F.explode(F.flatten(later)).alias("pair"), "patients")
            .groupBy("pair.term_a", "pair.term_b").agg(F.sum("patients").alias("n_both")))
    expected = F.col("n_a") * F.col("n_b") / safety_ids(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    return (both.join(single.select(F.col("term").alias("term_a"), F.col("n").alias("n_a")), "term_a")
            .join(single.select(F.col("term").alias("term_b"), F.col("n").alias("n_b")), "term_b")
            .select("term_a", "term_b", "n_a", "n_b", "n_both", expected.alias("expected"))
            .withColumn("lift", F.col("n_both") / F.col("expected")))


OUTCOMES = ("any", "g3", *AESI_CATEGORIES, "no category", "stopped")


def safety_comparison_by_dose_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of patients with each drug-related outcome in the two first-dose groups, and their difference.

    The difference, high minus low in percentage points, comes with its 95%
    limits.  All outcomes appear, also those that no patient has.
    """
    subjects = materialize(subject_analysis_table(spark, data_dir).where(F.col("trtgrp").isNotNull())
                           .select("patid", "trtgrp", "adr_stop"), data_dir)
    events = population_events(spark, data_dir, "cohort").select(
        "patid", F.explode(F.array_compact(F.array(
            F.lit("any"), F.when(F.col("g3"), "g3"), F.coalesce("aesi", F.lit("no category"))))).alias("outcome"))
    outcomes = (events.distinct().join(subjects.select("patid", "trtgrp"), "patid")
                .unionByName(subjects.where("adr_stop = 1").select("patid", F.lit("stopped").alias("outcome"), "trtgrp")))
    low, high = (F.count_if(F.col("trtgrp") == g) for g in (LOW_DOSE_GROUP, HIGH_DOSE_GROUP))
    counts = outcomes.groupBy("outcome").agg(low.alias("n_low"), high.alias("n_high"))
    sizes = subjects.agg(low, high).first()
    n_low, n_high = (F.lit(n or None).cast("double") for n in sizes)
    table = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string").join(counts, "outcome", "left").fillna(0)
    error = F.sqrt(F.col("pct_low") * (100 - F.col("pct_low")) / n_low + F.col("pct_high") * (100 - F.col("pct_high")) / n_high)
    return (table.select("outcome", "n_low", "n_high", (F.col("n_low") * 100.0 / n_low).alias("pct_low"),
                         (F.col("n_high") * 100.0 / n_high).alias("pct_high"))
            .withColumn("diff", F.col("pct_high") - F.col("pct_low"))
            .withColumns({"lower": F.col("diff") - Z95 * error, "upper": F.col("diff") + Z95 * error}))


PREDICTED_RISKS = "febrile_neutropenia_predictions"


def febrile_neutropenia_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of drug-related febrile neutropenia for first dose, baseline PSA and prior treatments.

    Each patient's predicted risk is stored as the table PREDICTED_RISKS; it is
    NULL, like the estimates, where the data allow no unique fit.  Patients
    without a dose group or a positive PSA value are left out.
    """
    cases = read_extract(spark, data_dir, "adverse_events").where("aerl = 2 and aeflg = 1 and aekbn2 = 1").select(
        canonical_id("patid").alias("patid"), F.lit(True).alias("is_case")).distinct()
    known = F.col("trtgrp").isNotNull() & (F.col("prepsa_a") > 0) & (F.col("prepsa_a") < float("inf"))
    patients = (subject_table_all_patients(spark, data_dir).where(known)
                .join(safety_ids(spark, data_dir), "patid", "left_semi")
                .join(prior_episode_counts(spark, data_dir), "patid", "left").join(cases, "patid", "left")
                .select("patid", F.coalesce("is_case", F.lit(False)).alias("is_case"),
                        (F.col("trtgrp") == HIGH_DOSE_GROUP).cast("double").alias("high_dose"),
                        F.log("prepsa_a").alias("log_psa"), F.coalesce("prior_episodes", F.lit(0)).alias("prior_episodes")))
    stored = materialize(patients, data_dir)
    fit = fit_logistic(stored, ADJUSTED_COVARIATES, "is_case")
    risk = fit.risk() if fit else F.lit(None).cast("double")
    publish(stored.select("*", risk.alias("risk")), data_dir, PREDICTED_RISKS)
    n, found = stored.agg(F.count(F.lit(1)), F.count_if("is_case")).first()
    names = ("intercept", *ADJUSTED_COVARIATES)
    estimates = [wald(*x) for x in zip(fit.coef, fit.se)] if fit else [{}] * len(names)
    statistics = {"coef": "coef", "hr": "odds_ratio", "se": "se", "lower": "lower", "upper": "upper", "p_value": "p_value"}
    return spark.createDataFrame(
        [(name, n, found, *map(x.get, statistics)) for name, x in zip(names, estimates)],
        f"covariate string, n long, cases long, {', '.join(f'{c} double' for c in statistics.values())}")

"""Overall survival: analysis rows, Kaplan-Meier curves, life and risk tables, median, Cox model.

The follow-up worksheet defines the survival population (exact repeats
included); covariates come from baseline by a left join on the canonical key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id, dose_group
from cohortlens.functions.codes import HIGH_DOSE_GROUP, LOW_DOSE_GROUP, STUDY_DRUG
from cohortlens.operators.cox import fit_binary_cox, fit_cox, risk_sets, standardized, wald
from cohortlens.operators.survival import (
    CURVE_COLUMNS,
    counts_by_time,
    curve_of_counts,
    curve_points,
    km_curve,
    life_table,
    median_times,
    risk_table,
    usable,
)
from cohortlens.plans.cohorts import subject_table_all_patients
from cohortlens.plans.pathways import drug_sequences, therapy_episodes
from cohortlens.plans.sqlparts import canonical
from cohortlens.plans.sqlparts import dose_group as sql_dose_group
from cohortlens.sources import read_extract
from cohortlens.sources.sinks import materialize

RISK_STEP_MONTHS = 6.0


def follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per worksheet row: canonical key, time in months, censoring and event."""
    censored = F.col("censored").cast("int")
    return read_extract(spark, data_dir, "survival").select(
        canonical_id("patid").alias("patid"),
        F.nanvl(F.col("os_4l_cabz"), F.lit(None).cast("double")).alias("time"),
        censored.alias("censored"), (F.lit(1) - censored).cast("int").alias("event"))


def survival_analysis_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per worksheet row: canonical key, time in months, censoring, event, dose covariates."""
    base = read_extract(spark, data_dir, "baseline").select(canonical_id("patid").alias("patid"), "fstdosen")
    return follow_up(spark, data_dir).join(base, "patid", "left").select(
        "patid", "time", "censored", "event", "fstdosen", dose_group("fstdosen").alias("trtgrp"))


def kaplan_meier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit survival with Greenwood error and 95% limits at every distinct time."""
    counts = materialize(counts_by_time(follow_up(spark, data_dir)), data_dir)
    return curve_of_counts(counts).select(*CURVE_COLUMNS)


def survival_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curve at times with at least one death."""
    return life_table(kaplan_meier_curve(spark, data_dir))


def survival_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients at risk every six months, and deaths before each time."""
    return risk_table(follow_up(spark, data_dir), step=RISK_STEP_MONTHS)


def survival_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step segments of the curve with band and censoring marks, ready to plot."""
    return curve_points(materialize(kaplan_meier_curve(spark, data_dir), data_dir))


def median_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival with 95% limits, and the numbers of rows and deaths behind it."""
    rows = usable(follow_up(spark, data_dir))
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(F.col("event") == 1, 1).otherwise(0)).cast("long").alias("events"))
    med = median_times(km_curve(rows))
    return _beside(counts, med)


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place the columns of two one-row aggregates side by side (scalar subqueries, no join)."""
    return left.select(*left.columns, *[right.select(c).scalar().alias(c) for c in right.columns])


def kaplan_meier_by_dose_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate curves per first-dose group, each row carrying its group's median."""
    rows = survival_analysis_input(spark, data_dir).where(F.col("trtgrp").isNotNull())
    curves = km_curve(rows, by=["trtgrp"])
    medians = median_times(curves, by=["trtgrp"]).select("trtgrp", "median")
    return curves.join(medians, "trtgrp", "left").select("trtgrp", *CURVE_COLUMNS, "median")


def cox_hazard_ratio_dose_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratio of death, higher versus lower first-dose group, from a Cox fit (Breslow ties).

    The per-time risk-set table is checkpointed to the cluster's checkpoint
    folder before the Newton iterations, so each iteration reads that small
    table instead of recomputing the join.
    """
    rows = usable(survival_analysis_input(spark, data_dir).where(F.col("trtgrp").isNotNull())).withColumn(
        "x", F.when(F.col("trtgrp") == HIGH_DOSE_GROUP, 1).when(F.col("trtgrp") == LOW_DOSE_GROUP, 0))
    table = materialize(risk_sets(rows), data_dir)
    fit = fit_binary_cox(table)
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(F.col("event") == 1, 1).otherwise(0)).cast("long").alias("events"))
    return counts.select("n", "events", *[F.lit(fit[c]).cast("double").alias(c)
                                          for c in ("coef", "hr", "se", "lower", "upper", "z", "p_value")])


def survival_by_prior_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival with 95% limits by the drugs that patients had before the study drug, such as Dox>Abi.

    Patients without earlier drugs are in the group ``none``.  Every sequence
    has its row, however few patients share it.
    """
    episodes = therapy_episodes(spark, data_dir).distinct().withColumn("patid", canonical_id("patid"))
    start = F.array_position("drugs", STUDY_DRUG)
    before = F.when(start > 0, F.slice("drugs", 1, (start - 1).cast("int"))).otherwise(F.col("drugs"))
    prior = drug_sequences(episodes).select("patid", F.array_join(before, ">").alias("prior"))
    rows = materialize(usable(follow_up(spark, data_dir)).join(prior, "patid", "left").select(
        F.coalesce(F.nullif("prior", F.lit("")), F.lit("none")).alias("prior"), "time", "event"), data_dir)
    counts = rows.groupBy("prior").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event") == 1).alias("events"))
    return counts.join(median_times(km_curve(rows, by=["prior"]), by=["prior"]), "prior").select(
        "prior", "n", "events", "median", "lower_limit", "upper_limit")


STOP_CAUSES = {"adverse event": "by_ae", "other": "by_other"}


def discontinuation_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative incidence of stopping treatment by an adverse event or for another reason, by first-dose group.

    The causes compete: who stops by one can't stop by the other, so each
    cause's incidence counts only patients still on treatment (Aalen-Johansen).
    At every time the share on treatment and both incidences add up to 1.
    Patients are reduced to one row per group and day before the scan.
    """
    ttf = F.nanvl("ttf", F.lit(None).cast("double"))
    rows = subject_table_all_patients(spark, data_dir).select("trtgrp", ttf.alias("time"), "stopum", "stop_ae").dropna()
    by_ae = F.col("stop_ae") == 1
    days = rows.groupBy("trtgrp", "time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(by_ae).alias("by_ae"), F.count_if(~by_ae & (F.col("stopum") == 1)).alias("by_other"))
    group = Window.partitionBy("trtgrp")
    upward = group.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    risk = days.withColumn("n_risk", F.sum("n").over(group.orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)))
    stays = 1 - (F.col("by_ae") + F.col("by_other")) / F.col("n_risk")
    curve = (risk.withColumn("on_treatment", F.product(stays).over(upward))
             .withColumn("before", F.coalesce(F.lag("on_treatment").over(group.orderBy("time")), F.lit(1.0))))
    causes = F.array(*[F.struct(
        F.lit(cause).alias("cause"), F.col(n).alias("n_event"),
        F.sum(F.col(n) / F.col("n_risk") * F.col("before")).over(upward).alias("cum_inc")) for cause, n in STOP_CAUSES.items()])
    return (curve.withColumn("causes", causes).where("by_ae + by_other > 0")
            .select("trtgrp", "time", "n_risk", "on_treatment", F.inline("causes"))
            .select("trtgrp", "time", "cause", "n_risk", "n_event", "on_treatment", "cum_inc"))


ADJUSTED_COVARIATES = ("high_dose", "log_psa", "prior_episodes")


def prior_episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior chemotherapy and hormone episodes per canonical id; a repeated record counts once."""
    feeds = [read_extract(spark, data_dir, name).distinct().select(canonical_id("patid").alias("patid"))
             for name in ("prior_chemo", "prior_hormone")]
    return feeds[0].unionByName(feeds[1]).groupBy("patid").agg(F.count(F.lit(1)).alias("prior_episodes"))


def cox_adjusted_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratio of death for the higher first dose, adjusted for baseline PSA and prior treatments.

    A difference between the dose groups may come from sicker patients getting
    the lower dose; the adjusted ratio compares patients of equal PSA and
    history.  Patients without a positive PSA value are left out.
    """
    base = read_extract(spark, data_dir, "baseline").select(
        canonical_id("patid").alias("patid"), dose_group("fstdosen").alias("trtgrp"), "prepsa_a")
    known = base.where(F.col("trtgrp").isNotNull() & (F.col("prepsa_a") > 0) & ~F.isnan("prepsa_a"))
    rows = (usable(follow_up(spark, data_dir)).join(known, "patid")
            .join(prior_episode_counts(spark, data_dir), "patid", "left")
            .select("time", "event", (F.col("trtgrp") == HIGH_DOSE_GROUP).cast("double").alias("high_dose"),
                    F.log("prepsa_a").alias("log_psa"), F.coalesce("prior_episodes", F.lit(0)).alias("prior_episodes")))
    stored = materialize(rows, data_dir)
    n, events = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("event") == 1, 1)), F.lit(0))).first()
    scaled, scales = standardized(stored, ADJUSTED_COVARIATES)
    fit = fit_cox(scaled, scales, events)
    statistics = ("coef", "hr", "se", "lower", "upper", "z", "p_value")
    found = [wald(*x) for x in fit] if fit else [dict.fromkeys(statistics)] * len(ADJUSTED_COVARIATES)
    return spark.createDataFrame(
        [(name, n, events, *(x[c] for c in statistics)) for name, x in zip(ADJUSTED_COVARIATES, found)],
        f"covariate string, n long, events long, {', '.join(f'{c} double' for c in statistics)}")


# Reference SQL (DuckDB dialect, extracts registered as views by name), for tests.
_INPUT = f"""
inp AS (
  SELECT {canonical('s.patid')} AS patid, CASE WHEN isnan(s.os_4l_cabz) THEN NULL ELSE s.os_4l_cabz END AS time,
         CAST(s.censored AS INTEGER) AS censored, CAST(1 - s.censored AS INTEGER) AS event, b.fstdosen,
         {sql_dose_group('b.fstdosen')} AS trtgrp
  FROM survival s LEFT JOIN baseline b ON {canonical('b.patid')} = {canonical('s.patid')}
),
usable AS (SELECT * FROM inp WHERE time IS NOT NULL AND event IS NOT NULL)"""


def _curve_sql(by: str = "") -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return f""",
per_time AS (
  SELECT {keys}CAST(time AS DOUBLE) AS time, count(*) AS n_at,
         CAST(sum(CASE WHEN event = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_event,
         CAST(sum(CASE WHEN event = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_censor
  FROM usable GROUP BY ALL
),
risk AS (
  SELECT *, CAST(sum(n_at) OVER ({part} ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS BIGINT) AS n_risk
  FROM per_time
),
terms AS (
  SELECT *, 1.0 - CAST(n_event AS DOUBLE) / n_risk AS factor,
         CASE WHEN n_event = 0 THEN 0.0 WHEN n_risk = n_event THEN NULL
              ELSE CAST(n_event AS DOUBLE) / (CAST(n_risk AS DOUBLE) * (n_risk - n_event)) END AS gw
  FROM risk
),
steps AS (
  SELECT {keys}time, n_risk, n_event, n_censor,
         product(factor) OVER ({part} ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS surv,
         sum(gw) OVER ({part} ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM terms
),
curve AS (
  SELECT {keys}time, n_risk, n_event, n_censor, surv,
         CASE WHEN surv > 0 THEN surv * sqrt(g) END AS std_err,
         CASE WHEN surv > 0 THEN surv * exp(-1.959964 * sqrt(g)) END AS lower,
         CASE WHEN surv > 0 THEN least(1.0, surv * exp(1.959964 * sqrt(g))) END AS upper
  FROM steps
)"""


def _median_sql(col: str) -> str:
    t1 = f"min(time) FILTER (WHERE {col} <= 0.5 + 1.5e-8)"
    s1 = f"max({col}) FILTER (WHERE {col} <= 0.5 + 1.5e-8)"
    t2 = f"min(time) FILTER (WHERE {col} < 0.5 - 1.5e-8)"
    return (f"CASE WHEN {t1} IS NULL THEN NULL WHEN abs({s1} - 0.5) <= 1.5e-8 "
            f"THEN coalesce(({t1} + {t2}) / 2.0, {t1}) ELSE {t1} END")


SURVIVAL_ANALYSIS_INPUT_SQL = f"WITH {_INPUT} SELECT patid, time, censored, event, fstdosen, trtgrp FROM inp"

KAPLAN_MEIER_CURVE_SQL = f"WITH {_INPUT}{_curve_sql()} SELECT * FROM curve"

SURVIVAL_LIFE_TABLE_SQL = (f"WITH {_INPUT}{_curve_sql()} SELECT time, n_risk, n_event, surv, std_err, lower, upper "
                           "FROM curve WHERE n_event > 0")

SURVIVAL_RISK_TABLE_SQL = f"""WITH {_INPUT},
breaks AS (
  SELECT unnest(generate_series(0, CAST(floor((SELECT max(time) FROM usable) / 6.0) AS BIGINT))) AS k
)
SELECT CAST(k * 6.0 AS DOUBLE) AS break_time,
       (SELECT count(*) FROM usable WHERE time >= k * 6.0) AS n_risk,
       (SELECT count(*) FROM usable WHERE event = 1 AND time < k * 6.0) AS n_event_before
FROM breaks"""

SURVIVAL_CURVE_POINTS_SQL = f"""WITH {_INPUT}{_curve_sql()},
pts AS (
  SELECT time AS t_from, surv, lower, upper, n_censor AS n_censor_mark FROM curve
  UNION ALL
  SELECT 0.0, 1.0, 1.0, 1.0, 0 WHERE NOT EXISTS (SELECT 1 FROM curve WHERE time = 0)
)
SELECT t_from, lead(t_from) OVER (ORDER BY t_from) AS t_to, surv, lower, upper, n_censor_mark FROM pts"""

MEDIAN_SURVIVAL_SQL = f"""WITH {_INPUT}{_curve_sql()}
SELECT (SELECT count(*) FROM usable) AS n,
       (SELECT CAST(sum(CASE WHEN event = 1 THEN 1 ELSE 0 END) AS BIGINT) FROM usable) AS events,
       {_median_sql('surv')} AS median, {_median_sql('lower')} AS lower_limit, {_median_sql('upper')} AS upper_limit
FROM curve"""

KAPLAN_MEIER_BY_DOSE_GROUP_SQL = (
    _INPUT.replace("usable AS (SELECT * FROM inp WHERE time IS NOT NULL AND event IS NOT NULL)",
                   "usable AS (SELECT * FROM inp WHERE time IS NOT NULL AND event IS NOT NULL AND trtgrp IS NOT NULL)")
    + _curve_sql("trtgrp")
    + f""",
medians AS (SELECT trtgrp, {_median_sql('surv')} AS median FROM curve GROUP BY trtgrp)
SELECT c.trtgrp, time, n_risk, n_event, n_censor, surv, std_err, lower, upper, m.median
FROM curve c LEFT JOIN medians m USING (trtgrp)""")
KAPLAN_MEIER_BY_DOSE_GROUP_SQL = "WITH " + KAPLAN_MEIER_BY_DOSE_GROUP_SQL

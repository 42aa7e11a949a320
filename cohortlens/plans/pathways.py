"""Treatment pathways: episodes, lines of therapy, flow-diagram links and nodes.

The three therapy feeds (prior chemotherapy, prior hormone therapy, study-drug
cycle starts) are aligned to one dated episode table.  Every later step is
per patient, so the plan shuffles once by patient and runs its windows there;
link and node tables are aggregated map-side and stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import (
    canonical_id,
    contains_sentinel,
    dose_group,
    has_unknown_part,
    hormone_drug,
    parse_date_text,
)
from cohortlens.functions.codes import CHEMO_DRUG, STUDY_DRUG
from cohortlens.operators.flow import (counted_therapy_lines, expand_copies, flow_nodes, index_links, linked_rows,
                                       row_weight, therapy_lines, transition_links)
from cohortlens.operators.quantiles import exact_quantiles, qcol
from cohortlens.plans.sqlparts import EPISODES, FEEDS, LINES, LINKED, cohort_keys, lines_over, nodes_over
from cohortlens.plans.sqlparts import dose_group as sql_dose_group
from cohortlens.plans.sqlparts import parse_date as sql_parse_date
from cohortlens.sources import materialize, publish, publish_csv, read_extract

FEED_STUDY, FEED_CHEMO, FEED_HORMONE = 0, 1, 2
EPISODE_COLUMNS = ("patid", "verno", "pageno", "recordno", "feed", "drug", "start_text", "end_text")
LINK_COLUMNS = ("source", "target", "n", "source_id", "target_id")
NODE_COLUMNS = ("node_id", "name", "line", "drug", "inflow", "outflow", "total", "display", "colour")
LINE_COLUMNS = ("patid", "feed", "drug", "start_date", "end_date", "line", "label", "next_label", "next_start")


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the three feeds in one schema, before any date filtering.

    Study-drug rows keep only cycle 1 (the start of the study drug) and have no end.
    """
    chemo = read_extract(spark, data_dir, "prior_chemo").select(
        "patid", "verno", "pageno", "recordno", F.lit(FEED_CHEMO).alias("feed"), F.lit(CHEMO_DRUG).alias("drug"),
        F.col("pchedfdt").alias("start_text"), F.col("pchedtdt").alias("end_text"))
    hormone = read_extract(spark, data_dir, "prior_hormone").select(
        "patid", "verno", "pageno", "recordno", F.lit(FEED_HORMONE).alias("feed"), hormone_drug("phor2").alias("drug"),
        F.col("phor2fdt").alias("start_text"), F.col("phor2tdt").alias("end_text"))
    study = read_extract(spark, data_dir, "study_drug_starts").where(F.col("jetcycle") == 1).select(
        "patid", "verno", "pageno", "recordno", F.lit(FEED_STUDY).alias("feed"), F.lit(STUDY_DRUG).alias("drug"),
        F.col("jetfdt").alias("start_text"), F.lit(None).cast("string").alias("end_text"))
    return study.unionByName(chemo).unionByName(hormone)


def _usable_dates(is_partial=contains_sentinel) -> F.Column:
    start_ok = F.col("start_text").isNotNull() & ~is_partial("start_text")
    end_ok = F.col("end_text").isNotNull() & ~is_partial("end_text")
    return start_ok & ((F.col("feed") == FEED_STUDY) | end_ok)


def episodes_from_feeds(feeds: DataFrame) -> DataFrame:
    """Drop rows with NULL or sentinel date text (an empty end is kept) and parse the dates."""
    return feeds.where(_usable_dates()).select(
        *EPISODE_COLUMNS,
        parse_date_text("start_text").alias("start_date"),
        parse_date_text("end_text").alias("end_date"))


def therapy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dated episode per usable feed row, exact repeats kept."""
    return episodes_from_feeds(feed_rows(spark, data_dir))


def lines_of(episodes: DataFrame) -> DataFrame:
    """One row per episode with its line and successor."""
    return therapy_lines(episodes)


def counted_lines_of(episodes: DataFrame) -> DataFrame:
    """Lines for jobs that only count or group: exact copies may come as a ``copies`` count."""
    return counted_therapy_lines(episodes)


def patient_therapy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode with its line of therapy, label, and the next episode's label and start."""
    return lines_of(therapy_episodes(spark, data_dir)).select(*LINE_COLUMNS)


def _links_with_ids(lines: DataFrame, by=()) -> tuple[DataFrame, DataFrame]:
    links = transition_links(lines, by=by)
    nodes = flow_nodes(links, by=by)
    return links, nodes


def treatment_pathway_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts between consecutive lines, with node ids; exported as CSV."""
    links = materialize(transition_links(counted_lines_of(therapy_episodes(spark, data_dir))), data_dir)
    table = index_links(links, flow_nodes(links)).select(*LINK_COLUMNS)
    return publish_csv(table, data_dir, "pathway_links_csv")


def treatment_pathway_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow-diagram nodes with line, drug, id, flow totals, label and colour; exported as CSV."""
    _, nodes = _links_with_ids(counted_lines_of(therapy_episodes(spark, data_dir)))
    return publish_csv(nodes.select(*NODE_COLUMNS), data_dir, "pathway_nodes_csv")


LONGEST_BREAK = 30


def treatment_periods(episodes: DataFrame, longest_break: int = LONGEST_BREAK) -> DataFrame:
    """Episodes of the same ``patid`` and ``drug`` joined into periods more than ``longest_break`` days apart.

    An episode covers its first to its last day; without an end it is ongoing
    and covers all later ones.  ``episodes`` counts the rows of a period and
    ``days`` the days that any of them covers (NULL while ongoing).  Episodes
    are first reduced to one row per start date, so each patient's scan is
    bounded by the calendar.
    """
    endless = F.lit("9999-12-31").cast("date")
    dated = episodes.where(F.col("drug").isNotNull() & F.col("start_date").isNotNull())
    starts = dated.groupBy("patid", "drug", "start_date").agg(
        F.max(F.when(F.col("end_date").isNull(), endless).otherwise(F.greatest("end_date", "start_date"))).alias("last"),
        F.count(F.lit(1)).alias("rows"))
    in_order = Window.partitionBy("patid", "drug").orderBy("start_date")
    covered = starts.withColumn("reached", F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    begins = F.coalesce(F.datediff("start_date", "reached") > longest_break, F.lit(True)).cast("int")
    added = F.greatest(F.datediff("last", F.greatest(F.col("start_date"), F.date_add("reached", 1))) + 1, F.lit(0))
    return (covered.select("*", F.sum(begins).over(in_order).alias("period"), added.alias("added"))
            .groupBy("patid", "drug", "period").agg(
                F.min("start_date").alias("start_date"), F.nullif(F.max("last"), endless).alias("end_date"),
                F.sum("rows").alias("episodes"), F.sum("added").alias("days"))
            .select("patid", "drug", "start_date", "end_date", "episodes",
                    F.when(F.col("end_date").isNotNull(), F.col("days")).alias("days")))


def continuous_treatment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior chemotherapy and hormone therapy as continuous periods per drug, so that one treatment isn't taken for several."""
    prior = therapy_episodes(spark, data_dir).where(F.col("feed") != FEED_STUDY)
    return treatment_periods(prior.withColumn("patid", canonical_id("patid")))


DATE_RULES = {"substring": contains_sentinel, "month_day": has_unknown_part}


def pathway_date_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts when 99 anywhere marks a date as partial, and when it must stand as month or day.

    The first rule also drops valid dates of the 1990s, and with them whole
    therapies.  Both are worked out from one scan of the feeds; the links of the
    second are exported as CSV.
    """
    rules = F.array_compact(F.array(*[F.when(_usable_dates(test), F.lit(name)) for name, test in DATE_RULES.items()]))
    episodes = feed_rows(spark, data_dir).select(F.explode(rules).alias("rule"), *EPISODE_COLUMNS).select(
        "rule", F.concat("rule", F.lit(":"), "patid").alias("key"), *EPISODE_COLUMNS,
        parse_date_text("start_text").alias("start_date"), parse_date_text("end_text").alias("end_date"))
    links = materialize(transition_links(counted_therapy_lines(episodes, id_col="key"), by=["rule"]), data_dir)
    publish_csv(links.where("rule = 'month_day'").select("source", "target", "n"), data_dir, "pathway_links_month_day_csv")
    counts = [F.coalesce(F.sum(F.when(F.col("rule") == name, F.col("n"))), F.lit(0)).alias(f"n_{name}") for name in DATE_RULES]
    return links.groupBy("source", "target").agg(*counts).withColumn("diff", F.col("n_month_day") - F.col("n_substring"))


def overlapping_therapy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes during which the next episode already started (start <= next start < end).

    The test runs on counted lines; only the kept rows are expanded back to one row per episode.
    """
    lines = counted_lines_of(therapy_episodes(spark, data_dir))
    kept = lines.where((F.col("start_date") <= F.col("next_start")) & (F.col("next_start") < F.col("end_date")))
    return expand_copies(kept).select(*LINE_COLUMNS)


WIDE_LINES = 6


def therapy_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient: the drugs of lines 1..6 (distinct, sorted, joined by '+'), and the line count."""
    lines = counted_lines_of(therapy_episodes(spark, data_dir)).where(
        F.col("line").isNotNull() & F.col("drug").isNotNull())
    cells = []
    for k in range(1, WIDE_LINES + 1):
        drugs = F.array_sort(F.collect_set(F.when(F.col("line") == k, F.col("drug"))))
        cells.append(F.when(F.size(drugs) > 0, F.array_join(drugs, "+")).alias(f"line_{k}"))
    return lines.groupBy("patid").agg(*cells, F.size(F.collect_set("line")).cast("long").alias("n_lines"))


def _cohort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical ids of the hand-kept cohort list."""
    return read_extract(spark, data_dir, "cohort_list").select(canonical_id("patid").alias("_key")).distinct()


def _lines_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every patient, tagged with the populations it belongs to ('all', and 'cohort').

    A patient's lines depend only on its own rows, so lines computed once over
    everyone equal lines computed on the cohort's rows alone.
    """
    lines = counted_lines_of(therapy_episodes(spark, data_dir)).withColumn("_key", canonical_id("patid"))
    tagged = lines.join(_cohort_keys(spark, data_dir).withColumn("_in", F.lit(True)), "_key", "left")
    pops = F.when(F.col("_in"), F.array(F.lit("all"), F.lit("cohort"))).otherwise(F.array(F.lit("all")))
    return tagged.withColumn("population", F.explode(pops))


def pathway_flows_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts for all patients and for the analysis cohort, side by side."""
    return transition_links(_lines_with_population(spark, data_dir), by=["population"]).select(
        "population", "source", "target", "n")


def pathway_nodes_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node tables per population, numbered from 0 within each population."""
    links = transition_links(_lines_with_population(spark, data_dir), by=["population"])
    return flow_nodes(links, by=["population"]).select(
        "population", "node_id", "name", "line", "drug", "inflow", "outflow", "total", "display", "colour")


def pathway_flows_by_dose_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts per first-dose group (patients without a group are left out)."""
    groups = read_extract(spark, data_dir, "baseline").select(
        canonical_id("patid").alias("_key"), dose_group("fstdosen").alias("trtgrp")).where(F.col("trtgrp").isNotNull())
    lines = counted_lines_of(therapy_episodes(spark, data_dir)).withColumn("_key", canonical_id("patid"))
    grouped = lines.join(groups, "_key", "inner")
    return transition_links(grouped, by=["trtgrp"]).select("trtgrp", "source", "target", "n")


SEQUENCE_ORDER = ("start_date", "feed", "recordno", "pageno", "verno", "drug", "end_date", "start_text", "end_text")


def drug_sequences(episodes: DataFrame) -> DataFrame:
    """``patid`` and ``drugs``, the drugs of each patient's dated episodes in the order of their lines.

    Exact repeated episodes count once; distinct same-day episodes each appear.
    Each patient-day's drugs are joined first, then the days of a patient in
    date order, so no list gathered in one task holds more than one day's
    episodes or one patient's days.
    """
    dated = episodes.distinct().where(F.col("start_date").isNotNull() & F.col("drug").isNotNull())
    within_day = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in SEQUENCE_ORDER[1:]])))
    per_day = dated.groupBy("patid", "start_date").agg(F.transform(within_day, lambda e: e["drug"]).alias("_day"))
    days = F.array_sort(F.collect_list(F.struct("start_date", "_day")))
    return per_day.groupBy("patid").agg(F.flatten(F.transform(days, lambda e: e["_day"])).alias("drugs"))


def pathway_sequence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per whole treatment sequence (drugs in line order joined by '>')."""
    sequences = drug_sequences(therapy_episodes(spark, data_dir)).select(F.array_join("drugs", ">").alias("sequence"))
    return sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("patients")).select(
        "sequence", "patients", F.array_contains(F.split("sequence", ">"), STUDY_DRUG).alias("has_study_drug"))


def transition_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from one therapy's start to the next one's, per pathway link: counts, range, median, mean.

    Works on counted lines: each row stands for ``copies`` transitions.
    """
    lines = counted_lines_of(therapy_episodes(spark, data_dir))
    rows = linked_rows(lines).select(
        F.col("label").alias("source"), F.col("next_label").alias("target"),
        F.datediff("next_start", "start_date").cast("long").alias("gap"), row_weight(lines).alias("_w"))
    gap_w = F.when(F.col("gap").isNotNull(), F.col("_w"))
    stats = rows.groupBy("source", "target").agg(
        F.sum("_w").cast("long").alias("n"),
        F.coalesce(F.sum(gap_w), F.lit(0)).cast("long").alias("n_gap"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        (F.sum(F.col("gap") * F.col("_w")) / F.sum(gap_w)).alias("mean_gap"),
    )
    med = exact_quantiles(rows, ["source", "target"], "gap", [0.5], weight="_w").select(
        "source", "target", F.col(qcol(0.5)).alias("median_gap"))
    return stats.join(med, ["source", "target"], "left").select(
        "source", "target", "n", "n_gap", "min_gap", "max_gap", "median_gap", "mean_gap")


def partial_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the pathway job drops (or keeps undated) for unusable date text, with the reason."""
    feeds = feed_rows(spark, data_dir)
    study = F.col("feed") == FEED_STUDY
    reason = (
        F.when(F.col("start_text").isNull(), F.lit("null_start"))
        .when(~study & F.col("end_text").isNull(), F.lit("null_end"))
        .when(contains_sentinel("start_text"), F.lit("sentinel_start"))
        .when(~study & contains_sentinel("end_text"), F.lit("sentinel_end"))
        .when(parse_date_text("start_text").isNull(), F.lit("unparsable_start"))
    )
    held = feeds.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "patid", "feed", "verno", "pageno", "recordno", "start_text", "end_text", "reason")
    return publish(held, data_dir, "partial_date_quarantine")


# Reference SQL (DuckDB dialect, extracts registered as views by name): each
# constant states the result of the job of the same name, for tests.

THERAPY_EPISODES_SQL = f"WITH {EPISODES} SELECT * FROM episodes"

PATIENT_THERAPY_LINES_SQL = f"""WITH {LINES}
SELECT patid, feed, drug, start_date, end_date, line, label, next_label, next_start FROM lines"""

TREATMENT_PATHWAY_LINKS_SQL = f"""WITH {LINES}, {LINKED},
links AS (SELECT label AS source, next_label AS target, count(*) AS n FROM linked GROUP BY ALL)
{nodes_over('links')}
SELECT l.source, l.target, l.n, s.node_id AS source_id, t.node_id AS target_id
FROM links l LEFT JOIN nodes s ON s.name = l.source LEFT JOIN nodes t ON t.name = l.target"""

TREATMENT_PATHWAY_NODES_SQL = f"""WITH {LINES}, {LINKED},
links AS (SELECT label AS source, next_label AS target, count(*) AS n FROM linked GROUP BY ALL)
{nodes_over('links')}
SELECT node_id, name, line, drug, inflow, outflow, total, display, colour FROM nodes"""

OVERLAPPING_THERAPY_EPISODES_SQL = f"""WITH {LINES}
SELECT patid, feed, drug, start_date, end_date, line, label, next_label, next_start FROM lines
WHERE start_date <= next_start AND next_start < end_date"""

THERAPY_LINES_WIDE_SQL = f"""WITH {LINES}
SELECT patid, {", ".join(
    f"CASE WHEN count(*) FILTER (WHERE line = {k}) > 0 THEN array_to_string(list_sort(list_distinct("
    f"list(drug) FILTER (WHERE line = {k}))), '+') END AS line_{k}" for k in range(1, 7))},
       count(DISTINCT line) AS n_lines
FROM lines WHERE line IS NOT NULL AND drug IS NOT NULL GROUP BY patid"""

_POPULATION_LINES = f"""WITH {LINES},
cohort AS ({cohort_keys()}),
tagged AS (
  SELECT 'all' AS population, * FROM lines
  UNION ALL
  SELECT 'cohort' AS population, l.* FROM lines l
  WHERE CASE WHEN length(l.patid) >= 10 THEN l.patid ELSE lpad(l.patid, 10, '0') END IN (SELECT patid FROM cohort)
),
pop_links AS (
  SELECT population, label AS source, next_label AS target, count(*) AS n FROM tagged
  WHERE drug <> 'Cabz' AND label IS NOT NULL AND next_label IS NOT NULL GROUP BY ALL
)"""

PATHWAY_FLOWS_BY_COHORT_SQL = _POPULATION_LINES + "\nSELECT population, source, target, n FROM pop_links"

PATHWAY_NODES_BY_COHORT_SQL = (_POPULATION_LINES + nodes_over("pop_links", "population")
                               + "\nSELECT population, node_id, name, line, drug, inflow, outflow, total, display, "
                                 "colour FROM nodes")

PATHWAY_FLOWS_BY_DOSE_GROUP_SQL = f"""WITH {LINES},
groups AS (
  SELECT CASE WHEN length(patid) >= 10 THEN patid ELSE lpad(patid, 10, '0') END AS key,
         {sql_dose_group('fstdosen')} AS trtgrp FROM baseline WHERE fstdosen IS NOT NULL
)
SELECT g.trtgrp, l.label AS source, l.next_label AS target, count(*) AS n
FROM lines l JOIN groups g ON g.key = CASE WHEN length(l.patid) >= 10 THEN l.patid ELSE lpad(l.patid, 10, '0') END
WHERE l.drug <> 'Cabz' AND l.label IS NOT NULL AND l.next_label IS NOT NULL AND g.trtgrp IS NOT NULL
GROUP BY ALL"""

PATHWAY_SEQUENCE_COUNTS_SQL = f"""WITH {EPISODES},
unique_episodes AS (SELECT DISTINCT * FROM episodes) {lines_over('unique_episodes', 'ulines')},
seqs AS (
  SELECT patid, string_agg(drug, '>' ORDER BY start_date, feed, recordno, pageno, verno, drug, end_date NULLS LAST,
                           start_text, end_text NULLS LAST) AS sequence
  FROM ulines WHERE line IS NOT NULL AND drug IS NOT NULL GROUP BY patid
)
SELECT sequence, count(*) AS patients, list_contains(string_split(sequence, '>'), 'Cabz') AS has_study_drug
FROM seqs GROUP BY sequence"""

TRANSITION_GAP_DAYS_SQL = f"""WITH {LINES}, {LINKED}
SELECT label AS source, next_label AS target, count(*) AS n, count(next_start - start_date) AS n_gap,
       min(next_start - start_date) AS min_gap, max(next_start - start_date) AS max_gap,
       median(next_start - start_date) AS median_gap, avg(next_start - start_date) AS mean_gap
FROM linked GROUP BY ALL"""

PARTIAL_DATE_QUARANTINE_SQL = f"""WITH {FEEDS}
SELECT patid, feed, verno, pageno, recordno, start_text, end_text,
       CASE WHEN start_text IS NULL THEN 'null_start'
            WHEN feed <> 0 AND end_text IS NULL THEN 'null_end'
            WHEN contains(start_text, '99') THEN 'sentinel_start'
            WHEN feed <> 0 AND contains(end_text, '99') THEN 'sentinel_end'
            ELSE 'unparsable_start' END AS reason
FROM feeds
WHERE start_text IS NULL OR (feed <> 0 AND end_text IS NULL) OR contains(start_text, '99')
   OR (feed <> 0 AND contains(end_text, '99')) OR {sql_parse_date('start_text')} IS NULL"""

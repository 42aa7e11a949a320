"""Cohort characteristics by first-dose group: numeric summaries, category counts, report cells.

The subject table is unpivoted to long (group, variable, value) rows and
each row is counted once for its own group and once for 'Overall', so one
aggregation produces every cell.  A fixed scaffold of variables, levels and
groups makes empty groups appear with zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.codes import DOSE_GROUPS
from cohortlens.functions.text import fmt_fixed
from cohortlens.operators.quantiles import exact_quantiles, qcol
from cohortlens.plans.cohorts import subject_analysis_table
from cohortlens.plans.sqlparts import SUBJECT, fixed
from cohortlens.sources import materialize, publish

OVERALL = "Overall"
GROUPS = (*DOSE_GROUPS, OVERALL)
CONTINUOUS = ("dosecyc", "obsterm", "ttf", "doses", "rdi", "prepsa_a")
CATEGORICAL = ("psaeff2_a", "stop_ae", "adr_stop")
UNKNOWN = "Unknown"
# Report labels, in report order.
LABELS = {
    "dosecyc": "Trt Cycles",
    "obsterm": "Duration(days)",
    "ttf": "Time to failure",
    "doses": "Cumul dose",
    "rdi": "Relative DI",
    "prepsa_a": "Base PSA",
    "psaeff2_a": "PSA resp",
    "stop_ae": "Discont due to AE",
    "adr_stop": "Discont. due to ADR",
}
# Decimals printed for continuous statistics; one decimal where the study asks for it.
DIGITS = {"dosecyc": 0, "obsterm": 0, "ttf": 0, "doses": 1, "rdi": 1, "prepsa_a": 1}
PCT_DIGITS = 1


def _grouped_long(df: DataFrame, variables, cast: str) -> DataFrame:
    """(grp, variable, value) rows; each input row appears under its group and under Overall."""
    return df.select(
        F.explode(F.array(F.col("trtgrp"), F.lit(OVERALL))).alias("grp"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast(cast).alias("value"))
                            for v in variables])).alias("_kv"),
    ).select("grp", "_kv.variable", "_kv.value")


def _scaffold(spark: SparkSession, variables) -> DataFrame:
    cells = [F.struct(F.lit(v).alias("variable"), F.lit(g).alias("grp")) for v in variables for g in GROUPS]
    return spark.range(1).select(F.inline(F.array(*cells)))


def grouped_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject rows with a first-dose group, stored once for the several summaries that read them."""
    return materialize(subject_analysis_table(spark, data_dir).where(F.col("trtgrp").isNotNull()), data_dir)


def continuous_summary(subjects: DataFrame, variables=CONTINUOUS) -> DataFrame:
    spark = subjects.sparkSession
    long = _grouped_long(subjects, variables, "double")
    stats = long.groupBy("variable", "grp").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    med = exact_quantiles(long, ["variable", "grp"], "value", [0.5], method="scan").select(
        "variable", "grp", F.col(qcol(0.5)).alias("median"))
    out = _scaffold(spark, variables).join(stats, ["variable", "grp"], "left").join(med, ["variable", "grp"], "left")
    subjects_n = F.coalesce("subjects", F.lit(0)).cast("long")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return out.select("variable", "grp", subjects_n.alias("subjects"), n.alias("n"),
                      (subjects_n - n).alias("unknown"), "median", "min", "max")


def categorical_summary(subjects: DataFrame, variables=CATEGORICAL) -> DataFrame:
    spark = subjects.sparkSession
    long = _grouped_long(subjects, variables, "string").withColumnRenamed("value", "level")
    counts = long.groupBy("variable", "grp", "level").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.where(F.col("level").isNotNull()).select("variable", "level").distinct()
    level_grid = levels.withColumn("grp", F.explode(F.array(*[F.lit(g) for g in GROUPS])))
    known = level_grid.join(counts, ["variable", "grp", "level"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long"))
    denom = F.sum("n").over(Window.partitionBy("variable", "grp"))
    known = known.withColumn("denominator", denom.cast("long")).withColumn(
        "pct", F.try_divide(F.col("n") * F.lit(100.0), F.col("denominator").cast("double")))
    with_nulls = counts.where(F.col("level").isNull()).select("variable").distinct()
    unknown = (_scaffold(spark, variables).join(with_nulls, "variable", "left_semi")
               .join(counts.where(F.col("level").isNull()).drop("level"), ["variable", "grp"], "left")
               .select("variable", "grp", F.lit(UNKNOWN).alias("level"),
                       F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                       F.lit(None).cast("long").alias("denominator"), F.lit(None).cast("double").alias("pct")))
    return known.select("variable", "grp", "level", "n", "denominator", "pct").unionByName(unknown)


def dose_group_continuous_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, minimum and maximum of six measures by first-dose group and overall."""
    return continuous_summary(grouped_subjects(spark, data_dir))


def dose_group_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and column percentages of three flags by first-dose group and overall."""
    return categorical_summary(grouped_subjects(spark, data_dir))


def _label_map(col: Column) -> Column:
    expr = None
    for v, label in LABELS.items():
        expr = F.when(col == v, F.lit(label)) if expr is None else expr.when(col == v, F.lit(label))
    return expr


def _position(col: Column, values) -> Column:
    expr = None
    for i, v in enumerate(values):
        expr = F.when(col == v, F.lit(i)) if expr is None else expr.when(col == v, F.lit(i))
    return expr


def characteristics_cells(subjects: DataFrame) -> DataFrame:
    """Text cells: 'median(min, max)' for measures, 'n/N (pct%)' for levels, a bare count for Unknown."""
    cont = continuous_summary(subjects)
    digits = F.coalesce(_position(F.col("variable"), [v for v in CONTINUOUS if DIGITS[v] == 1]).isNotNull(),
                        F.lit(False))

    def fmt(c):
        return F.when(digits, fmt_fixed(F.col(c), 1)).otherwise(fmt_fixed(F.col(c), 0))

    cont_total = F.max(F.when(F.col("grp") == OVERALL, F.col("n"))).over(Window.partitionBy("variable"))
    cont_cells = cont.select(
        "variable", F.lit(None).cast("string").alias("level"), "grp", cont_total.cast("long").alias("n_total"),
        F.concat(fmt("median"), F.lit("("), fmt("min"), F.lit(", "), fmt("max"), F.lit(")")).alias("cell"))
    cat = categorical_summary(subjects)
    cat_total = F.max(F.when(F.col("grp") == OVERALL, F.col("denominator"))).over(Window.partitionBy("variable"))
    cat_cell = F.when(F.col("level") == UNKNOWN, F.col("n").cast("string")).otherwise(F.concat(
        F.col("n").cast("string"), F.lit("/"), F.col("denominator").cast("string"), F.lit(" ("),
        fmt_fixed(F.col("pct"), PCT_DIGITS), F.lit("%)")))
    cat_cells = cat.select("variable", "level", "grp", F.coalesce(cat_total, F.lit(0)).cast("long").alias("n_total"), cat_cell.alias("cell"))
    cells = cont_cells.unionByName(cat_cells)
    order = Window.orderBy(
        _position(F.col("variable"), list(LABELS)), (F.col("level") == UNKNOWN).asc_nulls_first(),
        F.col("level").asc_nulls_first(), _position(F.col("grp"), GROUPS))
    return cells.select(
        F.row_number().over(order).cast("long").alias("row_order"),
        _label_map(F.col("variable")).alias("label"), "level", "grp", "n_total", "cell")


def cohort_characteristics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the characteristics table as labelled text cells with a row order."""
    return publish(characteristics_cells(grouped_subjects(spark, data_dir)), data_dir,
                   "cohort_characteristics_report")


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_exposure_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles of exposure per first-dose group and overall.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error about
    n / accuracy), merged map-side, so memory is bounded however large the cohort.
    """
    long = _grouped_long(grouped_subjects(spark, data_dir), ("max_cyc", "max_dur", "cumdose"), "double")
    clean = long.where(F.col("value").isNotNull())
    per = clean.groupBy("variable", "grp").agg(
        F.percentile_approx("value", list(DECILES), accuracy).alias("_vals"), F.count("value").alias("n"))
    return per.select(
        "variable", "grp",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("_vals").alias("value"))),
        "n").select("variable", "grp", F.col("q").cast("double"), F.col("value").cast("double"), F.col("n").cast("long"))


# Reference SQL (DuckDB dialect, extracts registered as views by name), for tests.
def _long_sql(variables, cast: str) -> str:
    return " UNION ALL ".join(
        f"SELECT g AS grp, '{v}' AS variable, CAST({v} AS {cast}) AS value FROM subj, "
        f"(SELECT unnest([trtgrp, 'Overall']) AS g)" for v in variables)


def _grid_sql(variables) -> str:
    vs = ", ".join(f"('{v}')" for v in variables)
    gs = ", ".join(f"('{g}')" for g in GROUPS)
    return f"SELECT * FROM (VALUES {vs}) v(variable) CROSS JOIN (VALUES {gs}) g(grp)"


_CONTINUOUS_CTES = f"""{SUBJECT},
subj AS (SELECT * FROM subject WHERE trtgrp IS NOT NULL),
clong AS ({_long_sql(CONTINUOUS, 'DOUBLE')}),
cstats AS (
  SELECT variable, grp, count(*) AS subjects, count(value) AS n, median(value) AS median,
         min(value) AS min, max(value) AS max FROM clong GROUP BY ALL
),
cont AS (
  SELECT s.variable, s.grp, coalesce(c.subjects, 0) AS subjects, coalesce(c.n, 0) AS n,
         coalesce(c.subjects, 0) - coalesce(c.n, 0) AS unknown, c.median, c.min, c.max
  FROM ({_grid_sql(CONTINUOUS)}) s LEFT JOIN cstats c USING (variable, grp)
)"""

_CATEGORICAL_CTES = f"""
klong AS ({_long_sql(CATEGORICAL, 'VARCHAR')}),
kcounts AS (SELECT variable, grp, value AS level, count(*) AS n FROM klong GROUP BY ALL),
klevels AS (SELECT DISTINCT variable, level FROM kcounts WHERE level IS NOT NULL),
kgrid AS (SELECT l.variable, l.level, g.grp FROM klevels l CROSS JOIN (VALUES {", ".join(f"('{g}')" for g in GROUPS)}) g(grp)),
known AS (
  SELECT k.variable, k.grp, k.level, coalesce(c.n, 0) AS n,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY k.variable, k.grp) AS denominator
  FROM kgrid k LEFT JOIN kcounts c USING (variable, grp, level)
),
unknowns AS (
  SELECT s.variable, s.grp, 'Unknown' AS level, coalesce(c.n, 0) AS n
  FROM ({_grid_sql(CATEGORICAL)}) s LEFT JOIN (SELECT * FROM kcounts WHERE level IS NULL) c USING (variable, grp)
  WHERE s.variable IN (SELECT variable FROM kcounts WHERE level IS NULL)
),
cat AS (
  SELECT variable, grp, level, n, CAST(denominator AS BIGINT) AS denominator,
         CASE WHEN denominator > 0 THEN n * 100.0 / denominator END AS pct FROM known
  UNION ALL
  SELECT variable, grp, level, n, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE) FROM unknowns
)"""

DOSE_GROUP_CONTINUOUS_SUMMARY_SQL = f"""WITH {_CONTINUOUS_CTES}
SELECT variable, grp, subjects, n, unknown, median, min, max FROM cont"""

DOSE_GROUP_CATEGORICAL_SUMMARY_SQL = f"""WITH {_CONTINUOUS_CTES}, {_CATEGORICAL_CTES}
SELECT variable, grp, level, n, denominator, pct FROM cat"""


def _case(col, mapping) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN {v!r}" for k, v in mapping.items()) + " END"


_ONE_DECIMAL = tuple(v for v in CONTINUOUS if DIGITS[v] == 1)

COHORT_CHARACTERISTICS_REPORT_SQL = f"""WITH {_CONTINUOUS_CTES}, {_CATEGORICAL_CTES},
cells AS (
  SELECT variable, CAST(NULL AS VARCHAR) AS level, grp,
         max(CASE WHEN grp = 'Overall' THEN n END) OVER (PARTITION BY variable) AS n_total,
         CASE WHEN variable IN {_ONE_DECIMAL}
              THEN {fixed('median', 1)} || '(' || {fixed('min', 1)} || ', ' || {fixed('max', 1)} || ')'
              ELSE {fixed('median', 0)} || '(' || {fixed('min', 0)} || ', ' || {fixed('max', 0)} || ')' END AS cell
  FROM cont
  UNION ALL
  SELECT variable, level, grp,
         max(CASE WHEN grp = 'Overall' THEN denominator END) OVER (PARTITION BY variable) AS n_total,
         CASE WHEN level = 'Unknown' THEN CAST(n AS VARCHAR)
              ELSE CAST(n AS VARCHAR) || '/' || CAST(denominator AS VARCHAR) || ' (' || {fixed('pct', PCT_DIGITS)} || '%)'
         END AS cell
  FROM cat
)
SELECT row_number() OVER (ORDER BY {_case('variable', {k: i for i, k in enumerate(LABELS)})},
                                   (level = 'Unknown') ASC NULLS FIRST, level ASC NULLS FIRST,
                                   {_case('grp', {g: i for i, g in enumerate(GROUPS)})}) AS row_order,
       {_case('variable', LABELS)} AS label, level, grp, CAST(n_total AS BIGINT) AS n_total, cell
FROM cells"""

"""Landing raw extracts as clean stored tables.

Landing repairs column names (unique lower snake case), turns floating NaN
into NULL, and rewrites the patient key to its canonical zero-padded form.
Text is otherwise kept byte for byte.  A landed table is replaced on rerun,
never appended to, so running a landing job twice leaves the same table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortlens.functions import canonical_id, clean_names
from cohortlens.sources.sinks import publish
from cohortlens.sources.tables import EXTRACTS, extract_columns, read_extract


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    return df.select(*[
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields])


def landed(df: DataFrame, key: str = "patid", keep_raw_key: bool = False) -> DataFrame:
    """Clean names, NaN as NULL, canonical patient key (optionally keeping the raw text as ``raw_<key>``)."""
    clean = nan_to_null(clean_names(df))
    if key not in clean.columns:
        return clean
    cols = []
    for c in clean.columns:
        if c == key:
            cols.append(canonical_id(c, dtype=clean.schema[c].dataType).alias(key))
            if keep_raw_key:
                cols.append(F.col(c).cast("string").alias(f"raw_{key}"))
        else:
            cols.append(F.col(c))
    return clean.select(*cols)


def land_extract(spark: SparkSession, data_dir: str, name: str, keep_raw_key: bool = False) -> DataFrame:
    """Land one extract of the study folder as ``landed/<name>`` and return the stored table."""
    return publish(landed(read_extract(spark, data_dir, name), keep_raw_key=keep_raw_key), data_dir,
                   f"landed/{name}")


def land_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adverse-event extract as a landed table with canonical keys."""
    return land_extract(spark, data_dir, "adverse_events")


def land_followup_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival follow-up worksheet keyed by canonical ID, keeping the raw key text."""
    table = landed(read_extract(spark, data_dir, "survival"), keep_raw_key=True).select(
        "patid", "raw_patid", "os_4l_cabz", F.col("censored").cast("int"))
    return publish(table, data_dir, "landed/survival")


def land_study_extracts(spark: SparkSession, data_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Land every extract of the folder; return a manifest with each landed table's size and columns.

    The extracts are independent, so their landing jobs are submitted from a
    few threads at once and Spark runs them side by side on the cluster.
    """

    def land(name: str) -> DataFrame:
        if name == "survival":
            return land_followup_worksheet(spark, data_dir)
        return land_extract(spark, data_dir, name)

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        stored = list(pool.map(land, EXTRACTS))
    manifests = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(table.columns)).cast("long").alias("n_columns"),
            F.lit(",".join(table.columns)).alias("columns"))
        for name, table in zip(EXTRACTS, stored)]
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


# Reference SQL (DuckDB dialect, extracts registered as views by name), for tests.
def _landed_sql(table: str, keep_raw_key: bool = False) -> str:
    cols = []
    for c, ty in extract_columns(table):
        if c == "patid":
            cols.append("CASE WHEN length(patid) >= 10 THEN patid ELSE lpad(patid, 10, '0') END AS patid")
            if keep_raw_key:
                cols.append("patid AS raw_patid")
        elif ty == "double":
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


LAND_ADVERSE_EVENTS_SQL = _landed_sql("adverse_events")
INCREMENTAL_EVENT_LANDING_SQL = _landed_sql("adverse_events")
LAND_FOLLOWUP_WORKSHEET_SQL = _landed_sql("survival", keep_raw_key=True)


def _manifest_sql(table: str) -> str:
    cols = [c for c, _ in extract_columns(table)]
    if table == "survival":
        cols = ["patid", "raw_patid", *cols[1:]]
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, CAST({len(cols)} AS BIGINT) AS n_columns, "
            f"'{','.join(cols)}' AS columns FROM {table}")


LAND_STUDY_EXTRACTS_SQL = " UNION ALL ".join(_manifest_sql(t) for t in EXTRACTS)

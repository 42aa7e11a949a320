"""A clean cut of all study tables, in which every row of the raw tables is accounted for."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id
from cohortlens.operators.replicate import replicate
from cohortlens.sources import STUDY_TABLES, latest_run, most_of_a_patient, new_run, read_extract, tasks_for

RELEASE = "clean_release"
RELEASED, REPEAT, UNKNOWN_PATIENT = "released", "repeat", "unknown_patient"


def with_outcomes(table: DataFrame, known: DataFrame) -> DataFrame:
    """Every row of ``table`` with its ``outcome``: one of several identical rows stays, if its patient is known.

    Rows move once, to the other rows of their patient; there identical ones are
    counted and the patient is looked up.  NULL equals NULL and NaN equals NaN;
    text is compared exactly.  Identical rows have one patient, so the largest
    number of rows of a patient bounds the copies of a row.
    """
    tasks = tasks_for(table)
    by_patient = table.repartition(tasks, canonical_id("patid")).withColumn("_key", canonical_id("patid"))
    copies = by_patient.groupBy("_key", *table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    marked = copies.join(known.select(F.col("patid").alias("_key"), F.lit(True).alias("_known"))
                         .repartition(tasks, "_key").distinct(), "_key", "left")
    kept = F.when(F.col("_known"), RELEASED).otherwise(UNKNOWN_PATIENT)
    parts = F.array(F.struct(kept.alias("outcome"), F.lit(1).cast("long").alias("_rows")),
                    F.struct(F.lit(REPEAT).alias("outcome"), (F.col("_copies") - 1).alias("_rows")))
    return replicate(marked.select(*table.columns, F.inline(parts)), "_rows", most=most_of_a_patient(table)).drop("_rows")


def clean_study_release(spark: SparkSession, data_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Release all study tables without repeated rows and without rows of patients who never enrolled.

    Set-aside rows are stored beside the released ones, with their outcome.
    Returns the manifest: rows and patients per table and outcome.  It is
    written last, so a release without a manifest is incomplete and is never
    read; a rerun makes a new release and leaves earlier ones as they were.
    """
    run = new_run(spark, data_dir, RELEASE)
    known = read_extract(spark, data_dir, "safety_flags").select(canonical_id("patid").alias("patid"))
    outcomes = spark.createDataFrame([(x,) for x in (RELEASED, REPEAT, UNKNOWN_PATIENT)], "outcome string")

    def release(name: str) -> DataFrame:
        table = read_extract(spark, data_dir, name)
        with_outcomes(table, known).write.partitionBy("outcome").parquet(f"{run}/{name}")
        per_patient = (_stored(spark, run, name, table).groupBy("outcome", canonical_id("patid").alias("patid"))
                       .agg(F.count(F.lit(1)).alias("rows")))
        counts = per_patient.groupBy("outcome").agg(F.sum("rows").alias("rows"), F.count("patid").alias("patients"))
        return outcomes.join(counts, "outcome", "left").fillna(0).select(F.lit(name).alias("table_name"), "outcome", "rows", "patients")

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        manifest = reduce(DataFrame.unionByName, list(pool.map(release, STUDY_TABLES)))
    manifest.write.parquet(f"{run}/manifest")
    return spark.read.parquet(f"{run}/manifest")


def _stored(spark: SparkSession, run: str, name: str, like: DataFrame) -> DataFrame:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
    return spark.read.schema(f"{columns}, outcome string").parquet(f"{run}/{name}")


def released_table(spark: SparkSession, data_dir: str, name: str, outcome: str = RELEASED) -> DataFrame:
    """The rows of one table with ``outcome`` in the latest complete release."""
    run = latest_run(spark, data_dir, RELEASE, last_written="manifest")
    if run is None:
        raise LookupError(f"no release of {data_dir} yet")
    stored = _stored(spark, run, name, read_extract(spark, data_dir, name))
    return stored.where(F.col("outcome") == outcome).drop("outcome")

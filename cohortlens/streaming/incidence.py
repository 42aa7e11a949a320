"""Live incidence of drug-related events while adverse-event files arrive.

Stream-static join of the events to the safety population, then a streaming
deduplication keyed by (class, term or subtotal, patient, kind): ``any`` for
every related event and ``g3`` for a severe one.  Append mode emits each key
the first time it is seen, so a patient counts once per cell however many
events arrive, in any order or batch split, and a micro-batch carries only
the keys that are new - never the whole state.

Each micro-batch adds its per-cell counts to the previous batch's cumulative
counts and stores the sum as the version of its batch id, beside the query's
progress; the incidence table is then rewritten from that small version.  A
batch replayed after a failure reads the same previous version and
overwrites its own version with the same numbers, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import canonical_id, is_grade3
from cohortlens.plans.cohorts import safety_ids
from cohortlens.sources.sinks import dataset_dir, scratch_dir
from cohortlens.streaming.landing import event_files, event_stream

INCIDENCE_STREAM_COLUMNS = ("soc", "term", "is_subtotal", "n_any", "pct_any", "n_g3", "pct_g3")


CELL = ("soc", "term", "is_subtotal")

# Keeps the keys seen so far on disk instead of in executor memory, which they would outgrow.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_reports(events: DataFrame, population: DataFrame) -> DataFrame:
    """(class, term or subtotal, patient, kind) for related events of the population, each key once."""
    related = events.where((F.col("aerl") == 2) & (F.col("aeflg") == 1)).select(
        canonical_id("patid").alias("patid"), F.col("com_e_soc_j").alias("soc"),
        F.col("com_e_pt_j").alias("term"), is_grade3("ctcgr").alias("g3"))
    joined = related.join(population, "patid", "inner")
    cells = joined.select("patid", "g3", F.explode(F.array(
        F.struct(F.col("soc"), F.col("term"), F.lit(False).alias("is_subtotal")),
        F.struct(F.col("soc"), F.lit(None).cast("string").alias("term"), F.lit(True).alias("is_subtotal")),
    )).alias("_c")).select("_c.soc", "_c.term", "_c.is_subtotal", "patid", "g3")
    kinds = F.when(F.col("g3"), F.array(F.lit("any"), F.lit("g3"))).otherwise(F.array(F.lit("any")))
    return (cells.select(*CELL, "patid", F.explode(kinds).alias("kind"))
            .dropDuplicates([*CELL, "patid", "kind"]))


def cell_counts(reports: DataFrame) -> DataFrame:
    """Patients per cell: ``n_any`` and ``n_g3`` from first reports."""
    return reports.groupBy(*CELL).agg(
        F.count(F.when(F.col("kind") == "any", 1)).alias("n_any"),
        F.count(F.when(F.col("kind") == "g3", 1)).alias("n_g3"))


def incidence_from_counts(counts: DataFrame, population_size: int) -> DataFrame:
    n = float(population_size)
    pct = (lambda c: (F.col(c) * 100.0 / F.lit(n))) if n else (lambda c: F.lit(None).cast("double"))
    return counts.select(*CELL, F.col("n_any").cast("long").alias("n_any"), pct("n_any").alias("pct_any"),
                         F.col("n_g3").cast("long").alias("n_g3"), pct("n_g3").alias("pct_g3"))


def live_incidence(spark: SparkSession, source: str, population: DataFrame, table: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Process every available event file under ``source``, keep ``table`` current, then stop."""
    events = event_stream(spark, source, files_per_batch)
    population = population.select("patid").distinct()
    size = population.count()
    versions = f"{checkpoint.rstrip('/')}/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        delta = cell_counts(batch)
        if batch_id > 0:
            delta = session.read.parquet(f"{versions}/batch_id={batch_id - 1}").unionByName(delta)
        total = delta.groupBy(*CELL).agg(F.sum("n_any").alias("n_any"), F.sum("n_g3").alias("n_g3"))
        path = f"{versions}/batch_id={batch_id}"
        total.write.mode("overwrite").parquet(path)
        incidence_from_counts(session.read.parquet(path), size).write.mode("overwrite").parquet(table)

    session_store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        query = (first_reports(events, population).writeStream.outputMode("append")
                 .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, session_store)
    return spark.read.parquet(table).select(*INCIDENCE_STREAM_COLUMNS)


def streaming_ae_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-population incidence by class and term, maintained from the arriving event files."""
    return live_incidence(spark, event_files(data_dir), safety_ids(spark, data_dir),
                          f"{dataset_dir(spark, data_dir)}/streaming_ae_incidence",
                          scratch_dir(spark, data_dir, "streaming_ae_incidence"))

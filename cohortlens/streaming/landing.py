"""Incremental landing of adverse-event extract files.

The extract folder is read as a file stream; a micro-batch takes all waiting
files unless the caller sets a limit.  The
parquet file sink records every committed batch in its metadata log and the
query's progress lives in a checkpoint folder, so each file is landed exactly
once: a stopped job resumes where it stopped, and a rerun with nothing new
lands nothing.  Readers of the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.landing import landed
from cohortlens.sources.sinks import dataset_dir, scratch_dir


def event_files(data_dir: str) -> str:
    """Path pattern of the adverse-event extract files of a study folder (new files match too)."""
    return f"{data_dir.rstrip('/')}/adverse_events*.parquet"


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the files under ``source``, at most ``files_per_batch`` of them in a micro-batch."""
    stream = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source)


def land_event_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Land every not-yet-landed file under ``source`` into ``sink``, then stop; return the sink table."""
    stream = event_stream(spark, source, files_per_batch)
    query = (landed(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return spark.read.parquet(sink)


def incremental_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the study folder's adverse-event files incrementally; the result equals a full landing."""
    return land_event_stream(spark, event_files(data_dir), f"{dataset_dir(spark, data_dir)}/landed_stream/adverse_events",
                             scratch_dir(spark, data_dir, "incremental_event_landing"))

"""Where results go.

Published tables live under one output root, in a subfolder per study folder
so that results of different data snapshots never mix:

* ``spark.cohortlens.outputDir`` if the session sets it, else
* ``<spark.checkpoint.dir>/cohortlens`` - the shared folder the cluster names
  for durable intermediate data.

A session with neither setting is an error, since results would land on one
machine's disk.

``publish`` writes every run to a folder of its own and returns a scan of it:
later actions read the stored result instead of recomputing the plan, results
of earlier runs stay readable, and an interrupted write harms none of them.
``stored_table`` finds the latest complete run.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.cohortlens.outputDir"


def output_root(spark: SparkSession) -> str:
    for key, suffix in ((OUTPUT_CONF, ""), ("spark.checkpoint.dir", "/cohortlens")):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + suffix
    raise RuntimeError("no output location: set spark.cohortlens.outputDir or spark.checkpoint.dir")


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for results computed from the study folder ``data_dir``."""
    norm = os.path.normpath(data_dir)
    slug = re.sub(r"[^0-9A-Za-z._-]+", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{slug}-{digest}"


def scratch_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A named working folder (stream checkpoints, staged snapshots) beside the results."""
    return f"{dataset_dir(spark, data_dir)}/_work/{name}"


def new_run(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run of the result ``name``."""
    return f"{dataset_dir(spark, data_dir)}/{name}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, data_dir: str, name: str, last_written: str = "") -> str | None:
    """Folder of the latest complete run, whose table ``last_written`` is there; None before the first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        f"{dataset_dir(spark, data_dir)}/{name}/run-*/{last_written and last_written + '/'}_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    marked = sorted(f.getPath().getParent().toString() for f in files or ())
    return marked[-1].removesuffix(f"/{last_written}") if marked else None


def publish(df: DataFrame, data_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` (parquet) as the newest run of the table ``name`` and return a scan of it."""
    spark = df.sparkSession
    path = new_run(spark, data_dir, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The latest complete run of a published table, or None before its first."""
    run = latest_run(spark, data_dir, name)
    return spark.read.parquet(run) if run else None


def publish_csv(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Store ``df`` as the newest run of the CSV export ``name``, NULL written as NA; return the parsed export."""
    spark = df.sparkSession
    path = new_run(spark, data_dir, name)
    df.write.option("header", True).option("nullValue", "NA").csv(path)
    return spark.read.schema(df.schema).option("header", True).option("nullValue", "NA").csv(path)


def ensure_checkpoint_dir(spark: SparkSession, data_dir: str) -> None:
    """Use the session's checkpoint folder; only if none is set, use one beside the results."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{dataset_dir(spark, data_dir)}/_work/checkpoints")


def materialize(df: DataFrame, data_dir: str) -> DataFrame:
    """Checkpoint a small intermediate reused by several branches of a plan.

    The rows are written once to the checkpoint folder (shared storage on a
    cluster), so later branches read them instead of recomputing the lineage,
    and a lost executor cannot take them away.
    """
    ensure_checkpoint_dir(df.sparkSession, data_dir)
    return df.checkpoint(eager=True)

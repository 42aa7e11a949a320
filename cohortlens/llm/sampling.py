"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """``id``, ``text`` and ``label`` of the ``rows`` labelled ids that hash lowest, one text for each id.

    Only ids are sorted; the chosen texts are fetched afterwards and lie spread
    over several tasks.  Of several texts of an id the one that sorts first
    counts, with its label.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col("id").isNotNull())
    chosen = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(rows).checkpoint()
    texts = known.select("id", "text", label).join(F.broadcast(chosen), "id", "left_semi")
    return texts.groupBy("id").agg(F.min(F.struct("text", label)).alias("first")).select("id", "first.*").checkpoint()

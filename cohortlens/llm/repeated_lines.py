"""Removal of long lines that many documents repeat, such as menus and notices.

Only hashes of lines travel.  They are dealt out by range of hash, and within
a line by document, so a very common line spreads over many tasks.  Each task
streams its sorted share: the first document of a line keeps it, later ones
lose it.  Lines that continue in another task's share are judged together; at
most two begin or end at each border.  What comes back for a document is a
compressed bitmap of the lines it keeps, which is then laid over its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: White space that doesn't count at either end of a line.
SPACE = " \t\n\x0b\f\r"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = ["line", "more", "owner", "digest", "at"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z as a-z."""
    return F.translate(F.trim(line, F.lit(SPACE)), _UPPER, _LOWER)


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """Compressed bits of a document's lines, 1 for kept; lines after the last dropped one are left out."""
    bits = np.ones(int(dropped.max()) + 1, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes() + bytes([-len(bits) % 8]), 1)


def unpack_bitmap(packed: bytes) -> np.ndarray:
    """Inverse of ``pack_bitmap``, as booleans."""
    raw = np.frombuffer(zlib.decompress(packed), np.uint8)
    return np.unpackbits(raw[:-1])[: 8 * (len(raw) - 1) - int(raw[-1])].astype(bool)


def later_owners(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those of lines with ``least`` owners or more that aren't the line's first owner's.

    Rows of a line wait until it has enough owners, so at most those of
    ``least - 1`` documents are held.
    """
    held = None
    for batch in batches:
        line, more, owner, digest, at = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        rows = np.rec.fromarrays([line, more, owner, digest, at, np.zeros(len(line), bool)], names=[*_PLACE, "passed"])
        rows = rows if held is None else np.concatenate((held, rows))
        new_line = np.ones(len(rows), bool)
        new_line[1:] = (rows["line"][1:] != rows["line"][:-1]) | (rows["more"][1:] != rows["more"][:-1])
        new_owner = new_line.copy()
        new_owner[1:] |= rows["owner"][1:] != rows["owner"][:-1]
        starts = np.flatnonzero(new_line)
        run = np.cumsum(new_line) - 1
        nth = np.cumsum(new_owner)
        nth -= nth[starts][run]
        owners = np.maximum.reduceat(nth, starts) + 1 if len(rows) else nth
        out = rows[(nth > 0) & (owners[run] >= least) & ~rows["passed"]]
        yield pa.record_batch({c: np.ascontiguousarray(out[c]) for c in _PLACE[2:]})
        if len(rows):
            held = rows[starts[-1]:]
            if owners[-1] >= least:  # One row for each of the first owners tells that the line has enough.
                held = held[new_owner[starts[-1]:]][:least]
                held["passed"] = True


def _dropped_lines(documents: DataFrame, least_documents: int, least_length: int) -> DataFrame:
    """``owner``, ``digest`` and ``at`` of every line to drop."""
    lines = documents.select("owner", "digest", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = lines.select("owner", "digest", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_length)
    order = ["line", "more", F.desc("owner"), "digest", "at"]
    placed = (keys.select(F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("more"), "owner", "digest", "at")
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("share", F.spark_partition_id()).checkpoint())
    # Lines of which two shares have rows: fewer than there are shares.
    ends = placed.groupBy("share").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    crossing = (ends.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("line"))
                .groupBy("line").count().where("count > 1").select("line"))
    within = placed.join(F.broadcast(crossing), "line", "left_anti").select(*_PLACE)
    across = placed.join(F.broadcast(crossing), "line")
    common = (across.groupBy("line", "more", "owner").agg(F.lit(1)).groupBy("line", "more")
              .agg(F.count("*").alias("owners"), F.max("owner").alias("last_owner")).where(F.col("owners") >= least_documents))
    return (within.mapInArrow(lambda batches: later_owners(batches, least_documents), "owner long, digest long, at int")
            .unionByName(across.join(F.broadcast(common), ["line", "more"]).where("owner < last_owner")
                         .select("owner", "digest", "at")))


def _rows(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Ids and texts; ``owner`` puts null ids first, and ``digest`` tells texts of the same id apart."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(doc_id).alias("given"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("owner"),
                            F.xxhash64(whole).alias("digest"), whole.alias("text"))


def keep_bitmaps(documents: DataFrame, least_documents: int = 5, least_length: int = 40,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text that loses lines: ``owner`` (its id), ``digest``, ``n_dropped`` and the bitmap ``keep``.

    Lines of at least ``least_length`` characters that at least
    ``least_documents`` documents have stay only in the one with the largest id.
    """

    @F.pandas_udf("binary")
    def packed(dropped: pd.Series) -> pd.Series:
        return dropped.map(pack_bitmap)

    dropped = _dropped_lines(_rows(documents, doc_id, text).select("owner", "digest", "text"), least_documents, least_length)
    return (dropped.groupBy("owner", "digest").agg(F.collect_set("at").alias("at"))
            .select("owner", "digest", F.size("at").cast("long").alias("n_dropped"), packed("at").alias("keep")))


def remove_repeated_lines(documents: DataFrame, least_documents: int = 5, least_length: int = 40,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id with ``n_lines``, ``n_dropped`` and ``kept_text``, the lines that stay.

    Lines are compared by ``line_key``.  A null or empty text is one empty
    line.  Rows that share an id count as one document; a null id comes before
    all others.
    """

    @F.pandas_udf("string")
    def kept(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        return pd.Series([_keep(t, b) for t, b in zip(texts, bitmaps)], dtype=object)

    bitmaps = keep_bitmaps(documents, least_documents, least_length, doc_id, text)
    found = _rows(documents, doc_id, text).join(bitmaps, ["owner", "digest"], "left")
    changed = kept(F.when(F.col("keep").isNotNull(), F.col("text")), "keep")
    return found.select(F.col("given").alias(doc_id), F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), F.coalesce(changed, "text").alias("kept_text"))


def _keep(text: str | None, bitmap: bytes | None) -> str | None:
    if text is None:
        return None
    keeps, lines = unpack_bitmap(bitmap), text.split("\n")
    return "\n".join([x for x, stays in zip(lines, keeps) if stays] + lines[len(keeps):])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its lines, those dropped as repeats, and a digest of the rest."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

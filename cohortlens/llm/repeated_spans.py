"""Removal of long word spans that an earlier document already has.

A window is ``width`` consecutive words.  Every window that starts in two or
more documents goes into a reference table with the smallest id of a document
that has it; the table is stored as sorted hash arrays, one file for each hash
range, which all workers map into memory.  Documents then stream past it: a
word goes when a window covers it whose first document comes earlier.

Tasks pass on at most two rows for each distinct window (its first and last
document), so passages that very many documents share stay cheap.  Windows are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .arrays import load, new_shared_folder, pack, runs, save, shard_count, shard_of, unpack_all
from .wordhash import Words, inside, slices, window_hashes, words

_FLUSH_WINDOWS = 6_000_000
_load = lru_cache(maxsize=None)(load)


def _windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows within one text each, and their first words' places."""
    at = np.flatnonzero(inside(found.first, width))
    return window_hashes(found.hashes, width)[at], at


def _outer(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest and largest id of each."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    begins = runs(hashes)
    if not len(begins):
        return hashes, ids, ids
    return hashes[begins], np.minimum.reduceat(ids, begins), np.maximum.reduceat(ids, begins)


def _store_repeated(rows: DataFrame, width: int, folder: str, shards: int) -> None:
    """Write the table of windows that two or more documents have."""

    def partials(batches):
        held, size = [], 0

        def flushed():
            hashes, least, most = _outer(*(np.concatenate(x) for x in zip(*held)))
            more = np.flatnonzero(least < most)
            hashes, ids = np.concatenate((hashes, hashes[more])), np.concatenate((least, most[more]))
            order = np.argsort(hashes)
            hashes, ids = hashes[order], ids[order]
            edges = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1))
            full = np.flatnonzero(np.diff(edges))
            return pa.record_batch({
                "shard": pa.array(full.astype(np.int32)),
                "hashes": pa.array([pack(hashes[edges[i]:edges[i + 1]]) for i in full], pa.binary()),
                "ids": pa.array([pack(ids[edges[i]:edges[i + 1]]) for i in full], pa.binary())})

        for batch in batches:
            for begin, end in slices(batch["text"]):
                found = words(batch["text"].slice(begin, end - begin))
                hashes, at = _windows(found, width)
                owner = np.searchsorted(found.first, at, side="right") - 1
                held.append((hashes, batch["id"].slice(begin, end - begin).to_numpy(zero_copy_only=False)[owner]))
                size += len(hashes)
                if size >= _FLUSH_WINDOWS:
                    yield flushed()
                    held, size = [], 0
        if held:
            yield flushed()

    def store(table: pa.Table) -> pa.Table:
        hashes, least, most = _outer(unpack_all(table["hashes"], np.uint64), unpack_all(table["ids"], np.int64))
        shared, shard = least < most, table["shard"][0].as_py()
        save(folder, f"windows-{shard}", hashes[shared])
        save(folder, f"first-{shard}", least[shared])
        return pa.table({"windows": pa.array([int(shared.sum())])})

    (rows.mapInArrow(partials, "shard int, hashes binary, ids binary")
     .groupBy("shard").applyInArrow(store, "windows long").agg(F.sum("windows")).collect())


def _first_ids(hashes: np.ndarray, folder: str, shards: int) -> np.ndarray:
    """Smallest id of a document with each window; the largest integer for windows of one document."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.full(len(hashes), np.iinfo(np.int64).max)
    edges = np.searchsorted(shard_of(ordered, shards), np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(edges)):
        there, part = _load(folder, f"windows-{i}"), ordered[edges[i]:edges[i + 1]]
        if len(there):
            at = np.minimum(np.searchsorted(there, part), len(there) - 1)
            hit = np.flatnonzero(there[at] == part)
            first[order[edges[i] + hit]] = _load(folder, f"first-{i}")[at[hit]]
    return first


def remove_repeated_spans(documents: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that a window covers which also starts in a document with a smaller id.

    Returns the id with ``n_words``, ``n_removed`` and ``kept_text``, the words
    that stay, joined by one space.  Windows are judged on the texts as given.
    Null texts have no words.  Rows that share an id count as one document;
    a null id comes after all others.
    """
    spark = documents.sparkSession
    shards, folder = shard_count(spark), new_shared_folder(spark, "repeated-windows")
    last = np.iinfo(np.int64).max - 1
    rows = documents.select(F.col(doc_id).alias("given"), F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("id"),
                            F.col(text).alias("text"))
    _store_repeated(rows.select("id", "text"), width, folder, shards)

    def kept(batches):
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                found = words(part["text"])
                hashes, at = _windows(found, width)
                ids = part["id"].to_numpy(zero_copy_only=False)
                again = at[_first_ids(hashes, folder, shards) < ids[np.searchsorted(found.first, at, side="right") - 1]]
                change = np.zeros(len(found.hashes) + 1, np.int64)
                change[again] += 1
                change[again + width] -= 1
                stays = np.cumsum(change[:-1]) == 0
                edges = np.concatenate(([0], np.cumsum(~stays)))[found.first]
                texts = []
                for i, value in enumerate(part["text"]):
                    split = value.as_buffer().to_pybytes().split() if value.is_valid else []
                    if edges[i] < edges[i + 1]:
                        split = compress(split, stays[found.first[i]:found.first[i + 1]].tolist())
                    texts.append(b" ".join(split))
                yield pa.record_batch({
                    "given": part["given"], "n_words": pa.array(np.diff(found.first)),
                    "n_removed": pa.array(np.diff(edges)),
                    "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    kind = rows.schema["given"].dataType.simpleString()
    return (rows.mapInArrow(kept, f"given {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("given", doc_id))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    cleaned = remove_repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))

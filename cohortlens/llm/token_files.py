"""Token ids of a corpus in compressed binary files.

Documents are sorted into ranges, by id or by another order, one file each.  A
file is a sequence of groups; a group holds whole documents:

    "TOKC", then as little-endian 32-bit numbers: documents, blocks
    document ids (64 bits each), ids of each document (64 bits each)
    coded bytes of each block (32 bits each), CRC-32 of each block (32 bits each)
    the coded blocks, of 2**21 ids each but for the last

Every block decodes by itself (see ``range_coder``).  Its checksum covers its ids
and its coded bytes; one that doesn't fit is an error.  Ids are below 65,536.  Each document ends with an end
id.  Files are written under another name and renamed when complete, so a
repeated task leaves a whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import AddedToken, Tokenizer

from .arrays import new_shared_folder, runs
from .range_coder import decode_block, encode_block
from .wordhash import slices, words

_MAGIC = b"TOKC"
_BLOCK_IDS = 1 << 21
_GROUP_IDS = _BLOCK_IDS
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


class _WordIds:
    """Ids of distinct words, kept between batches; a tokenizer that drops white space sees words one by one."""

    def __init__(self, tokenizer: str, most: int = 3_000_000):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        # No word holds a tab, so a token for it tells where words end that are encoded together.
        self.tokenizer.add_special_tokens([AddedToken("\t", normalized=False)])
        self.tab = self.tokenizer.token_to_id("\t")
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def _encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each has."""
        joined = ["\t".join(found[i:i + 64]) + "\t" for i in range(0, len(found), 64)]
        # A few at a time: an encoding takes far more memory than its ids.
        ids = np.concatenate([np.array(e.ids, np.int64) for i in range(0, len(joined), 64)
                              for e in self.tokenizer.encode_batch_fast(joined[i:i + 64], add_special_tokens=False)])
        tabs = np.flatnonzero(ids == self.tab)
        return ids[ids != self.tab], np.diff(tabs, prepend=-1) - 1

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has."""
        found = words(text)
        order = np.argsort(found.hashes)
        ordered = found.hashes[order]
        begins = runs(ordered)
        distinct, example = ordered[begins], order[begins]
        back = np.empty(len(ordered), np.int64)
        back[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(ordered))))
        if len(self.known) > self.most:
            self._clear()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            data = found.data.tobytes()
            more, sizes = self._encode_words([data[found.starts[i]:found.ends[i]].decode() for i in example[new]])
            if len(more) and more.max() > 65535:
                raise ValueError("the file format holds ids below 65,536")
            place, starts = at[new], len(self.ids) + np.cumsum(sizes) - sizes
            self.known, self.begin, self.size = (np.insert(*x) for x in (
                (self.known, place, distinct[new]), (self.begin, place, starts), (self.size, place, sizes)))
            self.ids = np.concatenate((self.ids, more.astype(np.uint16)))
            at = np.searchsorted(self.known, distinct)
        sizes, starts = self.size[at][back], self.begin[at][back]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(np.concatenate(([0], ends))[found.first])


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> _WordIds:
    """Known words stay with a Python worker, for all tasks that it runs."""
    return _WordIds(tokenizer)


def _checksum(ids: np.ndarray, coded: bytes) -> int:
    return zlib.crc32(coded, zlib.crc32(ids.astype("<u2").tobytes()))


def _group(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    blocks = [ids[i:i + _BLOCK_IDS] for i in range(0, len(ids), _BLOCK_IDS)]
    coded = [encode_block(block) for block in blocks]
    return b"".join((
        _MAGIC, struct.pack("<2I", len(keys), len(blocks)), keys.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(),
        np.array([len(c) for c in coded], "<u4").tobytes(), np.array([*map(_checksum, blocks, coded)], "<u4").tobytes(), *coded))


def read_groups(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of ids, and all these ids, for each group of a file."""
    with open(path, "rb") as file:
        while head := file.read(12):
            if head[:4] != _MAGIC:
                raise ValueError(f"{path}: not a token file")
            documents, blocks = struct.unpack("<2I", head[4:])
            keys, sizes = (np.frombuffer(file.read(8 * documents), "<i8") for _ in range(2))
            coded, sums = (np.frombuffer(file.read(4 * blocks), "<u4") for _ in range(2))
            ids = []
            for i, size in enumerate(coded):
                data = file.read(int(size))
                ids.append(decode_block(data))
                if _checksum(ids[-1], data) != sums[i]:
                    raise ValueError(f"{path}: block {i} is damaged")
            yield keys, sizes, np.concatenate(ids)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      order: Column | None = None) -> DataFrame:
    """Tokenize whole texts and write them in ascending ``doc_id`` order, or in that of ``order``.

    Rows that tie follow by id, then text.  Null texts are empty: only the end
    id.  Rows with a null id are left out.  Returns one row for each file, in
    order: ``part``, ``path``, ``documents`` and ``ids``.  The tokenizer must
    drop white space and treat the words on either side of it separately.
    """
    spark = documents.sparkSession
    folder = folder or new_shared_folder(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def written(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part, coder = TaskContext.get().partitionId(), _word_ids(tokenizer)
        path, held, count, total = f"{folder}/part-{part:06d}.tok", [], 0, 0
        temporary = f"{path}.{uuid.uuid4().hex}"
        with open(temporary, "wb") as file:
            def flush():
                file.write(_group(*(np.concatenate(x) for x in zip(*held))))
                held.clear()

            for batch in batches:
                for begin, end in slices(batch["text"]):
                    ids, sizes = coder.encode(batch["text"].slice(begin, end - begin))
                    ids = np.insert(ids, np.cumsum(sizes), end_id)
                    held.append((batch["doc_id"].slice(begin, end - begin).to_numpy(zero_copy_only=False), sizes + 1, ids))
                    count, total = count + end - begin, total + len(ids)
                    if sum(len(x[2]) for x in held) >= _GROUP_IDS:
                        flush()
            if held:
                flush()
        os.replace(temporary, path)
        yield pa.record_batch({"part": pa.array([part], pa.int64()), "path": [path], "documents": [count], "ids": [total]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", (F.col("doc_id") if order is None else order).alias("place"))
    ordered = rows.repartitionByRange(parts, "place").sortWithinPartitions("place", "doc_id", "text").drop("place")
    return _run_in_small_batches(ordered.mapInArrow(written, "part long, path string, documents long, ids long"))


def _run_in_small_batches(made: DataFrame, most: str = "8m") -> DataFrame:
    """Checkpoint ``made``, whose Python functions get about ``most`` of text at a time.

    Both Spark and Python hold a batch, some of the time twice, in every task;
    by rows alone, one of long texts takes as much as the rest of the work.
    """
    spark = made.sparkSession
    session_size = spark.conf.get(_BATCH_SIZE)
    spark.conf.set(_BATCH_SIZE, most)
    try:
        return made.checkpoint()
    finally:
        spark.conf.set(_BATCH_SIZE, session_size)


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                for keys, sizes, ids in read_groups(path):
                    edges = np.concatenate(([0], np.cumsum(sizes)))
                    wide = ids.astype("<u4")
                    yield pa.record_batch({
                        "doc_id": keys, "start": start + edges[:-1], "n_tokens": sizes,
                        "ids_crc32": pa.array([zlib.crc32(wide[a:b].data) for a, b in zip(edges[:-1], edges[1:])], pa.int64())})
                    start += int(edges[-1])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents with the word-level tokenizer in ``$TOKENIZER_DIR``, and read them back."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(write_token_files(documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1))

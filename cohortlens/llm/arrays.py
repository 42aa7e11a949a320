"""Sorted integer arrays: counting by sorting, compact transport, and files that tasks map into memory."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlsplit

import numpy as np
from pyspark.sql import SparkSession


def runs(ordered: np.ndarray) -> np.ndarray:
    """Start of every run of equal values in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    begins = runs(ordered)
    return ordered[begins], np.diff(np.append(begins, len(ordered)))


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of every column for each."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = runs(keys)
    if not len(begins):
        return (keys, *(c[:0] for c in columns))
    return (keys[begins], *(np.add.reduceat(c[order], begins) for c in columns))


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array by significance, which shuffle compression shrinks well."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """Inverse of ``pack``."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def unpack_all(column, dtype: type) -> np.ndarray:
    """Concatenation of the packed arrays in an Arrow binary column."""
    parts = [unpack(x.as_buffer(), dtype) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of uniformly spread 64-bit hashes; it never falls as the hash rises."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def shard_count(spark: SparkSession) -> int:
    """Number of shards: the session's shuffle partitions, which users size by their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that every executor maps, inside ``spark.checkpoint.dir``.

    The setting must name a folder mounted on all machines: files of object
    stores can't be mapped into memory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    url = urlsplit(base)
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted folder in spark.checkpoint.dir, not {base}")
    folder = os.path.join(url.path, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array file; a repeated or speculative task replaces it by the same content at once."""
    path = os.path.join(folder, f"{name}.npy")
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


def load(folder: str, name: str) -> np.ndarray:
    """Map an array file into memory; an absent file is a shard without values."""
    path = os.path.join(folder, f"{name}.npy")
    if not os.path.exists(path):
        return np.zeros(0, np.uint64)
    values = np.load(path, mmap_mode="r") if os.path.getsize(path) > 256 else np.load(path)
    return values

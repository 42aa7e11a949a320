"""Interpolated modified Kneser-Ney model of word pairs, counted by Spark and mapped into memory.

Words are lower-cased (A-Z) maximal runs of characters other than space and
tab to carriage return; every text ends with one end token, which is also the
context of its first word.  Training takes two passes:

1. Word counts.  Every task sorts and counts the word hashes of its texts, the
   partial counts meet by hash range, and each range becomes a sorted array
   file.  A word's id is its place in the sequence of these arrays.
2. Pair counts.  Keys are ``context id << 32 | word id``, spread over shards by
   a hash of the whole key, so a frequent context doesn't gather in one task.
   What the smoothing needs of each context and word is summed per word range.

Scoring maps the files and looks the sorted words and pairs of a batch up in
them; pages come and go with use, so no worker holds the model in its heap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .arrays import (count_sorted, load, new_shared_folder, pack, runs, save, shard_count, shard_of,
                     sum_by_key, unpack, unpack_all)
from .wordhash import mix, slices, words

#: Hash that stands for the end of a text.
END = np.uint64(0x656E64)

#: Words of text that a task counts before it hands its partial counts on.
_FLUSH_WORDS = 16_000_000


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, ends included, and where each text's tokens begin."""
    found = words(text, lower=True)
    first = found.first + np.arange(len(found.first))
    tokens = np.full(first[-1], END, np.uint64)
    at = np.ones(len(tokens), bool)
    at[first[1:] - 1] = False
    tokens[at] = found.hashes
    return tokens, first


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; the end token stands before a text's first word."""
    return np.concatenate((tokens[-1:], tokens[:-1]))


def _flushed(batches: Iterator[pa.RecordBatch], of_text) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with counts, given out whenever a task has gathered enough of them."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        text = batch.column(0)
        for begin, end in slices(text):
            held.append(count_sorted(of_text(text.slice(begin, end - begin))))
            size += len(held[-1][0])
            if size >= _FLUSH_WORDS:
                yield sum_by_key(*(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
    if held:
        yield sum_by_key(*(np.concatenate(x) for x in zip(*held)))


_PARTIAL = "shard int, keys binary, counts binary"


def _partials(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row for each shard that has keys; ``keys`` are sorted by shard."""
    edges = np.searchsorted(shard, np.arange(shards + 1))
    full = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
    return pa.record_batch({
        "shard": pa.array([i for i, _, _ in full], pa.int32()),
        "keys": pa.array([pack(keys[a:b]) for _, a, b in full], pa.binary()),
        "counts": pa.array([pack(counts[a:b].astype(np.int64)) for _, a, b in full], pa.binary()),
    })


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(unpack_all(table["keys"], np.uint64), unpack_all(table["counts"], np.int64))


def _discounts(counts: list[int]) -> list[float]:
    """Discounts of items seen once, twice and more often, from the numbers of items seen 1 to 4 times."""
    n1, n2, n3, n4 = counts
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.75]
    y = n1 / (n1 + 2 * n2)
    found = [k - (k + 1) * y * b / a for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), found)]


def _discounted(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    """Counts less their discounts; 0 stays 0."""
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)


@dataclass
class NgramModel:
    """A trained model: where its files are, and the numbers that all its probabilities share."""

    folder: str
    shards: int
    sizes: list[int]
    train_tokens: int
    pair_kinds: int = 0
    pair_discounts: list[float] = field(default_factory=list)
    word_discounts: list[float] = field(default_factory=list)
    word_rest: float = 1.0

    @property
    def vocabulary(self) -> int:
        """Distinct training tokens."""
        return sum(self.sizes)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_words", "_firsts", "_facts", "_pairs")}

    @cached_property
    def _words(self) -> list[np.ndarray]:
        return [load(self.folder, f"words-{i}") for i in range(self.shards)]

    @cached_property
    def _firsts(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.sizes)))

    @cached_property
    def _facts(self) -> list[np.ndarray]:
        return [load(self.folder, f"facts-{i}") for i in range(self.shards)]

    @cached_property
    def _pairs(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(load(self.folder, f"pairs-{i}"), load(self.folder, f"pair-counts-{i}"))
                for i in range(self.shards)]

    def ids(self, ordered: np.ndarray) -> np.ndarray:
        """Ids of sorted word hashes; -1 where training has no such word."""
        found = np.full(len(ordered), -1, np.int64)
        edges = np.searchsorted(shard_of(ordered, self.shards), np.arange(self.shards + 1))
        for i in np.flatnonzero(np.diff(edges)):
            there, part = self._words[i], ordered[edges[i]:edges[i + 1]]
            if len(there):
                at = np.minimum(np.searchsorted(there, part), len(there) - 1)
                found[edges[i]:edges[i + 1]] = np.where(there[at] == part, at + self._firsts[i], -1)
        return found

    def facts(self, ids: np.ndarray) -> np.ndarray:
        """Rows of count, successors' tokens, successors seen 1, 2, 3+ times, and kinds of predecessors."""
        rows = np.zeros((len(ids), 6), np.int64)
        edges = np.searchsorted(ids, self._firsts)
        for i in np.flatnonzero(np.diff(edges)):
            rows[edges[i]:edges[i + 1]] = self._facts[i][ids[edges[i]:edges[i + 1]] - self._firsts[i]]
        return rows

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Training counts of pair keys in any order."""
        spread = shard_of(mix(keys), self.shards)
        order = np.lexsort((keys, spread))
        counts = np.zeros(len(keys), np.int64)
        edges = np.searchsorted(spread[order], np.arange(self.shards + 1))
        for i in np.flatnonzero(np.diff(edges)):
            (there, number), rows = self._pairs[i], order[edges[i]:edges[i + 1]]
            if len(there):
                at = np.minimum(np.searchsorted(there, keys[rows]), len(there) - 1)
                counts[rows] = np.where(there[at] == keys[rows], number[at], 0)
        return counts


def _pair_keys(model: NgramModel, text: pa.Array) -> np.ndarray:
    tokens, _ = _tokens(text)
    distinct, back = _distinct(tokens)
    ids = model.ids(distinct).astype(np.uint64)[back]
    return (_contexts(ids) << np.uint64(32)) | ids


def _distinct(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of every value among them."""
    order = np.argsort(tokens)
    ordered = tokens[order]
    begins = runs(ordered)
    back = np.empty(len(tokens), np.int64)
    back[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(tokens))))
    return ordered[begins], back


def train(texts: DataFrame, text: str = "text") -> NgramModel:
    """Count the words and word pairs of all rows of ``texts`` and store the model.

    Null texts count as empty, repeated texts count as often as they occur, and
    an empty table gives a model that knows no words.
    """
    spark: SparkSession = texts.sparkSession
    shards, folder = shard_count(spark), new_shared_folder(spark, "ngram-model")
    texts = texts.select(F.col(text).alias("text"))

    def word_partials(batches):
        for keys, counts in _flushed(batches, lambda x: _tokens(x)[0]):
            yield _partials(keys, counts, shard_of(keys, shards), shards)

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table["shard"][0].as_py()
        save(folder, f"words-{shard}", keys)
        save(folder, f"word-counts-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})

    stored = (texts.mapInArrow(word_partials, _PARTIAL).groupBy("shard")
              .applyInArrow(store_words, "shard int, size long, total long").collect())
    sizes = {r.shard: r.size for r in stored}
    model = NgramModel(folder, shards, [sizes.get(i, 0) for i in range(shards)], sum(r.total for r in stored))
    if model.vocabulary >= 1 << 32:
        raise ValueError("pair keys hold word ids of 32 bits; the corpus has more distinct words")

    def pair_partials(batches):
        for keys, counts in _flushed(batches, lambda x: _pair_keys(model, x)):
            shard = shard_of(mix(keys), shards)
            order = np.argsort(shard, kind="stable")
            yield _partials(keys[order], counts[order], shard[order], shards)

    def store_pairs(table: pa.Table) -> pa.Table:
        """Store a shard of pairs; return what each word range needs to know of it."""
        keys, counts = _merged(table)
        shard = table["shard"][0].as_py()
        save(folder, f"pairs-{shard}", keys)
        save(folder, f"pair-counts-{shard}", counts.astype(np.uint32) if counts.max() < 1 << 32 else counts)
        context, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = runs(context)
        sums = [np.add.reduceat(x, begins) for x in
                (counts, *((counts == k).astype(np.int64) for k in (1, 2)), (counts > 2).astype(np.int64))]
        after, kinds = count_sorted(word)
        ids = np.concatenate((context[begins], after))
        facts = np.zeros((len(ids), 5), np.int64)
        facts[:len(begins), :4] = np.stack(sums, axis=1)
        facts[len(begins):, 4] = kinds
        place = np.searchsorted(model._firsts, ids, side="right") - 1
        rows = [(i, np.flatnonzero(place == i)) for i in range(shards)]
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({
            "shard": pa.array([i for i, x in rows if len(x)] + [shards], pa.int32()),
            "keys": pa.array([pack(ids[x]) for _, x in rows if len(x)] + [None], pa.binary()),
            "counts": pa.array([pack(facts[x].T.reshape(-1)) for _, x in rows if len(x)] + [None], pa.binary()),
            "seen": pa.array([[0] * 5 for _, x in rows if len(x)] + [[*seen, len(keys)]], pa.list_(pa.int64())),
        })

    def store_facts(table: pa.Table) -> pa.Table:
        """Store what smoothing needs of a range of words; return how many have 1 to 4 predecessors."""
        shard = table["shard"][0].as_py()
        if shard == shards:
            return pa.table({"pairs": pa.array([True]), "seen": pa.array(
                [np.array(table["seen"].to_pylist()).sum(axis=0).tolist()], pa.list_(pa.int64()))})
        facts = np.zeros((model.sizes[shard], 6), np.int64)
        facts[:, 0] = load(folder, f"word-counts-{shard}")
        for keys, counts in zip(table["keys"], table["counts"]):
            ids = unpack(keys.as_buffer(), np.int64) - model._firsts[shard]
            columns = unpack(counts.as_buffer(), np.int64).reshape(5, -1)
            before = np.flatnonzero(columns[4] == 0)
            # Ids are distinct among contexts and among words, but not across both.
            facts[ids[before], 1:5] += columns[:4, before].T
            after = np.flatnonzero(columns[4])
            facts[ids[after], 5] += columns[4, after]
        save(folder, f"facts-{shard}", facts)
        seen = [int((facts[:, 5] == k).sum()) for k in (1, 2, 3, 4)] + [int((facts[:, 5] > 2).sum())]
        return pa.table({"pairs": pa.array([False]), "seen": pa.array([seen], pa.list_(pa.int64()))})

    found = (texts.mapInArrow(pair_partials, _PARTIAL).groupBy("shard")
             .applyInArrow(store_pairs, f"{_PARTIAL}, seen array<long>").groupBy("shard")
             .applyInArrow(store_facts, "pairs boolean, seen array<long>")
             .groupBy("pairs").agg(*(F.sum(F.col("seen")[i]).alias(f"n{i}") for i in range(5))).collect())
    seen = {r.pairs: list(r)[1:] for r in found}
    if seen:
        model.pair_kinds = seen[True][4]
        model.pair_discounts = _discounts(seen[True][:4])
        model.word_discounts = _discounts(seen[False][:4])
        one, two, _, _, more = seen[False]
        model.word_rest = sum(n * d for n, d in zip((one, two, more), model.word_discounts)) / model.pair_kinds
    return model


def log_probabilities(model: NgramModel, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of ``text``: log10 of its probability after the one before, and its training count.

    The third array says where each text's tokens begin.  Probabilities of all
    known words and of one unknown word add up to 1 after any context.
    """
    tokens, first = _tokens(text)
    distinct, back = _distinct(tokens)
    ids = model.ids(distinct)
    known = ids >= 0
    facts = np.zeros((len(ids), 6), np.int64)
    order = np.argsort(ids[known])
    facts[np.flatnonzero(known)[order]] = model.facts(ids[known][order])
    count, total, one, two, more, before = facts.T
    unseen = model.word_rest / (model.vocabulary + 1)
    lower = np.full(len(ids), unseen)
    rest = np.ones(len(ids))
    if model.pair_kinds:
        lower += _discounted(before, model.word_discounts) / model.pair_kinds
        d1, d2, d3 = model.pair_discounts
        rest = np.where(total > 0, (d1 * one + d2 * two + d3 * more) / np.maximum(total, 1), 1.0)
    context = _contexts(back)
    probability = rest[context] * lower[back]
    both = np.flatnonzero(known[back] & known[context])
    if len(both):
        keys = (ids[context[both]].astype(np.uint64) << np.uint64(32)) | ids[back[both]].astype(np.uint64)
        kinds, place = _distinct(keys)
        seen = _discounted(model.pair_counts(kinds), model.pair_discounts)[place]
        probability[both] += seen / np.maximum(total[context[both]], 1)
    return np.log10(probability), count[back], first


SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(rows: DataFrame, model: NgramModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score the whole text of every row; null is an empty text, which has only its end token.

    Returns the ``keep`` columns with ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (log10 probability under
    single-word counts plus one) and ``score`` (log10 probability under the
    model; perplexity is ``10 ** (-score / n_tokens)``).
    """
    kept = rows.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])

    def scored(batches):
        floor = np.log10(model.train_tokens + model.vocabulary + 1)
        for batch in batches:
            for begin, end in slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(begin, end - begin)
                values, counts, first = log_probabilities(model, part.column(part.num_columns - 1))
                at = first[:-1]
                yield pa.record_batch(
                    [*part.columns[:-1], pa.array(np.diff(first)),
                     pa.array(np.add.reduceat((counts > 0).astype(np.int64), at)),
                     pa.array(np.full(len(at), model.train_tokens)),
                     pa.array(np.add.reduceat(np.log10(counts + 1.0) - floor, at)),
                     pa.array(np.add.reduceat(values, at))],
                    names=[*part.schema.names[:-1], *(x.split()[0] for x in SCORES.split(", "))])

    return kept.mapInArrow(scored, f"{schema}, {SCORES}")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those whose id's checksum modulo 7 isn't 2 (the held-out ones)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return score(rows, train(rows.filter(~F.col("held_out"))), keep=("doc_id", "held_out"))

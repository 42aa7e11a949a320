"""Mixing of text sources to target weights, in blocks of fixed length.

The documents of each source are laid end to end and cut into blocks of
``block_words`` words.  A source's target decides how often the mix goes
through its blocks; what is left of the target takes a part of them, and the
last block only as far as needed, so every source is taken to the word.

The mix is a sequence of output shards.  How many blocks of each source a shard
gets is a multinomial draw, given the sources' totals: shard ranges are halved
and the totals dealt to the halves at random, so each shard finds its counts
and its place in every source's sequence by itself.  That place goes through a
pseudorandom permutation of the source's block numbers, and blocks are joined
to the mix by number.  All draws depend on seed, shard and source only: reruns
and repeated tasks give the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .columns import SPACED_WORDS
from .wordhash import mix as scramble

_SPACE = r"[\x20\x09-\x0D]"
_WORD_STARTS = rf"(?<={_SPACE})(?!{_SPACE}|\z)"

#: Ranges of documents in which word positions are summed up side by side.
_RANGES = 4096


@dataclass(frozen=True)
class Share:
    """A source's part of the mix: its words, and how many of them to take, repeats counted."""

    source: str | None
    size: int
    target: float

    def passes(self) -> tuple[int, int]:
        """Whole passes over the source, and words of one more."""
        return divmod(round(self.target), self.size) if self.size else (0, 0)

    def slots(self, block: int) -> int:
        whole, rest = self.passes()
        return whole * -(-self.size // block) + -(-rest // block)


def spread_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float) -> list[Share]:
    """Targets in proportion to ``weights`` that add up to ``total``.

    No target exceeds ``most`` times its source's size; what that leaves goes
    to the other sources by weight, again and again.
    """
    caps = {s: most * n for s, n in sizes.items()}
    targets, left = {s: 0.0 for s in sizes}, total
    rest = sum(weights.values())
    # In order of cap per weight, each source either meets its cap or so do none after it.
    for s in sorted(sizes, key=lambda s: caps[s] / weights[s]):
        targets[s] = min(caps[s], left * weights[s] / rest) if rest > 0 else 0.0
        left, rest = left - targets[s], rest - weights[s]
    return [Share(s, sizes[s], targets[s]) for s in sizes]


def _deal(rng: np.random.Generator, totals: np.ndarray, count: int) -> np.ndarray:
    """Part of ``totals`` that falls to ``count`` places drawn at random from all of them."""
    dealt, left = np.zeros_like(totals), int(totals.sum())
    for i, good in enumerate(map(int, totals)):
        bad = left - good
        if left < 10**9:
            dealt[i] = rng.hypergeometric(good, bad, count)
        elif left:
            # Beyond the generator's range, the normal distribution of the same mean and variance.
            mean = count * good / left
            spread = (mean * (bad / left) * ((left - count) / (left - 1))) ** 0.5
            dealt[i] = min(max(round(rng.normal(mean, spread)), 0, count - bad), good, count)
        left, count = bad, count - int(dealt[i])
    return dealt


def shard_counts(totals: np.ndarray, shard: int, per_shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source before a shard, and in it."""
    before, low, high = np.zeros_like(totals), 0, -(-int(totals.sum()) // per_shard)
    while high - low > 1:
        middle = (low + high) // 2
        left = _deal(np.random.default_rng((seed, low, high)), totals, (middle - low) * per_shard)
        if shard < middle:
            high, totals = middle, left
        else:
            low, totals, before = middle, totals - left, before + left
    return before, totals


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1, by a Feistel network."""
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    mask, value = np.uint64((1 << half) - 1), index.astype(np.uint64)
    outside = np.arange(len(value))
    while len(outside):  # values beyond the range go on until they fall into it
        high, low = value[outside] >> np.uint64(half), value[outside] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)
            high, low = low, high ^ (scramble(low + salt) & mask)
        value[outside] = (high << np.uint64(half)) | low
        outside = outside[value[outside] >= size]
    return value.astype(np.int64)


def _slots(shares: list[Share], shard: int, block: int, per_shard: int, seed: int) -> pd.DataFrame:
    """Blocks of one output shard, and how many words of each it takes."""
    before, counts = shard_counts(np.array([s.slots(block) for s in shares]), shard, per_shard, seed)
    parts = []
    for number in np.flatnonzero(counts):
        share, at = shares[number], np.arange(before[number], before[number] + counts[number])
        whole, rest = share.passes()
        blocks, full = -(-share.size // block), share.size // block
        turn, place = at // blocks, at % blocks
        chosen, take = np.empty(len(at), np.int64), np.full(len(at), block)
        for t in np.unique(turn):
            rows = np.flatnonzero(turn == t)
            key = seed * 1_000_003 + int(number) * 101 + int(t)
            if t < whole:
                chosen[rows] = permuted(place[rows], blocks, key)
                continue
            # The last pass draws full blocks; only if it needs more, the short last block follows.
            among = rows[place[rows] < full]
            chosen[among] = permuted(place[among], full, key)
            chosen[rows[place[rows] >= full]] = full
            take[rows] = np.minimum(block, rest - place[rows] * block)
        parts.append(pd.DataFrame({"number": number, "block": chosen, "take": take}))
    found = pd.concat(parts) if parts else pd.DataFrame({"number": [], "block": [], "take": []})
    order = np.random.default_rng((seed, shard, 1)).permutation(len(found))
    return found.iloc[order].assign(shard=shard, slot=np.arange(len(found)))


def _sized(documents: DataFrame, text: Column) -> DataFrame:
    return documents.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(SPACED_WORDS)), F.lit(0)).cast("long"))


def plan_shares(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> list[Share]:
    """Targets for the sources of ``sized`` (source, size), whose weights repeat in order of name, null last."""
    found = {r.source: r.total for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    names = sorted((s for s in found if s is not None), key=lambda s: s.encode()) + [None] * (None in found)
    by_name = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    return spread_targets({s: found[s] for s in names}, by_name, share * sum(found.values()), most)


def mix_pieces(sized: DataFrame, shares: list[Share], block_words: int = 1024, shard_blocks: int = 256, seed: int = 11) -> DataFrame:
    """The mix as pieces of documents: ``sized`` (id, source, size) with shard, slot, first and last word.

    Words are numbered from 0 in each document and ``last`` is one past the
    piece's end.  Documents without words give no piece, rows of the same id
    count as documents of their own, and other columns stay.  Sources are few
    enough to be listed, as their weights are; their sizes don't matter.
    """
    spark = sized.sparkSession
    numbers = spark.createDataFrame([(i, s.source) for i, s in enumerate(shares)], "number int, _source string")
    rows = sized.filter("size > 0").join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("range", F.pmod(F.xxhash64("id"), F.lit(_RANGES)))
    # Word positions in a source: sums of whole ranges first, then within each range.
    ranges = rows.groupBy("number", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("begin", F.sum("words").over(
        Window.partitionBy("number").orderBy("range")) - F.col("words")).drop("words")
    inner = Window.partitionBy("number", "range").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("until", F.sum("size").over(inner)).join(ranges, ["number", "range"])
              .withColumn("at", F.col("begin") + F.col("until") - F.col("size")).drop("begin", "until", "range"))
    cut = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words))))

    total = sum(s.slots(block_words) for s in shares)

    def filled(batches):
        for batch in batches:
            for shard in batch["id"]:
                yield _slots(shares, shard, block_words, shard_blocks, seed)

    slots = spark.range(-(-total // shard_blocks)).mapInPandas(
        filled, "number int, block long, take long, shard long, slot long")
    start = F.col("block") * block_words
    # Both sides grow with the corpus, and Spark can't foresee how many slots there are: never send them all to every worker.
    return (cut.join(slots.hint("merge"), ["number", "block"])
            .withColumn("first", F.greatest(F.lit(0), start - F.col("at")))
            .withColumn("last", F.least(F.col("size"), start + F.col("take") - F.col("at")))
            .filter("first < last").drop("number", "block", "take", "at"))


def _words_between(text: Column, first: Column, last: Column) -> Column:
    """The words ``first`` to ``last`` - 1 of a text, each with the white space after it."""
    words = F.split(text, _WORD_STARTS)
    # White space before the first word is a part of its own.
    before = F.when(text.rlike(f"^{_SPACE}"), 1).otherwise(0)
    return F.array_join(F.slice(words, (first + before + 1).cast("int"), (last - first).cast("int")), "")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix of ``documents`` (doc_id, text, source and others): one row for each piece, with its own text.

    Pieces keep their document's other columns; ``n_chars``, if there is one,
    is that of the piece.  Ids are taken to be unique.  Documents without words
    have no piece.  Rows with a null id are left out, and no target counts them.
    """
    documents = documents.filter("doc_id is not null")
    light = _sized(documents.select(F.col("doc_id").alias("id"), "source", "text"), F.col("text")).drop("text")
    pieces = mix_pieces(light, plan_shares(light), **options).select(F.struct("id", "first", "last", "size").alias("_piece"))

    first, last = F.col("_piece.first"), F.col("_piece.last")
    whole = (first == 0) & (last == F.col("_piece.size"))
    mixed = documents.join(pieces, F.col("doc_id") == F.col("_piece.id")).withColumn(
        "text", F.when(whole, F.col("text")).otherwise(_words_between(F.col("text"), first, last)))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words that the mix takes of it.

    Rows with a repeated id or none are documents of their own.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = _sized(documents.select(F.col("doc_id").alias("id"), "source", "text"), F.col("text")).drop("text")
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    shares = plan_shares(sized)
    taken = mix_pieces(sized, shares).groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    targets = spark.createDataFrame([(s.source, s.size, float(s.target)) for s in shares],
                                    "_source string, source_size long, target double")
    return (sized.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))

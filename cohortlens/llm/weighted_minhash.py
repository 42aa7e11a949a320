"""Near-duplicate groups by weighted MinHash signatures of word shingles.

A text is the multiset of its five-word shingles, and two texts are near
duplicates if the weighted Jaccard similarity of their multisets, the sum of
the smaller counts over the sum of the larger ones, is 0.8 or more.

Signatures follow BagMinHash.  A shingle's weight axis is cut at 0, 1, 2, 4, 8
and so on; every piece has its own Poisson process of points in time, which the
hash of shingle and piece determines.  A point has a place on the weight axis
and counts for a text whose weight reaches beyond it.  Each point falls to one
of the signature's slots, and a slot keeps its earliest point.  Equal slots are
as likely as the two multisets are similar, without bias.  Points are drawn
only up to the time by which all slots of a text have one.

Texts whose bands of slots agree are candidates.  In each bucket every text is
first compared with the bucket's most connected text and with its neighbour in a
pseudorandom order, which joins most groups with few comparisons.  In buckets
that still hold several groups every pair is compared, block by block inside the
tasks, so no pair that could join two groups is left out.  Comparisons count the
whole multisets.  Groups are the connected components of the links found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .arrays import runs
from .wordhash import mix, slices, window_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 26
ROWS = 5

#: Texts that one task compares with each other or with another block.
BLOCK = 400

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number, hash and count; and the number of words of each text.

    A text of one to four words is one shingle.
    """
    found = words(text, lower=True)
    sizes = np.diff(found.first)
    padded = np.concatenate((found.hashes, np.zeros(SHINGLE_WORDS, np.uint64)))
    hashes = window_hashes(padded, SHINGLE_WORDS)[:len(found.hashes)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(hashes)) + SHINGLE_WORDS <= found.first[1:][owner]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    hashes, owner = hashes[whole], owner[whole]
    if len(short):
        own = [np.concatenate((found.hashes[found.first[i]:found.first[i + 1]],
                               np.zeros(SHINGLE_WORDS - sizes[i], np.uint64))) for i in short]
        hashes = np.concatenate((hashes, *(window_hashes(x, SHINGLE_WORDS) for x in own)))
        owner = np.concatenate((owner, short))
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + _GOLDEN))
    order = np.argsort(keys)
    begins = runs(keys[order])
    first = order[begins]
    return owner[first], hashes[first], np.diff(np.append(begins, len(keys))), sizes


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def signatures(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """One row of ``slots`` point hashes for each text; zeros for a text without shingles."""
    result = np.zeros((texts, slots), np.uint64)
    weight = np.bincount(owner, counts, texts)
    missing, patience = np.flatnonzero(weight > 0), 6.0
    while len(missing):
        until = np.zeros(texts)
        until[missing] = slots * (np.log(slots) + patience) / weight[missing]
        rows = np.flatnonzero(until[owner] > 0)
        slot, time, name = _points(owner[rows], hashes[rows], counts[rows], until, slots)
        order = np.argsort(-time)
        flat = result.reshape(-1)
        flat[slot[order]] = name[order]  # the earliest point is written last
        open_slots = np.zeros(texts * slots, bool)
        open_slots[slot] = True
        missing = missing[~open_slots.reshape(texts, slots)[missing].all(axis=1)]
        patience *= 3
    return result


def _points(owner, hashes, counts, until, slots):
    """Slot, time and hash of all points up to each text's time that its weights reach."""
    found = []
    low, width = 0, 1
    while len(owner):
        process = mix(hashes + np.uint64(int(_GOLDEN) * (low + 1) % 2**64))
        text, state, reach = owner, process, counts - low
        time = np.zeros(len(text))
        while len(text):
            state = mix(state + _GOLDEN)
            time = time - np.log(_uniform(state)) / width
            on = np.flatnonzero(time <= until[text])
            text, state, reach, time = text[on], state[on], reach[on], time[on]
            place = mix(state ^ np.uint64(0x5851F42D4C957F2D))
            slot = (place >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)
            inside = np.flatnonzero((place & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)
                                    < reach.astype(np.uint64))
            found.append((text[inside] * slots + slot[inside].astype(np.int64), time[inside], place[inside]))
        low, width = low + width, low + width
        more = counts > low
        owner, hashes, counts = owner[more], hashes[more], counts[more]
    return tuple(np.concatenate(x) for x in zip(*found))


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash of every band of slots, its number included."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    total = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN), rows.shape[:2])
    for i in range(ROWS):
        total = mix(total * _GOLDEN + rows[:, :, i])
    return total


def _signed(batches):
    for batch in batches:
        for begin, end in slices(batch["text"]):
            part = batch.slice(begin, end - begin)
            owner, hashes, counts, sizes = shingles(part["text"])
            bands = _bands(signatures(owner, hashes, counts, len(part), BANDS * ROWS)).view(np.int64)
            lines = words(part["text"], lower=True)
            place = np.arange(len(lines.hashes)) - np.repeat(lines.first[:-1], sizes)
            content = []
            for salt in (1, 2):  # two hashes of the word sequence
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
                    mix(lines.hashes + _GOLDEN * (np.uint64(salt) + np.uint64(2) * place.astype(np.uint64))))))
                content.append(np.diff(sums[lines.first]).view(np.int64))
            empty = sizes == 0
            yield pa.record_batch({
                "id": part["id"], "c1": pa.array(content[0], mask=empty), "c2": pa.array(content[1], mask=empty),
                "shingles": pa.array(np.maximum(sizes - SHINGLE_WORDS + 1, 1)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1)))})


def _similar(batches):
    """Pairs whose texts' multisets are similar enough."""
    for batch in batches:
        for begin, end in slices(batch["one"]):
            part = batch.slice(begin, end - begin)
            keys, counts, totals = [], [], np.zeros(len(part))
            for side in ("one", "other"):
                owner, hashes, number, _ = shingles(part[side])
                keys.append(mix(hashes ^ mix(owner.astype(np.uint64) + _GOLDEN)))
                counts.append(number)
                totals += np.bincount(owner, number, len(part))
                if side == "one":
                    first_owner = owner
            order = np.argsort(keys[1])
            there = keys[1][order]
            at = np.minimum(np.searchsorted(there, keys[0]), max(len(there) - 1, 0))
            same = np.flatnonzero(there[at] == keys[0]) if len(there) else np.zeros(0, np.int64)
            both = np.minimum(counts[0][same], counts[1][order[at[same]]])
            shared = np.bincount(first_owner[same], both, len(part))
            yield part.select(["a", "b"]).filter(pa.array(shared >= SIMILARITY * (totals - shared) - 1e-9))


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id of its connected component, for every id in ``links`` (a, b).

    Alternates two steps that link the neighbours of an id to its smallest
    neighbour, until nothing changes; each round is checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b").distinct())
        # Edges to smaller neighbours only: they and the id itself join the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
        before = now


def _links(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are near duplicates."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    some = rows.join(wanted, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    return (pairs.join(some.withColumnsRenamed({"id": "a", "text": "one"}), "a")
            .join(some.withColumnsRenamed({"id": "b", "text": "other"}), "b")
            .select("a", "b", "one", "other").mapInArrow(_similar, "a long, b long"))


def overlaps(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of texts the summed smaller counts of their shingles, and each text's number of shingles."""
    owner, hashes, counts, _ = shingles(text)
    # A shingle's first, second, ... occurrence are elements of their own, so that multisets become sets.
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements, owner = mix(np.repeat(hashes, counts) + _GOLDEN * nth.astype(np.uint64)), np.repeat(owner, counts)
    order = np.argsort(elements)
    begins = runs(elements[order])
    sizes = np.diff(np.append(begins, len(order)))
    shared = np.repeat(sizes > 1, sizes)
    column = np.repeat(np.cumsum(sizes > 1) - 1, sizes)[shared]
    row, total = owner[order][shared], np.zeros((len(text), len(text)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (first, first + 4096)))
        held = np.zeros((len(text), 4096), np.float32)
        held[row[part], column[part] - first] = 1
        total += held @ held.T
    return total, np.bincount(owner, minlength=len(text))


def _joined(table: pa.Table) -> pa.Table:
    """Links that connect exactly those texts of ``table`` (id, text) that chains of near duplicates connect."""
    both, sizes = overlaps(table["text"].combine_chunks())
    near = both >= SIMILARITY * (sizes[:, None] + sizes - both) - 1e-6
    np.fill_diagonal(near, True)
    least, before = np.arange(len(sizes)), None
    while before is None or (least != before).any():
        before = least
        least = np.where(near, least, len(sizes)).min(axis=1)
        least = np.minimum(least, least[least])
    ids, more = table["id"].to_numpy(), np.flatnonzero(least != np.arange(len(sizes)))
    return pa.table({"a": ids[more], "b": ids[least[more]]})


def _rest(rows: DataFrame, placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) among the texts of all buckets that still hold several groups, where every pair is compared.

    A bucket of more than ``BLOCK`` texts is dealt to as many tasks as it has
    pairs of blocks.  Each gives out at most one link per text.
    """
    members = placed.join(groups, "id", "left").select("band", "id", "size", F.coalesce("group", "id").alias("group"))
    mixed = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    members = members.join(mixed.select("band"), "band", "left_semi").checkpoint()
    texts = rows.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    last = F.ceil(F.col("size") / BLOCK).cast("int") - 1
    block = F.pmod(F.xxhash64("id"), last + 1).cast("int")
    tasks = members.select("band", "id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(
        F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))).alias("blocks"))
    return (tasks.join(texts, "id").groupBy("band", "blocks")
            .applyInArrow(lambda table: _joined(table.select(["id", "text"])), "a long, b long").distinct())


def duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of every row with ``group_id``, the smallest id among its near duplicates.

    Words are lower-cased (A-Z).  Texts of equal words are copies and need no
    comparison.  Null texts and texts without words are in no group but their
    own; rows with a null id get the group of their text's copies, or null.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = rows.mapInArrow(_signed, "id long, c1 long, c2 long, shingles long, bands array<long>").checkpoint()
    texts = (signed.filter("c1 is not null and id is not null").groupBy("c1", "c2")
             .agg(F.min("id").alias("first"), F.min("bands").alias("bands"), F.min("shingles").alias("shingles")).checkpoint())
    placed = texts.select(F.col("first").alias("id"), "shingles", F.explode("bands").alias("band"))
    sizes = placed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    placed = placed.join(sizes, "band").checkpoint()
    degree = placed.groupBy("id").agg(F.sum("size").alias("degree"))
    placed = placed.join(degree, "id")
    centre = placed.groupBy("band").agg(F.max(F.struct("degree", (-F.col("id")).alias("least"))).alias("top"))
    stars = placed.join(centre, "band").select("id", (-F.col("top.least")).alias("to"))
    # Neighbours in pseudorandom order; a salt by the hash keeps large buckets out of one task.
    spread = F.xxhash64("id", "band")
    near = Window.partitionBy("band", F.pmod(F.shiftrightunsigned(spread, 40), F.ceil(F.col("size") / 1000))).orderBy(spread, "id")
    chains = placed.select("id", F.lead("id").over(near).alias("to"))
    pairs = (stars.union(chains).filter("id <> to")
             .select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct().checkpoint())
    links = _links(rows, pairs).checkpoint()
    groups = connected_groups(links)
    more = _rest(rows, placed, groups).checkpoint()
    if not more.isEmpty():
        groups = connected_groups(links.union(more))
    classes = texts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "c1", "c2", F.coalesce("group", "first").alias("class"))
    return signed.select("id", "c1", "c2").join(classes, ["c1", "c2"], "left").select(
        F.col("id").alias(doc_id), F.coalesce("class", "id").alias("group_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the id of its near-duplicate group, and whether it is the one to keep."""
    groups = duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))

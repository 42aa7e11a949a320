"""Cheapest repair of conversations into an optional system turn and pairs of user and assistant turns.

A Viterbi search reads each conversation once, in the order of its turns.  It
keeps the best edits for every role that the repaired turns may end with: at
most four survivors.  Their edits form a tree.  What all survivors share is
final and leaves the tree at once, so memory holds one byte for each edit that
is still open.  Equally cheap survivors are compared by all their open edits;
their order is kept from turn to turn, which makes each comparison one step.

The digest of a conversation is one chain over its repaired turns, so a
conversation passes through one task, as a stream that is never gathered.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: White space around and between words.
SPACE = " \t\n\x0b\f\r"

#: What each edit costs; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Roles by initial that may follow the initial at the left; "" is the beginning.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The user or assistant turn that may follow.
_PAIRED = {"": ("u", "user"), "s": ("u", "user"), "u": ("a", "assistant"), "a": ("u", "user")}
#: _EXTRA[x][y]: by at most how much a survivor ending in x ends dearer than one ending in y from here on.
_EXTRA = {
    "": {"s": 0, "u": 3, "a": 0},
    "s": {"": 6, "u": 3, "a": 6},
    "u": {"": 7, "s": 3, "a": 3},
    "a": {"": 4, "s": 0, "u": 3},
}
_LEGAL = {"su", "ua", "au"}


class _Edits:
    """A stretch of edits; the stretches that follow it are its branches."""

    __slots__ = ("letters", "parent", "branches")

    def __init__(self, letters: str, parent: _Edits | None):
        self.letters, self.parent, self.branches = bytearray(letters, "ascii"), parent, []


class Repair:
    """The survivors of one conversation.

    ``add`` takes the next turn and ``finish`` ends the conversation; both
    return the edits that became final: K keep, R give the other role, D
    delete, I insert an empty turn.
    """

    def __init__(self):
        self._root = _Edits("", None)
        # Ending, cost, edits and digest of each survivor, by the order of their edits.
        self._survivors = [("", 0, self._root, hashlib.sha256())]
        self.cost, self.digest = 0, ""

    def add(self, role: str, text: str, unusable: bool, truncated: bool) -> str:
        """``unusable`` turns must go; ``truncated`` ones cost more if they stay."""
        best = {}

        def offer(ending, *way):
            if ending not in best or way < best[ending]:
                best[ending] = way

        stays = TRUNCATED if truncated else 0
        for rank, (ending, cost, _, _) in enumerate(self._survivors):
            offer(ending, cost + DELETE, rank, "D")
            if unusable:
                continue
            after = _PAIRED[ending][0]
            for last, paid, edits in ((ending, cost + stays, ""), (after, cost + stays + INSERT, "I")):
                if role[:1] and role[0] in _FOLLOWS[last]:
                    offer(role[0], paid, rank, edits + "K")
                offer(_PAIRED[last][0], paid + REROLE, rank, edits + "R")
        kept = [(rank, edits, ending, cost) for ending, (cost, rank, edits) in best.items()
                if not any(other != ending and best[other][0] + _EXTRA[other][ending] < cost for other in best)]
        self._follow(sorted(kept), role, text)
        return self._final()

    def finish(self) -> str:
        """Complete the last pair, choose the cheapest survivor, and set ``cost`` and ``digest``."""
        missing = {"": 0, "s": 2, "u": 1, "a": 0}
        cost, rank = min((cost + INSERT * missing[ending], rank)
                         for rank, (ending, cost, _, _) in enumerate(self._survivors))
        ending = self._survivors[rank][0]
        self._follow([(rank, "I" * missing[ending], "a" if missing[ending] else ending, cost)], "", "")
        self.cost, self.digest = cost, self._survivors[0][3].hexdigest()
        return self._final()

    def _follow(self, kept: list[tuple[int, str, str, int]], role: str, text: str) -> None:
        """Replace the survivors by those that follow from them: (rank followed, edits, ending, cost), in order."""
        survivors = []
        uses = [sum(k[0] == rank for k in kept) for rank in range(len(self._survivors))]
        for rank, edits, ending, cost in kept:
            before, _, path, digest = self._survivors[rank]
            if uses[rank] > 1:
                digest = digest.copy()
                path.branches.append(_Edits(edits, path))
                path = path.branches[-1]
            else:
                path.letters += edits.encode()
            for edit in edits:
                if edit == "D":
                    continue
                after, paired = _PAIRED[before]
                turn = (paired, "") if edit == "I" else (role, text) if edit == "K" else (paired, text)
                digest.update(f"{chr(10) if before else ''}{turn[0]}:{turn[1]}".encode())
                before = role[0] if edit == "K" else after
            survivors.append((ending, cost, path, digest))
        for rank, (_, _, path, _) in enumerate(self._survivors):
            if not uses[rank]:
                self._drop(path)
        self._survivors = survivors

    def _drop(self, path: _Edits) -> None:
        """Cut off a dead end; a stretch left with one branch joins it."""
        parent = path.parent
        parent.branches.remove(path)
        if len(parent.branches) == 1:
            only = parent.branches[0]
            parent.letters += only.letters
            only.letters, only.parent = parent.letters, parent.parent
            if only.parent is None:
                self._root = only
            else:
                only.parent.branches[only.parent.branches.index(parent)] = only

    def _final(self) -> str:
        letters = self._root.letters.decode()
        self._root.letters.clear()
        return letters


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one partition and in order."""
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    words = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(F.length(words) == 0, "blank").when(F.col("again"), "duplicate")
             .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated"))
    return (turns.withColumn("again", again)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and an iterator of its ``(conv_id, turn, role, text, fault)`` rows."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    for part in iter(lambda: list(islice(rows, size)), []):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _summary(conv_id, rows: Iterator[tuple]) -> tuple:
    repair, audit, illegal, distinct = Repair(), [], 0, 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    for _, turn, role, text, fault in rows:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + role[:1] not in _LEGAL
        before = role[:1]
        audit.append(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    audit.append(repair.finish())
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, repair.cost, "".join(audit), repair.digest


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and its cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, null first, then by role and text.
    Null roles and texts count as empty, rows with a null ``conv_id`` as one
    conversation.  Each turn counts for its first fault: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no end mark).
    ``gaps`` are turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles don't follow each other.  ``audit`` has
    the edits' initials in order; of equally cheap repairs the one that sorts
    first is taken.  ``repaired_sha256`` is the digest of the repaired turns,
    as lines of ``role:text``.
    """
    longs = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([conversations.schema["conv_id"], *(StructField(name, LongType()) for name in longs),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    arrow = to_arrow_schema(schema)
    return _ordered_turns(conversations).mapInArrow(
        lambda batches: _in_batches((_summary(*c) for c in _by_conversation(batches)), arrow), schema)


def _repaired(conv_id, rows: Iterator[tuple]) -> Iterator[tuple]:
    repair, waiting, before, position = Repair(), deque(), "", 0

    def done(edits):
        nonlocal before, position
        for edit in edits:
            role, text = ("", "") if edit == "I" else waiting.popleft()
            if edit != "D":
                role = role if edit == "K" else _PAIRED[before][1]
                yield conv_id, position, role, text
                before, position = role[0], position + 1

    for _, _, role, text, fault in rows:
        waiting.append((role, text))
        yield from done(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    yield from done(repair.finish())


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns after the repairs of ``repair_conversations``: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    A turn is passed on as soon as its edit is final; texts wait until then.
    """
    schema = StructType([conversations.schema["conv_id"], StructField("position", LongType()),
                         StructField("role", StringType()), StructField("text", StringType())])
    arrow = to_arrow_schema(schema)
    return _ordered_turns(conversations).mapInArrow(
        lambda batches: _in_batches((t for c in _by_conversation(batches) for t in _repaired(*c)), arrow), schema)

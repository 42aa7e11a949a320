"""Repairs of short made-up conversations, against all possible edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from cohortlens.llm.conversation_repair import repair_conversations, repaired_turns

PATTERN = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost, edits and repaired turns of the cheapest repair, by trying every edit of every turn."""

    @lru_cache(maxsize=None)
    def rest(i, roles, inserted=0):
        """Best (cost, edits, turns) from turn i on, behind ``roles``: nothing, s, u or a."""
        options = []
        if i == len(rows) and roles in ("", "a"):
            options.append((0, "", ()))
        paired = {"": "user", "s": "user", "a": "user", "u": "assistant"}[roles]
        follows = {"": "su", "s": "u", "a": "u", "u": "a"}[roles]
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            cost, edits, turns = rest(i + 1, roles)
            options.append((cost + 4, "D" + edits, turns))
            if fault not in ("blank", "duplicate"):
                stays = 3 if fault == "truncated" else 0
                if role and role[0] in follows:
                    cost, edits, turns = rest(i + 1, role[0])
                    options.append((cost + stays, "K" + edits, ((role, text), *turns)))
                cost, edits, turns = rest(i + 1, paired[0])
                options.append((cost + 3 + stays, "R" + edits, ((paired, text), *turns)))
        if inserted < 3:
            cost, edits, turns = rest(i, paired[0], inserted + 1)
            options.append((cost + 3, "I" + edits, ((paired, ""), *turns)))
        return min(options) if options else (10**9, "", ())

    faults, seen = [], set()
    for role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                      "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults, rest(0, "")


def conversations(count=400, seed=5):
    """Made-up conversations of up to nine turns, many of them faulty."""
    rng = random.Random(seed)
    texts = ["Yes.", "No?", "Go on", "  ", "", "Well!\n", "é ", "Fine. "]
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    for conv_id in range(count):
        rows = []
        for turn in range(rng.randrange(10)):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.6 else rng.choice(roles)
            rows.append((turn + (turn > 4), role, f"{turn}." if rng.random() < 0.6 else rng.choice(texts)))
        yield conv_id, rows


def test_repairs_equal_trying_all_edits(spark):
    made = dict(conversations())
    frame = spark.createDataFrame([(c, *r, "x", 1) for c, rows in made.items() for r in rows],
                                  "conv_id long, turn int, role string, text string, audit string, fault int").repartition(5)
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    turns = {}
    for r in sorted(repaired_turns(frame).collect()):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == {c for c, rows in made.items() if rows}
    for conv_id, row in found.items():
        rows = [r[1:] for r in made[conv_id]]
        faults, (cost, audit, repaired) = cheapest(rows)
        assert (row.cost, row.audit) == (cost, audit), rows
        assert PATTERN.fullmatch("".join(role[0] for role, _ in repaired))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        assert turns.get(conv_id, []) == list(repaired)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row.gaps == (len(rows) > 5)
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_odd_turns(spark):
    """Null ids, turns, roles and texts, repeated rows, and a long conversation whose repair stays open to its end."""
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (1, None, "user", "Hi."), (1, None, "user", "Hi."),
            (1, 0, "assistant", "Hi."), (2, None, "user", None), *((3, t, "user", f"{t}.") for t in range(20_001))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert (found[None].audit, found[None].cost, found[None].gaps, found[None].blank) == ("DKI", 7, 0, 1)
    assert (found[1].audit, found[1].duplicate, found[1].illegal, found[1].gaps) == ("KDK", 1, 1, 0)
    assert (found[2].audit, found[2].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert found[3].cost == 3 * 10_001 and len(found[3].audit) > 20_000
    assert repair_conversations(frame.limit(0)).count() == 0

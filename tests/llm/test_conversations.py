"""Repairs against a search over all edits of short conversations.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from playmart.llm.conversations import repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}
COLUMNS = "conv_id long, turn long, role string, text string, key string, part string, state string"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def brute_force(turns):
    """(cost, audit, repaired lines) of the cheapest edits, trying all of them."""
    found = faults(turns)
    best = None
    every = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in found]
    inserts = ["", "u", "a", "ua", "au"]
    for edits in product(*every):
        for added in product(inserts, repeat=len(turns) + 1):
            cost, roles, audit, lines = 0, "", "", []
            for k in range(len(turns) + 1):
                for r in added[k]:
                    cost, roles, audit = cost + 2, roles + r, audit + "I"
                    lines.append(f"{ROLES[r]}:")
                if k == len(turns):
                    break
                (_, role, text), edit = turns[k], edits[k]
                audit += edit[0]
                if edit == "D":
                    cost += 3
                    continue
                role = ROLES[edit[1]] if edit[0] == "R" else role
                cost += (2 if edit[0] == "R" else 0) + (found[k] == "truncated")
                roles += role[:1]
                lines.append(f"{role}:{text}")
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, lines)
    return best


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], COLUMNS).repartition(3)


def test_cheapest_edits(spark):
    pick = random.Random(5)
    conversations = {}
    for conv_id in range(120):
        turns = pick.sample(range(6), pick.randint(1, 3))
        texts = ["Yes.", "No!", "so", " \t", "Why?\n"]
        roles = ["user", "assistant", "system", "user", "assistant", "tool"]
        conversations[conv_id] = [(t, pick.choice(roles), pick.choice(texts)) for t in sorted(turns)]
    rows = table(spark, [(c, *t) for c, turns in conversations.items() for t in turns])
    repairs = repair_conversations(rows).cache()
    lines = {}
    for r in repaired_turns(rows, repairs).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: r for r in repairs.collect()}
    assert len(found) == len(conversations)
    for conv_id, turns in conversations.items():
        cost, audit, repaired = brute_force(turns)
        own = found[conv_id]
        assert (own.cost, own.audit) == (cost, audit), turns
        assert own.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert lines.get(conv_id, []) == repaired
        kinds = faults(turns)
        assert (own.blank, own.duplicate, own.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        numbers = [t for t, _, _ in turns]
        assert own.gaps == numbers[-1] - numbers[0] + 1 - len(numbers)
        initials = [r[0] for _, r, _ in turns]
        assert own.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_parts_of_a_long_conversation_join(spark):
    pick = random.Random(8)
    rows = [(c, k, pick.choice(["user", "assistant"]), pick.choice([f"{k}.", f"{k}", "again."])) for c, n in ((1, 5000), (2, 7), (3, 8)) for k in range(n)]
    whole = repair_conversations(table(spark, rows)).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        parts = repair_conversations(table(spark, rows), part=7).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(whole) == sorted(parts)


def test_odd_turns(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "user", "Hello."),
        (1, None, "user", "First."),
        (1, 3, "user", "First."),
        (1, 3, "user", "First."),
        (2, 2, None, "Who?"),
        (3, 7, "user", "Twice."),
        (3, 7, "user", "Twice."),
        (4, 0, "user", "w. " * 300_000),
    ]
    found = {r.conv_id: tuple(r)[1:-1] for r in repair_conversations(table(spark, rows)).collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        None: (0, 1, 0, 0, 1, 5, "DKI"),
        1: (0, 0, 2, 0, 2, 8, "KDDI"),
        2: (0, 0, 0, 0, 0, 3, "D"),
        3: (0, 0, 1, 0, 1, 5, "KDI"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert repair_conversations(table(spark, rows).limit(0)).count() == 0

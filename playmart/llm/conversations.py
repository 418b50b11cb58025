"""Repair of damaged conversations by the cheapest edits that make their roles alternate.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns can be kept, given another role, deleted or
inserted.  Turns reach one task in order, and the cheapest way to each of four
states is carried from turn to turn and from batch to batch, so a conversation
may be larger than a worker's memory.  What is remembered of a turn is four
bytes, one for each state: the way into it.  These leave the task as rows, a part
of a conversation at a time, and are followed backwards in a second step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # what edits cost, and keeping a text that breaks off

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = 4
NEEDED = ["user", "user", "assistant", "user"]  # the role that may follow
AFTER = [2, 2, 3, 2]  # the state after it
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}  # by state and first letter of a role
LACKING = [0, 2, 1, 0]  # turns to insert before a conversation may end
EDITS = "DKR"
FAR = 6  # more than any state can save over another one
PART = 1 << 20  # turns whose moves make one row


@dataclass(frozen=True)
class Move:
    """The cheapest way into a state: from which one, with how many inserted turns, and what becomes of the turn."""

    start: int
    state: int
    inserted: int
    edit: str
    role: str | None  # a new role

    def code(self) -> int:
        return self.start | self.inserted << 2 | EDITS.index(self.edit) << 4


@cache
def _moves(standing: tuple, gone: bool, cut_off: bool, initial: str) -> tuple[tuple, int, tuple[Move, ...], bytes]:
    """(next standing, cost, moves, their codes by state) for one turn.

    ``standing`` has, for each state that can be reached, its cost above the
    cheapest one and its place in the alphabetical order of all edits so far.
    Costs of edits so far differ by little between useful states, so few
    standings exist.
    """
    ways: dict[int, list] = {}
    for start, stand in enumerate(standing):
        if stand is None:
            continue
        state = start
        for inserted in range(3):
            options = [("D", DELETE, state, None)]
            if not gone:
                options.append(("R", RELABEL + CUT_OFF * cut_off, AFTER[state], NEEDED[state]))
                if (state, initial) in KEPT:
                    options.append(("K", CUT_OFF * cut_off, KEPT[state, initial], None))
            for edit, cost, end, role in options:
                key = (stand[0] + INSERT * inserted + cost, stand[1], "I" * inserted + edit)
                ways.setdefault(end, []).append((key, Move(start, end, inserted, edit, role)))
            state = AFTER[state]
    best = {end: min(options, key=lambda o: o[0]) for end, options in ways.items()}
    least = min(key[0] for key, _ in best.values())
    best = {end: way for end, way in best.items() if way[0][0] - least <= FAR}
    order = sorted({key[1:] for key, _ in best.values()})
    standing = tuple((best[q][0][0] - least, order.index(best[q][0][1:])) if q in best else None for q in range(STATES))
    moves = tuple(move for _, move in best.values())
    return standing, least, moves, bytes(best[q][1].code() if q in best else 255 for q in range(STATES))


def _added(state: int, count: int) -> tuple[bytes, int]:
    """``count`` inserted turns from ``state`` on, as text, and the state after them."""
    text = b""
    for _ in range(count):
        text += (b"\n" if state else b"") + NEEDED[state].encode() + b":"
        state = AFTER[state]
    return text, state


@dataclass
class _Conversation:
    """What is known of a conversation up to some turn."""

    standing: tuple = ((0, 0), None, None, None)
    texts: dict = field(default_factory=lambda: {0: hashlib.sha256()})
    cost: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    first: int | None = None
    last: int | None = None
    turns: int = 0
    before: tuple | None = None
    moves: bytearray = field(default_factory=bytearray)
    part: int = 0

    def add(self, numbered: bool, turn: int, role: str, text: str, seen: bool) -> None:
        if numbered:
            self.first = turn if self.first is None else self.first
            self.turns += self.last != turn
            self.last = turn
        end = text.rstrip(BLANKS)
        blank = not end
        duplicate = not blank and (seen or self.before == (numbered, turn, role, text))
        cut_off = not blank and end[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += cut_off and not duplicate
        self.illegal += self.before is not None and self.before[2][:1] + role[:1] not in ("su", "ua", "au")
        self.before = (numbered, turn, role, text)
        self.standing, cost, moves, codes = _moves(self.standing, blank or duplicate, cut_off, role[:1])
        self.cost += cost
        self.moves += codes
        texts, body = {}, b":" + text.encode()
        for move in moves:
            so_far = self.texts[move.start].copy()
            added, state = _added(move.start, move.inserted)
            so_far.update(added)
            if move.edit != "D":
                so_far.update((b"\n" if state else b"") + (move.role or role).encode() + body)
            texts[move.state] = so_far
        self.texts = texts

    def rows(self, conv_id: int, end: bool) -> dict:
        """The moves since the last part; at the end also the figures of the conversation."""
        row = {"conv_id": conv_id, "part": self.part, "moves": bytes(self.moves)} | dict.fromkeys(FIGURES)
        self.moves, self.part = bytearray(), self.part + 1
        if end:
            ends = {q: (s[0] + INSERT * LACKING[q], s[1]) for q, s in enumerate(self.standing) if s}
            state = min(ends, key=ends.get)
            self.texts[state].update(_added(state, LACKING[state])[0])
            gaps = self.last - self.first + 1 - self.turns if self.turns else 0
            found = (state, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + ends[state][0], self.texts[state].hexdigest())
            row |= zip(FIGURES, found)
        return row


FIGURES = ["state", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "repaired_sha256"]
PARTS = "conv_id long, part int, moves binary, " + ", ".join(f"{c} {'string' if c == FIGURES[-1] else 'long'}" for c in FIGURES)


def _walk(batches: Iterator[pd.DataFrame], part: int) -> Iterator[pd.DataFrame]:
    """Moves and figures of conversations whose turns arrive in order."""
    current, known, rows, size = None, None, [], 0

    def ready() -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["conv_id", "part", "moves", *FIGURES])
        return frame.astype({c: "Int64" for c in ["conv_id", *FIGURES[:-1]]})

    for batch in batches:
        for conv_id, *turn in batch[["key", "numbered", "turn", "role", "text", "seen"]].itertuples(index=False, name=None):
            if known is None or conv_id != current:
                if known:
                    rows.append(known.rows(_id(current), end=True))
                current, known = conv_id, _Conversation()
            elif len(known.moves) >= STATES * part:
                rows.append(known.rows(_id(current), end=False))
            known.add(*turn)
            size += 1
            if size >= 10_000 and rows:
                yield ready()
                rows, size = [], 0
    if known:
        rows.append(known.rows(_id(current), end=True))
    if rows:
        yield ready()


def _id(key: str) -> int | None:
    return int(key) if key else None


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of conversations whose parts arrive from last to first."""
    state, pieces, figures = None, [], None
    for batch in batches:
        rows = []
        for row in batch.to_dict("records"):
            if not pd.isna(row["state"]):
                state, figures = int(row["state"]), row
                pieces = ["I" * LACKING[state]]
            moves, edits = row["moves"], []
            for at in range(len(moves) - STATES, -1, -STATES):
                code = moves[at + state]
                edits.append(EDITS[code >> 4] + "I" * (code >> 2 & 3))
                state = code & 3
            pieces.append("".join(edits))
            if row["part"] == 0:
                rows.append({c: figures[c] for c in ["conv_id", *FIGURES[1:]]} | {"audit": "".join(pieces)[::-1]})
        if rows:
            yield pd.DataFrame(rows)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a text key for their conversation; a null role or text is a single space."""
    return turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )


ORDER = ["numbered", "turn", "role", "text"]


def repair_conversations(turns: DataFrame, part: int = PART) -> DataFrame:
    """The faults of every conversation in rows of conv_id, turn, role and text, and the cheapest repair.

    Turns are taken by number, those without one first, and those of one number
    by role and text.  Rows without a conv_id make up one conversation.  Returns
    for each conv_id:

    - gaps: numbers missing between its first and last turn
    - blank, duplicate, truncated: turns by their first fault: no text, role and
      text as in an earlier turn, no mark at the end of the text
    - illegal: neighbours whose roles may not follow each other
    - cost: of the cheapest edits.  A new role costs 2, a deletion 3, an inserted
      empty turn 2, and 1 each truncated turn left.  Blank and duplicate turns must go.
    - audit: these edits as letters (Keep, Rerole, Delete, Insert), the first in
      the alphabet of equally cheap ones
    - repaired_sha256: checksum of the repaired turns as lines of ``role:text``
    """
    turns = _ordered(turns)
    digest = F.unhex(F.md5(F.concat_ws("\n", "role", "text")))
    place = F.struct("numbered", "turn")
    # Only texts of several turns come back to the turns; copies of one turn are neighbours in the order.
    again = turns.groupBy("key", digest.alias("digest")).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    again = again.where("first != last").select("key", "digest", "first")
    marked = turns.withColumn("digest", digest).join(again, ["key", "digest"], "left")
    marked = marked.select("key", *ORDER, F.coalesce(F.col("first") < place, F.lit(False)).alias("seen"))
    walked = marked.repartition("key").sortWithinPartitions("key", *ORDER).mapInPandas(lambda b: _walk(b, part), PARTS)
    parts = walked.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"))
    names = ["conv_id", *FIGURES[1:-1], "audit", FIGURES[-1]]
    kinds = {"audit": "string", FIGURES[-1]: "string"}
    columns = ["conv_id", *FIGURES[1:], "audit"]
    return parts.mapInPandas(_follow, ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns)).select(*names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place from 0, turn (null if inserted), role, text.

    ``repairs`` is what ``repair_conversations`` returned for the same turns.
    """
    plans = repairs.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"),
        F.lit(0).alias("kind"),
        F.lit(False).alias("numbered"),
        F.lit(0).cast("long").alias("turn"),
        F.lit("").alias("role"),
        F.col("audit").alias("text"),
    )
    rows = plans.unionByName(_ordered(turns).withColumn("kind", F.lit(1)))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, place, state = "", 0, 0, 0
        for batch in batches:
            out = []
            for key, kind, numbered, turn, role, text in batch[["key", "kind", *ORDER]].itertuples(index=False, name=None):
                if kind == 0:
                    audit, at, place, state = text, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role = NEEDED[state] if edit == "R" else role
                        state = AFTER[state] if edit == "R" else KEPT[state, role[:1]]
                        out.append((_id(key), place, turn if numbered else None, role, text))
                        place += 1
                while at < len(audit) and audit[at] == "I":
                    out.append((_id(key), place, None, NEEDED[state], ""))
                    at, place, state = at + 1, place + 1, AFTER[state]
            if out:
                frame = pd.DataFrame(out, columns=["conv_id", "place", "turn", "role", "text"])
                yield frame.astype({"conv_id": "Int64", "turn": "Int64"})

    ordered = rows.repartition("key").sortWithinPartitions("key", "kind", *ORDER)
    return ordered.mapInPandas(apply, "conv_id long, place long, turn long, role string, text string")

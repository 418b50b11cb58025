"""Secrets in texts: fixed patterns, and literals that source code or configuration assigns to sensitive names.

A text is split into names, strings and signs, from which assignments are read:
``name = "literal"``, ``"name": "literal"``, ``name: type = "literal"``,
``table["name"] = "literal"``, ``NAME=literal`` and arguments of calls.  A name that is
assigned on to a sensitive one makes its own literals sensitive.  A literal's
score is that of the most sensitive name it reaches, times how much it looks random.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import by_text_size

# Kinds of places, with their patterns and the least characters of the last group (the whole match without one).
PATTERNS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
# What a text must hold for a pattern to be tried.
HINTS = {"assign": "(?i)password|passwd|secret|token|api_?key", "access": "AKIA", "hex": "[0-9a-f]{16}"}
LITERAL = "literal"
KINDS = [*PATTERNS, LITERAL]

# How sensitive a name is by the words in it; of two words both must occur.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "pwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "token": 1.0,
    "credential": 1.0,
    "credentials": 1.0,
    "apikey": 1.0,
    "api key": 1.0,
    "access key": 1.0,
    "private key": 1.0,
    "encryption key": 1.0,
    "signing key": 1.0,
    "bearer": 0.9,
    "auth": 0.7,
    "salt": 0.6,
}
SENSITIVE_HINT = "(?i)" + "|".join(sorted({words.split()[0] for words in SENSITIVE}))
LIKELY = 0.5  # least score of a reported literal
RANDOM_BITS = 40  # of information, from which on a literal looks random
PLACEHOLDER = re.compile(r"(?i)[<{$%]|example|change.?me|placeholder|your[_-]|redacted|\*{3}|x{4}|\.{3}")

TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\\n]|\\.)*"|(?<!\w)'(?:[^'\\\n]|\\.)*'|`[^`\n]*`)
    |(?P<assign>:=|=>|(?<![=!<>:])=(?!=)|(?<!:):(?!:))
    |(?P<join>\+)
    |(?P<word>[^\s"'`,;:=+(){}<>|&\[\]]+)
    |(?P<mark>\n|[^\s])""",
    re.VERBOSE,
)
NAME = re.compile(r"-{0,2}([A-Za-z_$@][\w$.@-]*)")
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
BARE = re.compile(r"""[^\s"'`,;(){}<>\[\]]+""")  # a value without quotes


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int, bool]]]]:
    """(name, values) of every assignment; a value is (start, end, whether quoted)."""
    tokens = [(m.lastgroup, m.start(), m.end()) for m in TOKEN.finditer(text)]
    tokens.append(("mark", len(text), len(text)))
    for i, (kind, _, _) in enumerate(tokens):
        if kind != "assign" or i == 0:
            continue
        before = i - 1
        if before and text[tokens[before][1]] == "]":  # table["name"]
            before -= 1
        kind, start, end = tokens[before]
        name = NAME.fullmatch(text[start + 1 : end - 1] if kind == "string" else text[start:end]) if kind in ("string", "word") else None
        if not name:
            continue
        at = i + 1
        while tokens[at][0] == "word" and tokens[at + 1][0] == "assign" and text[tokens[at][2]] in " =":  # a type, or a further name
            at += 2
        values = []
        while True:
            kind, start, end = tokens[at]
            if kind == "string":
                values.append((start + 1, end - 1, True))
            elif kind == "word":
                end = BARE.match(text, start).end()
                if text[end : end + 1] == "(":  # the result of a call is no literal
                    break
                values.append((start, end, False))
            else:
                break
            while tokens[at][1] < end:
                at += 1
            if tokens[at][0] != "join":
                break
            at += 1
        if values:
            yield name[1], values


def sensitivity(name: str) -> float:
    """How sensitive a name is, from 0 to 1."""
    words = {w.lower() for w in NAME_WORDS.findall(name)}
    return max((score for needed, score in SENSITIVE.items() if words.issuperset(needed.split())), default=0.0)


def looks_random(literal: str, quoted: bool) -> float:
    """How much a literal looks like a generated secret, from 0 to 1."""
    if not literal:
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    score = min(1.0, bits / RANDOM_BITS)
    if PLACEHOLDER.search(literal):
        score *= 0.1
    if re.search(r"\s", literal) or not (quoted or re.search(r"\d", literal)):  # a sentence, or a word of one
        score *= 0.4
    return score


def sensitive_literals(text: str) -> dict[tuple[int, int], tuple[float, str]]:
    """(score, sensitive name) of likely secrets by their place in the text."""
    found = list(assignments(text))
    known = {name for name, _ in found}
    reached: dict[str, tuple[float, str]] = {}
    uses: dict[str, list[str]] = {}
    for name, values in found:
        uses.setdefault(name, []).extend(text[a:b] for a, b, quoted in values if not quoted and text[a:b] in known)
    # From the most sensitive names to the constants they are made of.
    for name in sorted(known, key=sensitivity, reverse=True):
        waiting = [name] if sensitivity(name) else []
        while waiting:
            constant = waiting.pop()
            if constant not in reached:
                reached[constant] = (sensitivity(name), name)
                waiting += uses[constant]
    literals: dict[tuple[int, int], tuple[float, str]] = {}
    for name, values in found:
        if name not in reached:
            continue
        for start, end, quoted in values:
            if quoted or text[start:end] not in known:
                score = reached[name][0] * looks_random(text[start:end], quoted)
                if score >= LIKELY:
                    literals[start, end] = max((score, reached[name][1]), literals.get((start, end), (0.0, "")))
    return literals


def _matching(texts: pa.Array, hint: str) -> list[int]:
    return np.flatnonzero(pc.match_substring_regex(texts, hint).to_numpy(zero_copy_only=False)).tolist()


def find_secrets(texts: pa.Array) -> list[list[tuple]]:
    """(start, kind, end, name, score) of the secrets of each text, by start, then in the order of KINDS."""
    texts = pc.fill_null(texts, "")
    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, (pattern, least) in PATTERNS.items():
        search = re.compile(pattern)
        for i in _matching(texts, HINTS[kind]):
            for match in search.finditer(texts[i].as_py()):
                if len(match[match.lastindex or 0]) >= least:
                    found[i].append((match.start(), kind, match.end(), None, 1.0))
    for i in _matching(texts, SENSITIVE_HINT):
        for (start, end), (score, name) in sensitive_literals(texts[i].as_py()).items():
            found[i].append((start, LITERAL, end, name, score))
    for places in found:
        places.sort(key=lambda p: (p[0], KINDS.index(p[1]), p[2]))
    return found


def secret_places(docs: DataFrame) -> DataFrame:
    """doc_id and ``places`` of secrets for every row of doc_id and text.

    A place has a kind, start and end in characters (the end is the first one
    after it), the sensitive name that a literal was assigned to, and a score
    from 0 to 1.  Places of different kinds may overlap.  Null and empty texts
    have none; rows of one doc_id are handled on their own.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            places = [[dict(zip(("start", "kind", "end", "name", "score"), p)) for p in own] for own in find_secrets(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "places": pa.array(places, pa.list_(pa.struct(fields)))})

    schema = "doc_id long, places array<struct<kind: string, start: long, end: long, name: string, score: double>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all of ``documents``.

    Returns doc_id, the number of places of each fixed pattern, base_sha256 (a
    checksum of these places), and spans: all places as kind:start:end.
    """
    found = secret_places(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("places", lambda p: p["kind"] == kind)).cast("long")
    joined = lambda places: F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(joined(F.filter("places", lambda p: p["kind"] != LITERAL)), 256).alias("base_sha256"),
        joined(F.col("places")).alias("spans"),
    )

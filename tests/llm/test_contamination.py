"""Benchmark passages against a plain scan of every document for every window."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from playmart.llm import contamination
from playmart.llm.contamination import benchmark_contamination, contaminated_documents
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text


def words(text: str | None) -> list[str]:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def scanned(docs, items) -> list[tuple]:
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    rows = []
    for doc_id, text in docs:
        own, hit, held = words(text), set(), set()
        for length in lengths if doc_id is not None else ():
            for at in range(len(own) - length + 1):
                if (window := tuple(own[at : at + length])) in windows:
                    hit |= set(range(at, at + length))
                    held |= windows[window]
        held = sorted(str(i) for i in held if i is not None)
        rows.append((doc_id, len(own), len(hit), len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=repr)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r)[:6] for r in df.collect()), key=repr)


@pytest.mark.parametrize("sent_to_tasks", [True, False])
def test_planted_passages_and_odd_rows(spark, documents, odd_rows, monkeypatch, sent_to_tasks):
    if not sent_to_tasks:
        monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", 0)
    passage = made_up_text(21, 14)
    items = [("b", passage), ("a", passage), ("short", "Gone, fishing"), ("dots", "a a a a a a a a a a a"), ("none", None), (None, made_up_text(22, 10)), ("", "..."), ("long", made_up_text(23, 300))]
    docs = odd_rows + [
        (20, "x " + passage.upper().replace(" ", "--") + " y"),
        (21, " ".join(passage.split()[:9])),
        (22, "we have gone fishing; gone fishing gone"),
        (23, "a " * 13),
        (24, made_up_text(22, 10)),
        (25, " ".join(passage.split()[2:12]) + " z " + made_up_text(23, 400)),
        (26, passage),
    ]
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id string, text string, word string")
    expected = scanned(docs, items)
    assert sum(r[-1] for r in expected) >= 6
    assert rows_of(contaminated_documents(documents(docs), benchmark)) == expected


def test_rows_of_one_id_do_not_share_passages(spark, documents):
    passage = made_up_text(24, 12)
    found = contaminated_documents(documents([(1, passage), (1, "clean"), (1, passage)]), spark.createDataFrame([("i", passage)], "item_id string, text string"))
    assert sorted(r["n_hit"] for r in found.collect()) == [0, 12, 12]


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert rows_of(contaminated_documents(documents([(1, "a b")]), nothing)) == scanned([(1, "a b")], [])
    assert contaminated_documents(documents([]), spark.createDataFrame([("i", "a")], "item_id string, text string")).count() == 0


def test_whole_table(spark):
    root = data_dir("sf0.01")
    read = lambda name, key: [(r[key], r["text"]) for r in pq.read_table(f"{root}/{name}.parquet", columns=[key, "text"]).to_pylist()]
    assert rows_of(benchmark_contamination(spark, root)) == scanned(read("documents", "doc_id"), read("benchmark", "item_id"))

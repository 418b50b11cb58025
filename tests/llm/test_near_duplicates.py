"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from playmart.llm import near_duplicates as near
from playmart.llm.near_duplicates import near_duplicate_groups, near_duplicates
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text


def shingles(text: str | None) -> frozenset:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def groups(rows) -> dict[int, tuple[int, int]]:
    """(set size, smallest id of the group) of every id, by comparing all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    by_set: dict[frozenset, int] = {}
    for d in sorted(sets):
        if sets[d]:
            group[top(d)] = top(by_set.setdefault(sets[d], d))
    firsts = sorted(by_set.values())
    for i, a in enumerate(firsts):
        for b in firsts[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {d: (len(sets[d]), top(d)) for d in sets}


def found(df) -> dict[int, tuple[int, int]]:
    rows = df.collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for at in places:
        words[at] = f"changed{at}"
    return " ".join(words)


def test_copies_chains_and_strangers(documents):
    base = made_up_text(1, 200)
    rows = [(10 + k, made_up_text(100 + k, 80)) for k in range(40)]
    rows += [(60, base), (61, base.upper()), (62, base.replace(" ", " \n"))]
    # Each link of the chain changes one more place; its ends are less alike than 0.75.
    rows += [(70 + k, changed(base, list(range(0, 15 * k, 15)))) for k in range(1, 12)]
    rows += [(1, None), (2, ""), (3, "  \n"), (4, "a b"), (5, "A  B"), (6, "a b c"), (7, " ")]
    assert found(near_duplicate_groups(documents(rows))) == groups(rows)


def test_large_groups_of_different_copies(documents):
    base, other = made_up_text(2, 150), made_up_text(3, 150)
    rows = [(k, changed(base, [k % 150, (7 * k) % 150])) for k in range(700)]
    rows += [(1000 + k, changed(other, [k % 150])) for k in range(150)]
    assert found(near_duplicate_groups(documents(rows))) == groups(rows)


def test_few_components_of_a_large_group_are_left_to_tiles(documents, monkeypatch):
    base, left = made_up_text(7, 150), []
    pick = random.Random(7)
    # Copies with one change are linked with all others; those with three, hardly with one another.
    rows = [(k, changed(base, pick.sample(range(5, 145), 3 if k % 2 else 1))) for k in range(900)]
    between = near._links_between

    def links(filed, components, *rest):
        left.append(components.select("component").distinct().count())
        return between(filed, components, *rest)

    monkeypatch.setattr(near, "_links_between", links)
    assert found(near_duplicate_groups(documents(rows))) == groups(rows)
    assert left[0] < 50


def test_documents_that_share_only_a_frequent_passage_are_not_compared_all_with_all(documents, monkeypatch):
    passage, pairs = made_up_text(8, 110), []
    pick = random.Random(8)
    rows = [(k, f"{passage} {made_up_text(2000 + k, pick.randint(40, 50))}") for k in range(900)]
    # Some have a near copy, of about the same size or shorter.
    rows += [(1000 + k, changed(rows[k][1], [70])) for k in range(0, 900, 9)]
    rows += [(2000 + k, rows[k][1].rsplit(" ", 12)[0]) for k in range(0, 900, 7)]
    between = near._links_between

    def links(filed, components, *rest):
        under = near._mixed_keys(filed.select("key", "doc_id").join(components, "doc_id"))
        pairs.append(under.selectExpr("coalesce(sum(n * (n - n_largest)), 0) AS pairs").first()["pairs"])
        return between(filed, components, *rest)

    monkeypatch.setattr(near, "_links_between", links)
    assert found(near_duplicate_groups(documents(rows))) == groups(rows)
    assert pairs[0] < 1000 * len(rows)


def test_rows_without_an_id_and_repeated_ids(documents):
    text = made_up_text(4, 30)
    rows = near_duplicate_groups(documents([(None, text), (5, text), (5, text), (9, text), (None, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True),
        (0, 0, True),
        (5, 5, True),
        (5, 5, True),
        (9, 5, False),
    ]


def test_each_text_of_a_repeated_id_is_linked(documents):
    one, other = made_up_text(5, 60), made_up_text(6, 60)
    rows = near_duplicate_groups(documents([(7, one), (7, other), (8, other), (9, one), (3, changed(other, [5]))])).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(3, 3), (7, 3), (7, 7), (8, 3), (9, 7)]


def test_an_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_whole_tables(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    assert found(near_duplicates(spark, data_dir(scale))) == groups([(r["doc_id"], r["text"]) for r in rows])

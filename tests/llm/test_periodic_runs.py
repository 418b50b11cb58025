"""Repeated stretches against a search that tries every period at every place."""

from __future__ import annotations

import random

import pyarrow as pa

from playmart.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute_force(text):
    words = (text or "").split()  # the texts of these tests hold ASCII white space only
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            if length >= max(6, 4 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    dropped = {k for s, n, p in found for k in range(s + p, s + n)}
    return sorted(found, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(words) if k not in dropped)


def check(texts):
    runs, collapsed = find_runs(pa.array(texts, pa.string()))
    for text, own, rest in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        assert ([(r["start"], r["length"], r["period"]) for r in own], rest) == brute_force(text)


def test_random_repeats_of_every_size():
    pick = random.Random(3)
    texts = []
    for _ in range(400):
        words = []
        while len(words) < pick.choice([5, 40, 300]):
            passage = pick.choices("abcdefgh"[: pick.choice([1, 2, 3, 8])], k=pick.choice([1, 2, 3, 4, 5, 7, 8, 9, 13, 16, 31, 40]))
            words += (passage * 12)[: int(len(passage) * pick.uniform(0.5, 9))]
        texts.append(" ".join(words))
    check(texts)


def test_repeats_within_repeats():
    inner = "a a a a a a b " * 5 + "c "
    sturmian = ["a", "a b"]
    while len(sturmian[-1]) < 600:
        sturmian.append(f"{sturmian[-1]} {sturmian[-2]}")
    check([inner * 6, "x " * 1000, "x y " * 500 + "x x " * 10, " ".join(sturmian[-1].split() * 5), "ab abab " * 9])


def test_long_period():
    passage = " ".join(f"w{k}" for k in range(5000))
    runs, collapsed = find_runs(pa.array([f"before {passage} {passage} {passage} {passage} w0 after"]))
    assert runs.to_pylist() == [[{"start": 1, "length": 20_001, "period": 5000}]]
    assert collapsed.to_pylist() == [f"before {passage} after"]


def test_odd_rows(spark, documents, odd_rows):
    rows = [*odd_rows, (9, "no no no no no no"), (9, "no no no no no")]
    found = periodic_runs(documents(rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found if r.doc_id in (1, 2, 3, 9)} == {
        (1, (), ""),
        (2, (), ""),
        (3, (), ""),
        (9, ((0, 6, 1),), "no"),
        (9, (), "no no no no no"),
    }
    assert periodic_runs(documents(rows).limit(0)).count() == 0


def test_digests_name_the_longest_run(documents):
    rows = [(1, "a a a a a a x b c b c b c b c b"), (2, "a a a a a a b b b b b b"), (3, "a b")]
    found = {r.doc_id: r for r in run_digests(periodic_runs(documents(rows))).collect()}
    assert [tuple(found[k])[1:6] for k in (1, 2, 3)] == [(2, 7, 9, 2, 4500), (2, 0, 6, 1, 6000), (0, None, None, None, None)]
    assert found[3].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

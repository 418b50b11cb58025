"""License scans: phrases against a plain search, templates against their wording."""

from __future__ import annotations

from importlib.resources import files

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm.license_templates import FULL_TEXTS, PHRASES, TEMPLATES
from playmart.llm.licenses import Automaton, LicenseScanner, document_licenses, license_places
from tests.conftest import data_dir
from tests.llm.test_contamination import words


def phrases(text: str | None) -> list[tuple[int, str]]:
    own = words(text)
    wanted = [(p.split(), label) for p, label in PHRASES.items()]
    return [(at, label) for at in range(len(own)) for phrase, label in wanted if own[at : at + len(phrase)] == phrase]


TEMPLATE = "<<optional>>copyright <<any:2>><<end>> use it <<optional>>freely<<end>> as is"


@pytest.mark.parametrize(
    ("text", "end"),
    [
        ("use it as is", 4),
        ("use it freely as is", 5),
        ("copyright use it as is", 5),
        ("copyright ann bo use it as is now", 7),
        ("copyright ann bo cy use it as is", None),
        ("use it very freely as is", None),
        ("use it as", None),
    ],
)
def test_regions_of_templates(text, end):
    numbers = {w: k for k, w in enumerate("copyright use it freely as is".split())}
    assert Automaton(TEMPLATE, numbers).match([numbers.get(w, -1) for w in text.split()], 0) == end


def test_templates_have_to_hold_together():
    with pytest.raises(ValueError):
        Automaton("<<optional>>a", {"a": 0})
    with pytest.raises(ValueError):
        Automaton("<<optional>>a<<end>>", {"a": 0})


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


def labels_of(text: str) -> set[str]:
    _, places = LicenseScanner(TEMPLATES, PHRASES).scan(pa.array([text]))
    return {label for *_, label, phrase in places if not phrase}


@pytest.mark.parametrize(
    ("text", "label"),
    [
        (GNU.format("General", "2"), "gpl-2.0-notice"),
        (GNU.format("General", "3"), "gpl-3.0-notice"),
        (GNU.format("Lesser General", "2.1"), "lgpl-2.1-notice"),
        (GNU.format("Affero General", "3"), "agpl-3.0-notice"),
        ("This is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0-notice"),
    ],
)
def test_notices_of_source_files(text, label):
    assert labels_of(text) == {label}


@pytest.mark.parametrize("label", FULL_TEXTS)
def test_long_licenses_have_to_be_whole(label):
    text = files("playmart.llm").joinpath("license_texts", f"{FULL_TEXTS[label][0]}.txt").read_text("utf-8")
    assert label in labels_of(f"x {text} y")
    assert label not in labels_of(text[: len(text) // 2]) | labels_of(text[len(text) // 2 :])


def test_an_altered_disclaimer_is_another_license():
    # The altered wording is made up for this test.
    assert labels_of(MIT) == {"mit-text"}
    assert not labels_of(MIT.replace("WITHOUT WARRANTY", "WITH A WARRANTY"))


def test_very_few_words(documents):
    found = license_places(documents([(1, "GNU General"), (2, "mit"), (3, "")], partitions=1)).collect()
    assert [r["places"] for r in found] == [[], [], []] and sorted(r["n_words"] for r in found) == [0, 1, 2]


def test_wording_in_odd_rows(documents, odd_rows):
    rows = odd_rows + [(30, f"x {MIT.upper()}."), (31, MIT.replace("free of charge", "for a fee")), (32, "mit license, MIT License cc by cc-by")]
    found = {r["doc_id"]: r for r in license_places(documents(rows)).collect()}
    labels = lambda d: {p["label"] for p in found[d]["places"] if not p["phrase"]}
    assert labels(30) == {"mit-text"} and not labels(31)
    assert sorted((p["first"], p["label"]) for p in found[32]["places"]) == [(0, "mit"), (2, "mit"), (4, "cc-by"), (6, "cc-by")]
    assert found[1]["n_words"] == 0 and found[1]["places"] == []
    assert license_places(documents([])).count() == 0


def test_whole_table(spark):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    expected = {}
    for doc in docs:
        held = phrases(doc["text"])
        starts = [at for at, _ in held]
        expected[doc["doc_id"]] = (len(words(doc["text"])), len(held), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in held})))
    rows = document_licenses(spark, data_dir("sf0.01")).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == expected
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows)

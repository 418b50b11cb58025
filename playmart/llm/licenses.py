"""Licenses named or quoted in documents, by matching marked-up templates.

A template is compiled to an automaton over words: optional regions may be
skipped, replaceable ones take any words up to their limit, and all other
wording has to match exactly.  Automata run only in texts that hold every
mandatory word of their template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import by_text_size
from playmart.llm.license_templates import PHRASES, TEMPLATES

#: ASCII characters other than letters and digits end a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK = re.compile(r"<<(optional|end|any:\d+)>>|([^\s<]+)")
OTHER = -1  # a word that no template or phrase has


class Automaton:
    """Accepts the wordings of one template, given as word numbers."""

    def __init__(self, template: str, numbers: Mapping[str, int]):
        self.steps: list[dict[int, int]] = [{}]  # by state: the state after each word
        self.wild: dict[int, int] = {}  # by state: the state after any word
        self.free: dict[int, set[int]] = {}  # by state: states reached without a word
        self.mandatory: set[int] = set()
        state, opened = 0, []
        for mark, word in MARK.findall(template):
            if mark == "optional":
                opened.append(state)
            elif mark == "end":
                self._skip(opened.pop(), state)
            elif mark:
                first = state
                after = []
                for _ in range(int(mark[4:])):
                    self.wild[state] = self._new()
                    state = self.wild[state]
                    after.append(state)
                for early in [first, *after[:-1]]:
                    self._skip(early, state)
            else:
                either = [numbers[w] for w in word.split("|")]
                if not opened and len(either) == 1:
                    self.mandatory.add(either[0])
                after_word = self._new()
                self.steps[state].update(dict.fromkeys(either, after_word))
                state = after_word
        if opened:
            raise ValueError("optional region without an end")
        self.last = state
        self.known: dict[tuple[frozenset[int], int], frozenset[int]] = {}
        self.start = self._reach({0})
        if self.last in self.start:
            raise ValueError("template without mandatory wording")
        self.openings = {w for s in self.start for w in self.steps[s]}

    def _new(self) -> int:
        self.steps.append({})
        return len(self.steps) - 1

    def _skip(self, start: int, end: int) -> None:
        self.free.setdefault(start, set()).add(end)

    def _reach(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.free.get(todo.pop(), ()):
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)

    def match(self, words: list[int], start: int) -> int | None:
        """The end of the longest accepted wording from ``start`` on."""
        states, end = self.start, None
        for at in range(start, len(words)):
            key = states, words[at]
            if key not in self.known:
                after = {self.steps[s][words[at]] for s in states if words[at] in self.steps[s]}
                after |= {self.wild[s] for s in states if s in self.wild}
                self.known[key] = self._reach(after)
            states = self.known[key]
            if not states:
                break
            if self.last in states:
                end = at + 1
        return end


class LicenseScanner:
    """Finds the places of phrases and templates in batches of texts."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]):
        vocabulary = sorted({w for t in templates.values() for _, e in MARK.findall(t) if e for w in e.split("|")} | {w for p in phrases for w in p.split()})
        numbers = {w: k for k, w in enumerate(vocabulary)}
        self.vocabulary = pa.array(vocabulary, pa.string())
        self.phrases = [([numbers[w] for w in p.split()], label) for p, label in phrases.items()]
        self.automata = [(Automaton(t, numbers), label) for label, t in templates.items()]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, int, str, bool]]]:
        """(words of each text, places as text index, first word, length, label, whether a phrase)."""
        split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
        owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        if not len(codes):
            return np.zeros(len(texts), np.int64), []
        real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
        number = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.vocabulary), OTHER).to_numpy(zero_copy_only=False)
        owner, words = owner[real], number[codes[real]]
        count = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(count) - count
        places = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for k, word in enumerate(phrase[1:], start=1):
                at = at[(words[at + k] == word) & (owner[at + k] == owner[at])]
            places += [(int(owner[a]), int(a - first[owner[a]]), len(phrase), label, True) for a in at]
        known = words != OTHER
        pairs = np.unique(words[known].astype(np.int64) * len(texts) + owner[known])
        holders = np.split(pairs % len(texts), np.searchsorted(pairs, np.arange(1, len(self.vocabulary)) * len(texts)))
        for automaton, label in self.automata:
            texts_with = None
            for word in sorted(automaton.mandatory, key=lambda w: len(holders[w])):
                texts_with = holders[word] if texts_with is None else np.intersect1d(texts_with, holders[word], assume_unique=True)
                if not len(texts_with):
                    break
            for text in texts_with.tolist():
                own = words[first[text] : first[text] + count[text]].tolist()
                at = 0
                while at < len(own):
                    end = automaton.match(own, at) if own[at] in automaton.openings else None
                    if end is not None:
                        places.append((text, at, end - at, label, False))
                    at = end or at + 1
        return count, places


def license_places(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words and ``places`` of every row: label, first word, length and whether a phrase.

    Words are runs of letters and digits with A-Z in lower case, counted from 0.
    Null and empty texts have no words and no places.  Templates may not begin
    with a replaceable region.
    """
    kind = pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, phrases)
        for batch in by_text_size(batches):
            count, places = scanner.scan(batch.column("text"))
            listed: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for text, first, length, label, phrase in places:
                listed[text].append({"first": first, "length": length, "label": label, "phrase": phrase})
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(count), "places": pa.array(listed, kind)})

    schema = "doc_id long, n_words long, places array<struct<first: long, length: long, label: string, phrase: boolean>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses of all of ``documents``.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the smallest and largest start of one), base_labels, labels
    (those of templates too) and score: 1 where a template matched, 0.5 where
    only a phrase did, else 0.
    """
    found = license_places(spark.read.parquet(f"{root}/documents.parquet")).withColumn("base", F.filter("places", lambda p: p["phrase"]))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").alias("first_word"),
        F.array_max("base.first").alias("last_word"),
        joined("base").alias("base_labels"),
        joined("places").alias("labels"),
        F.when(F.exists("places", lambda p: ~p["phrase"]), 1.0).when(F.size("base") > 0, 0.5).otherwise(0.0).alias("score"),
    )

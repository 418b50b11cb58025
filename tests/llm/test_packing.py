"""Packed sequences: every id once and in place, no sequence too long, little padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from playmart.llm.encoding import vocabulary_file
from playmart.llm.packing import difference, pack_documents, packed_sequences, windows
from tests.conftest import data_dir
from tests.llm.test_token_files import plain

VOCABULARY = "byte_bpe_50k.json"


def assert_gapless(pieces, capacity: int) -> dict[int, int]:
    """Lengths of the sequences, after a check of their pieces."""
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    lengths = {}
    for sequence, held in by_sequence.items():
        at = 0
        for offset, length in sorted(held):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
        lengths[sequence] = at
    return lengths


def test_differencing_balances_better_than_longest_first():
    sizes = np.random.default_rng(3).integers(1, 513, 600)
    longest_first = np.zeros(64)
    for size in np.sort(sizes)[::-1]:
        longest_first[longest_first.argmin()] += size
    sums = np.bincount(difference(sizes, 64), weights=sizes, minlength=64)
    assert sums.sum() == sizes.sum() and np.ptp(sums) < np.ptp(longest_first)


def test_windows_are_added_when_one_would_overflow():
    assert np.bincount(windows(np.array([6, 6, 6]), 10)).tolist() == [1, 1, 1]
    assert len(windows(np.array([], np.int64), 10)) == 0


@pytest.mark.parametrize("capacity", [2048, 16, 1])
def test_every_id_is_packed_once(documents, odd_rows, capacity):
    rows = [r for r in odd_rows if capacity > 1 or len(r[1] or "") < 1000]
    pieces = pack_documents(documents(rows), vocabulary_file(VOCABULARY), 1, capacity).collect()
    assert_gapless(pieces, capacity)
    alone = plain(VOCABULARY)
    expected = sorted((d or 0, np.array([*alone(t), 1], "<u4").tobytes()) for d, t in rows)
    texts = defaultdict(dict)
    for p in pieces:
        texts[p["doc_id"] or 0].setdefault(p["start"], []).append((bytes(p["ids"]), p["doc_tokens"]))
    for doc_id in {d for d, _ in expected}:
        own = [ids for d, ids in expected if d == doc_id]
        # Repeated ids have as many ids in all as their texts together.
        held = [ids for parts in texts[doc_id].values() for ids, _ in parts]
        assert sum(map(len, held)) == sum(map(len, own))
        if len(own) == 1:
            assert b"".join(texts[doc_id][s][0][0] for s in sorted(texts[doc_id])) == own[0]
            assert {4 * total for parts in texts[doc_id].values() for _, total in parts} == {len(own[0])}


def test_an_empty_table(documents):
    assert pack_documents(documents([]), vocabulary_file(VOCABULARY), 1).count() == 0


def test_little_padding_on_a_whole_table(spark):
    lengths = assert_gapless(packed_sequences(spark, data_dir("sf0.01")).collect(), 2048)
    assert sum(lengths.values()) >= 0.98 * 2048 * len(lengths)

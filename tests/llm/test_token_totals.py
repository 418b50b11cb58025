"""Token totals after inserts, deletes, revisions, repeats and failures."""

from __future__ import annotations

import pytest

from playmart.llm.encoding import vocabulary_file
from playmart.llm.token_totals import TokenTotals, corpus_token_totals, count_tokens, deleted, inserted, revised
from playmart.session import new_run_dir
from tests.conftest import data_dir

COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), COUNTS)


def as_dict(df) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_signed_changes(spark, counts):
    totals = TokenTotals(spark, new_run_dir(spark, "test-totals"))
    first = counts((1, "web", "en", "t", 10), (2, "web", "en", "t", 5), (3, None, None, "t", None))
    totals.commit("monday", inserted(first))
    totals.commit("monday", inserted(first))  # repeated after a failure further on
    assert as_dict(totals.totals()) == {("web", "en", "t"): (2, 15), (None, None, "t"): (1, 0)}
    totals.commit("tuesday", deleted(counts((2, "web", "en", "t", 5))))
    totals.commit("wednesday", revised(counts((1, "web", "en", "t", 10)), counts((1, "web", "de", "t", 12))))
    assert as_dict(totals.totals()) == {("web", "de", "t"): (1, 12), (None, None, "t"): (1, 0)}


def test_a_batch_that_fails_counts_for_nothing(spark, counts, monkeypatch):
    totals = TokenTotals(spark, new_run_dir(spark, "test-totals"))
    totals.commit("one", inserted(counts((1, "web", "en", "t", 10))))
    monkeypatch.setattr(totals, "commits", "/dev/null/nowhere")
    with pytest.raises(Exception):
        totals.commit("two", inserted(counts((2, "web", "en", "t", 7))))
    monkeypatch.undo()
    assert as_dict(totals.totals()) == {("web", "en", "t"): (1, 10)}
    totals.commit("two", inserted(counts((2, "web", "en", "t", 7))))
    assert as_dict(totals.totals()) == {("web", "en", "t"): (2, 17)}


def test_an_empty_batch(spark, counts):
    totals = TokenTotals(spark, new_run_dir(spark, "test-totals"))
    totals.commit("none", inserted(counts()))
    assert totals.totals().count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_totals_equal_a_fresh_count(spark, scale):
    tokenizers = {n: vocabulary_file(f"{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k")}
    counted = count_tokens(spark.read.parquet(f"{data_dir(scale)}/documents.parquet"), tokenizers)
    fresh = counted.groupBy("source", "lang", "tokenizer").agg({"*": "count", "n_tokens": "sum"})
    assert as_dict(corpus_token_totals(spark, data_dir(scale))) == as_dict(fresh)

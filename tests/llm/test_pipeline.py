"""The corpus pipeline on documents with known faults, and its stages on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm.toxicity import fit_toxicity, toxicity_scores
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text


def test_stages_drop_what_they_name(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, root)
        assert left.columns == columns
        assert left.join(before, "doc_id", "left_anti").count() == 0 < left.count() < before.count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    share = lambda table, column, value: table.join(labels, "doc_id").agg(F.avg((F.col(column) == value).cast("int"))).first()[0]
    assert share(left, "toxic", 1) < 0.2 * share(docs, "toxic", 1)
    assert share(left, "quality", 0) < 0.2 * share(docs, "quality", 0)


def test_no_document_predicted_toxic_stays(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = toxicity_scores(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
    expected = {r["doc_id"] for r in scores.where("score < 0.3").collect()}
    assert {r["doc_id"] for r in corpus_pipeline.not_toxic(spark, docs, root).collect()} == expected


def test_rows_without_an_id_are_compared_too(spark, documents):
    root = data_dir("sf0.001")
    passage = spark.read.parquet(f"{root}/benchmark.parquet").where("size(split(text, ' ')) >= 10").first()["text"]
    copied, one, other = (made_up_text(seed, 50) for seed in (1, 2, 3))
    docs = documents([(None, copied), (1, copied), (3, copied), (None, passage), (2, one), (2, other), (None, None)])
    left = lambda stage: {(r["doc_id"], r["text"]) for r in stage(spark, docs, root).collect()}
    assert left(corpus_pipeline.one_of_each_group) == {(1, copied), (None, passage), (2, one), (2, other), (None, None)}
    assert left(corpus_pipeline.uncontaminated) == {(None, copied), (1, copied), (3, copied), (2, one), (2, other), (None, None)}


def test_repeated_rows_stay_once_and_no_texts_are_stored(spark, documents, monkeypatch):
    text, stored = made_up_text(4, 50), []
    save = corpus_pipeline.saved
    monkeypatch.setattr(corpus_pipeline, "saved", lambda df, purpose: stored.append(df.columns) or save(df, purpose))
    docs = documents([(1, text), (1, text), (2, None), (2, None), (None, None), (None, None), (None, "a b"), (None, "a b")])
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, text), (2, None), (None, None), (None, None), (None, "a b")], key=str)
    assert corpus_pipeline.uncontaminated(spark, docs, data_dir("sf0.001")).count() == 8
    assert stored and not any("text" in columns for columns in stored)


@pytest.mark.parametrize("scale", ["odd"])
def test_nulls_and_repeats_pass_every_stage(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").withColumn("score", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir(scale)).count() >= 0
        assert stage(spark, docs.limit(0), data_dir(scale)).count() == 0


def test_whole_run(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert packed.count() > 0 and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0

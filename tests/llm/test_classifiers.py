"""Quality and toxicity scores on held-out documents, and on texts that are easy to get wrong."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.quality import document_quality, fit_quality, quality_scores, train_quality
from playmart.llm.toxicity import fit_toxicity, toxic_documents, toxicity_scores, train_toxicity
from tests.conftest import data_dir

LABELS = "doc_id long, quality int, toxic int, score int"


def area(labels: np.ndarray, scores: np.ndarray) -> float:
    """Share of pairs of a good and a bad row that the scores put in order."""
    above = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(((above > 0) + 0.5 * (above == 0)).mean())


@pytest.mark.parametrize(("query", "target", "least"), [(document_quality, "quality", 0.9), (toxic_documents, "toxic", 0.9)])
def test_held_out_documents(spark, query, target, least):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", target)
    rows = query(spark, root).where("held_out").join(labels, "doc_id").select(target, "score").toPandas()
    assert area(rows[target].to_numpy(), rows["score"].to_numpy()) >= least


def test_quality_tells_texts_apart_by_their_words():
    # Words made up for this test; only their meaning tells good texts from poor ones.
    random = np.random.default_rng(6)
    plain, good, poor = ([f"{kind}{a}{b}" for a in "aeiou" for b in "lmnr"] for kind in ("ba", "do", "gi"))
    text = lambda own: " ".join(random.permutation([*random.choice(plain, 60), *random.choice(own, 15)]))
    texts = [text(poor) for _ in range(300)] + [text(good) for _ in range(300)]
    model = train_quality(pa.array(texts), np.repeat([0, 1], 300))
    scores = model.score(pa.array([text(poor) for _ in range(50)] + [text(good) for _ in range(50)]))
    assert area(np.repeat([0, 1], 50), scores) > 0.95


def test_misspelt_insults_score_like_known_ones():
    # Sentences and insults made up for this test.
    random = np.random.default_rng(4)
    plain = ["river", "stone", "letter", "garden", "window", "paper", "morning", "engine", "winter", "market"]
    sentence = lambda *more: " ".join(random.permutation([*random.choice(plain, 12), *more]))
    texts = [sentence() for _ in range(200)] + [sentence("blockhead") for _ in range(200)]
    model = train_toxicity(pa.array(texts), np.repeat([0, 1], 200))
    clean, unseen = model.score(pa.array([sentence(), sentence("blockheaad")]))
    assert clean < 0.3 < unseen


def test_insults_of_a_few_texts_are_learned():
    # Sentences and insults made up for this test.
    random = np.random.default_rng(5)
    plain = ["river", "stone", "letter", "garden", "window", "paper", "morning", "engine", "winter", "market"]
    sentence = lambda *more: " ".join(random.permutation([*random.choice(plain, 12), *more]))
    texts = [sentence() for _ in range(1500)] + [sentence("blockhead") for _ in range(490)] + [sentence("zuffguzz") for _ in range(10)]
    model = train_toxicity(pa.array(texts), np.repeat([0, 1], [1500, 500]))
    clean, rare = model.score(pa.array([sentence(), sentence("zuffguzz")]))
    assert clean < 0.3 < rare


@pytest.mark.parametrize(("fit", "score"), [(fit_quality, quality_scores), (fit_toxicity, toxicity_scores)])
def test_odd_rows_get_a_score(spark, documents, odd_rows, fit, score):
    docs = documents(odd_rows)
    labels = [(1, 0, 1, 0), (2, 1, 0, 0), (4, 1, 0, 0), (5, 0, 1, 0), (8, 1, 1, 0), (99, 1, 1, 0), (None, 1, 1, 0), (7, None, None, 0)]
    for known in (labels, []):
        model = fit(docs, spark.createDataFrame(known, LABELS))
        scores = [r["score"] for r in score(docs, model).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
        assert score(documents([]), model).count() == 0


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_labels_of_one_kind_give_their_share(train):
    scores = train(pa.array(["a b", "c"]), np.array([1, 1])).score(pa.array(["x", "", None], pa.string()))
    assert np.allclose(scores, 0.999)

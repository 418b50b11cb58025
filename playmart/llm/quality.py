"""Quality scores of whole texts, by attention-based multiple-instance learning.

A document is a bag of passages, of which only some may show what its label
says.  Every passage is encoded from its surface (kinds of characters, repeats)
and the average vector of its words; gated attention (Ilse, Tomczak and Welling,
2018) weighs the encodings, and the weighted encoding is scored.  Encoder,
attention and score are trained together in numpy from document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.learning import Adam, Bags, fold, labelled_sample, log_loss, sigmoid, sums, with_score
from playmart.llm.shingles import coded_words

PASSAGE = 64  # words
#: Kinds of characters that are counted in each word.
KINDS = (r"\p{Lu}", r"\p{Ll}", r"\p{N}", r"[!-/:-@\[-`{-~]", r"[^\x00-\x7F]")
#: Passage features: shares of each kind, word length, words without letters, repeats of the word before,
#: distinct words, words ending in two marks or more, words all in capitals, and the number of words.
FEATURES = len(KINDS) + 7
BUCKETS = 1 << 14  # of words that share a vector
VECTOR = 2  # numbers in a word's vector
COMMON = 5  # texts that a bucket's words must be in to have a vector


@dataclass
class Words:
    """The words of all passages: the passage and bucket of each, and how many a passage has."""

    passage: np.ndarray
    bucket: np.ndarray
    count: np.ndarray

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """(passages, VECTOR) means of the vectors of each passage's words."""
        return np.stack([sums(self.passage, len(self.count), v, self.bucket) for v in vectors.T], axis=1) / self.count[:, None]

    def spread(self, gradient: np.ndarray) -> np.ndarray:
        """The gradient of the vectors from that of their means."""
        return np.stack([sums(self.bucket, BUCKETS, g, self.passage) for g in (gradient / self.count[:, None]).T], axis=1)


def passages(texts: pa.Array) -> tuple[Bags, np.ndarray, Words]:
    """The passages of each text, their (passages, FEATURES) surface, and their words; a text without words has one."""
    owner, codes, distinct = coded_words(texts)
    words = np.bincount(owner, minlength=len(texts))
    per = np.maximum(-(-words // PASSAGE), 1)
    bags = Bags(per)
    size = len(bags.text)
    column = pa.array(distinct, pa.string())
    kinds = np.stack([pc.count_substring_regex(column, k).to_numpy(zero_copy_only=False) for k in KINDS]).astype(float)
    length = np.maximum(pc.utf8_length(column).to_numpy(zero_copy_only=False), 1).astype(float)
    marked = pc.match_substring_regex(column, r"[!-/:-@\[-`{-~]{2}$").to_numpy(zero_copy_only=False)
    of_word = np.vstack([kinds / length, length / 10, kinds[0] + kinds[1] == 0, marked, (kinds[0] > 1) & (kinds[1] == 0)])

    place = np.arange(len(owner)) - (np.cumsum(words) - words)[owner]
    passage = bags.first[owner] + place // PASSAGE if len(owner) else owner
    count = np.bincount(passage, minlength=size)
    features = np.zeros((size, FEATURES))
    for k, values in enumerate(of_word):
        features[:, k] = np.bincount(passage, weights=values[codes], minlength=size)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (passage[1:] == passage[:-1])
    features[:, -3] = np.bincount(passage, weights=again, minlength=size)
    pairs = np.unique(passage * max(1, len(distinct)) + codes)
    features[:, -2] = np.bincount(pairs // max(1, len(distinct)), minlength=size)
    features /= np.maximum(count, 1)[:, None]
    features[:, -1] = count / PASSAGE
    lower = pc.ascii_lower(column).to_numpy(zero_copy_only=False)
    hashed = pd.util.hash_array(lower, categorize=False) if len(lower) else np.empty(0, np.uint64)
    bucket = (hashed % np.uint64(BUCKETS)).astype(np.int32)
    return bags, features, Words(passage.astype(np.int32), bucket[codes], np.maximum(count, 1))


@dataclass
class QualityModel:
    """Weights of the word vectors, the encoder, the gated attention and the score, and the scale of the surface."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, bags: Bags, features: np.ndarray, words: Words) -> dict[str, np.ndarray]:
        w = self.weights
        surface = np.clip((features - self.centre) / self.spread, -8, 8)
        x = np.hstack([surface, words.average(w["vectors"])])
        encoded = np.tanh(x @ w["encoder"] + w["offset"])
        content, gate = np.tanh(encoded @ w["content"]), sigmoid(encoded @ w["gate"])
        attention = bags.attention((content * gate) @ w["attention"])
        document = bags.total(attention * encoded.T).T
        return {
            "x": x,
            "encoded": encoded,
            "content": content,
            "gate": gate,
            "attention": attention,
            "document": document,
            "score": sigmoid(document @ w["score"] + w["bias"][0]),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return self.forward(*passages(texts))["score"] if len(texts) else np.empty(0)


def _gradients(model: QualityModel, bags: Bags, words: Words, out: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the log loss; ``error`` is its derivative by each document's logit."""
    w, a, h = model.weights, out["attention"], out["encoded"]
    of_passage = error[bags.text][:, None] * w["score"]
    by_attention = (of_passage * h).sum(axis=1)
    by_logit = a * (by_attention - bags.total(a * by_attention)[bags.text])
    both = by_logit[:, None] * w["attention"]
    by_content = both * out["gate"] * (1 - out["content"] ** 2)
    by_gate = both * out["content"] * out["gate"] * (1 - out["gate"])
    by_encoded = a[:, None] * of_passage + by_content @ w["content"].T + by_gate @ w["gate"].T
    inner = by_encoded * (1 - h**2)
    return {
        "vectors": words.spread(inner @ w["encoder"][FEATURES:].T),
        "encoder": out["x"].T @ inner,
        "offset": inner.sum(axis=0),
        "content": h.T @ by_content,
        "gate": h.T @ by_gate,
        "attention": by_logit @ (out["content"] * out["gate"]),
        "score": error @ out["document"],
        "bias": np.array([error.sum()]),
    }


def train_quality(texts: pa.Array, labels: np.ndarray, width: int = 16, rounds: int = 300, seed: int = 11) -> QualityModel:
    """Fit all weights together; a fifth of the texts decides when to stop.

    Words in fewer than COMMON texts have no vector: they would only name single documents.
    With texts of one class only, every text scores the share of good ones (0.5 without texts).
    """
    random = np.random.default_rng(seed)
    shapes = {"encoder": (FEATURES + VECTOR, width), "offset": width, "content": (width, width), "gate": (width, width), "attention": width, "score": width, "bias": 1}
    weights = {k: random.normal(0, 0.3, s) for k, s in shapes.items()} | {"vectors": np.zeros((BUCKETS, VECTOR))}
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.5
        weights |= {"score": np.zeros(width), "bias": np.array([np.log(share / (1 - share))])}
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    bags, features, words = passages(texts)
    pa.default_memory_pool().release_unused()
    pairs = np.unique(bags.text[words.passage] * BUCKETS + words.bucket)
    common = np.bincount(pairs % BUCKETS, minlength=BUCKETS) >= COMMON
    kept_words = common[words.bucket]
    words.passage, words.bucket = words.passage[kept_words], words.bucket[kept_words]
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    adam = Adam(weights, 0.02)
    check = random.random(len(texts)) < 0.2
    best, since, kept = np.inf, 0, weights
    for turn in range(rounds):
        out = model.forward(bags, features, words)
        loss = log_loss(labels[check], out["score"][check])
        if loss < best:
            best, since, kept = loss, turn, {k: w.copy() for k, w in weights.items()}
        elif turn - since > 40:
            break
        error = np.where(check, 0, out["score"] - labels) / max(1, int((~check).sum()))
        adam.step(_gradients(model, bags, words, out, error))
    return QualityModel(model.centre, model.spread, kept)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and quality score, 0 to 1, of every row; null texts score as empty ones."""
    return with_score(docs.select(F.col("doc_id").cast("long"), "text"), model).select("doc_id", "score")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (2000, 2000)) -> QualityModel:
    """Train on the texts of at most ``per_class`` documents labelled poor and good."""
    return train_quality(*labelled_sample(docs, labels, "quality", per_class))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all of ``documents``, learned from four fifths of ``labels``.

    Returns doc_id, held_out (the document's label was not learned from), score and predicted (1 from 0.3 on).
    """
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    model = fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return quality_scores(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

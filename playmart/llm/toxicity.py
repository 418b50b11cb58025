"""Toxicity scores of whole texts, by averaged subword embeddings under a linear softmax.

A word is the bag of its character n-grams, so an unseen spelling shares most
vectors with the words it resembles.  A span of words is the average of its
words, and a text is judged by its most toxic spans, so that a few insults
count as much in a long text as in a short one.  Embeddings and softmax are
trained together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.learning import Adam, Bags, fold, labelled_sample, log_loss, sigmoid, sums, with_score
from playmart.llm.shingles import MIX, coded_words, mix

TOXIC = 0.3  # texts of this score or more are predicted toxic
BUCKETS = 1 << 17
SPAN = 2  # words averaged together
SLICE = 20_000  # words taken apart at once
LENGTHS = (3, 4, 5)  # characters in an n-gram, with the marks before and after a word


def subwords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word index, bucket) of the distinct places of n-grams of each word.

    Case and any characters but letters and digits at the ends are ignored.
    A word without letters and digits has none.
    """
    slices = [_subwords(words[at : at + SLICE]) for at in range(0, len(words), SLICE)]
    owners = [owner + at for (owner, _), at in zip(slices, range(0, len(words), SLICE))]
    none = np.empty(0, np.int32)
    return np.concatenate([none, *owners]), np.concatenate([none, *(bucket for _, bucket in slices)])


def _subwords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    marked = []
    for word in words.tolist():
        word = word.lower()
        start, end = 0, len(word)
        while start < end and not word[start].isalnum():
            start += 1
        while end > start and not word[end - 1].isalnum():
            end -= 1
        marked.append(f"<{word[start:end]}>" if end > start else "")
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    characters = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(marked), dtype=np.int32), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(characters))
    owners, buckets = [], []
    for length in LENGTHS:
        at = np.flatnonzero(left >= length)
        hashed = np.full(len(at), np.uint64(length), np.uint64)
        for k in range(length):
            hashed = (hashed ^ characters[at + k]) * MIX
        owners.append(owner[at])
        buckets.append((mix(hashed) % np.uint64(BUCKETS)).astype(np.int32))
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    return owners[order], buckets[order]


class _Text:
    """Words with n-grams in spans of SPAN, and the spans in texts."""

    def __init__(self, texts: pa.Array):
        owner, codes, self.distinct = coded_words(texts)
        self.of_word, self.bucket = subwords(self.distinct)
        real = np.bincount(self.of_word, minlength=len(self.distinct)) > 0
        owner, self.codes = owner[real[codes]].astype(np.int32), codes[real[codes]].astype(np.int32)
        words = np.bincount(owner, minlength=len(texts))
        spans = np.maximum(-(-words // SPAN), 1)
        self.owner, self.bags = owner, Bags(spans)
        place = np.arange(len(owner)) - (np.cumsum(words) - words)[owner]
        self.span = (self.bags.first[owner] + place // SPAN).astype(np.int32) if len(owner) else owner
        self.spans = len(self.bags.text)
        self.count_parts()

    def count_parts(self) -> None:
        """Count the n-grams of each distinct word and the words of each span."""
        self.per_word = np.maximum(np.bincount(self.of_word, minlength=len(self.distinct)), 1)
        self.per_span = np.maximum(np.bincount(self.span, minlength=self.spans), 1)

    def average_spans(self, values: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Mean over the words of each span of the mean over their n-grams; an n-gram has ``values[place]``."""
        words = sums(self.of_word, len(self.distinct), values, place) / self.per_word
        return sums(self.span, self.spans, words, self.codes) / self.per_span


@dataclass
class ToxicityModel:
    """One number for each n-gram bucket: the part of its vector that the softmax sees."""

    buckets: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        if not len(texts):
            return np.empty(0)
        text = _Text(texts)
        margin = text.average_spans(self.buckets, text.bucket)
        return sigmoid(text.bags.total(text.bags.attention(margin) * margin) + self.bias)


def train_toxicity(texts: pa.Array, labels: np.ndarray, dimensions: int = 4, rounds: int = 80, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together; a fifth of the texts decides when to stop.

    N-grams in fewer than five texts (of a small sample, in less than 0.7 %) are
    left out: they would only name single documents.  With texts of one class only, every text scores the
    share of toxic ones (0.5 without texts).
    """
    if len(np.unique(labels)) < 2:
        share = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.5
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    text = _Text(texts)
    pa.default_memory_pool().release_unused()
    pairs = np.unique(text.owner * np.int64(len(text.distinct)) + text.codes)
    documents = np.bincount(pairs % len(text.distinct), minlength=len(text.distinct))
    spread = sums(text.bucket, BUCKETS, documents, text.of_word)
    common = spread[text.bucket] >= min(5, max(2, round(0.007 * len(texts))))
    text.of_word, text.bucket = text.of_word[common], text.bucket[common]
    text.count_parts()
    used = np.flatnonzero(np.bincount(text.bucket, minlength=BUCKETS))
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    place = place[text.bucket]

    random = np.random.default_rng(seed)
    weights = {
        "embedding": random.normal(0, 0.1, (dimensions, len(used))),
        "softmax": random.normal(0, 0.2, (2, dimensions)),
        "bias": np.zeros(2),
    }
    adam = Adam(weights, 0.3)
    check = random.random(len(texts)) < 0.2
    best, since, model = np.inf, 0, (np.zeros(len(used)), 0.0)
    for turn in range(rounds):
        hidden = np.stack([text.average_spans(e, place) for e in weights["embedding"]])
        direction = weights["softmax"][1] - weights["softmax"][0]
        margin = direction @ hidden
        attention = text.bags.attention(margin)
        bias = float(weights["bias"][1] - weights["bias"][0])
        toxic = sigmoid(text.bags.total(attention * margin) + bias)
        loss = log_loss(labels[check], toxic[check])
        if loss < best:
            best, since, model = loss, turn, (direction @ weights["embedding"], bias)
        elif turn - since > 15:
            break
        error = np.where(check, 0, toxic - labels) / max(1, int((~check).sum()))
        back = error[text.bags.text] * attention
        gradient = np.empty_like(weights["embedding"])
        for k in range(dimensions):
            to_word = sums(text.codes, len(text.distinct), direction[k] * back / text.per_span, text.span)
            gradient[k] = sums(place, len(used), to_word / text.per_word, text.of_word)
        gradient += 0.2 * weights["embedding"] / max(1, len(used))
        turned = hidden @ back
        adam.step({"embedding": gradient, "softmax": np.stack([-turned, turned]), "bias": np.array([-1.0, 1.0]) * error.sum()})
    buckets = np.zeros(BUCKETS)
    buckets[used] = model[0]
    return ToxicityModel(buckets, model[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score, 0 to 1, of every row; null and empty texts get the score of no words."""
    return with_score(docs.select(F.col("doc_id").cast("long"), "text"), model).select("doc_id", "score")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (2000, 1000)) -> ToxicityModel:
    """Train on the texts of at most ``per_class`` documents labelled clean and toxic."""
    return train_toxicity(*labelled_sample(docs, labels, "toxic", per_class))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all of ``documents``, learned from three quarters of ``labels``.

    Returns doc_id, held_out (the document's label was not learned from), score and predicted (1 from TOXIC on).
    """
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )

"""What the text classifiers share: labelled samples, held-out folds and gradient steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.batches import by_text_size


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document, from 0 to folds-1, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: tuple[int, int]) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of at most ``per_class`` documents labelled 0 and 1.

    Which ones is decided by a hash of the id, so the sample spreads over the
    table and is the same in every run.  Rows without an id or a label, and
    labelled ids without a document, take no part.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(target).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = None
    for value, most in enumerate(per_class):
        part = present.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most sum(per_class) rows, whatever the size of the tables.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    return rows.column("text").combine_chunks().cast(pa.string()), rows.column("label").to_numpy().astype(np.int64)


def with_score(docs: DataFrame, model, name: str = "score") -> DataFrame:
    """All columns of ``docs`` and, as ``name``, the model's score of ``text``; rows do not leave their partition."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            yield batch.append_column(name, pa.array(shared.value.score(batch.column("text")), pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


class Adam:
    """Adam steps (Kingma and Ba, 2015) on named arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            self.weights[name] -= scale * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_loss(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(-np.log(np.clip(np.where(labels == 1, scores, 1 - scores), 1e-9, 1)).mean()) if len(labels) else 0.0


def sums(group: np.ndarray, size: int, table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``table[at]`` by ``group``, taken a slice at a time to keep memory small."""
    total = np.zeros(size)
    for start in range(0, len(group), 1 << 19):
        part = slice(start, start + (1 << 19))
        total += np.bincount(group[part], weights=table[at[part]], minlength=size)
    return total


class Bags:
    """Passages of texts: ``per`` passages of each text, at least one, in order."""

    def __init__(self, per: np.ndarray):
        self.first = np.cumsum(per) - per
        self.text = np.repeat(np.arange(len(per)), per)

    def attention(self, scores: np.ndarray) -> np.ndarray:
        """Softmax of the passages' scores within each text."""
        if not len(scores):
            return scores
        power = np.exp(scores - np.maximum.reduceat(scores, self.first)[self.text])
        return power / np.add.reduceat(power, self.first)[self.text]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums of the passages' values by text, along the last axis."""
        return np.add.reduceat(values, self.first, axis=-1) if values.shape[-1] else values

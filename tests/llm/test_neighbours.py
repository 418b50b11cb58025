"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.llm.neighbours import VantagePointTree, embedding_neighbours, nearest_vectors
from tests.conftest import data_dir

KIND = "vec_id long, embedding array<double>, shard int, score string"


def compared(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, rank, id), ties to the smaller id; scores are rounded so that equal ones tie."""
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rows = []
    for query in queries:
        cosine = np.round(units @ units[np.flatnonzero(ids == query)[0]], 12)
        order = [i for i in np.lexsort((ids, -cosine)) if ids[i] != query][:k]
        rows += [(int(query), rank, int(ids[i])) for rank, i in enumerate(order, start=1)]
    return rows


def rows_of(df) -> list[tuple[int, int, int]]:
    return sorted((r["query_id"], r["rank"], r["vec_id"]) for r in df.collect())


def test_copies_ties_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 8))
    vectors[100:900] = vectors[100]  # a large group of equal vectors
    vectors[900:1000] = 2 * vectors[5]  # the same direction at another length
    ids = np.arange(3000) * 3
    rows = [(int(i), v.tolist(), 0, "") for i, v in zip(ids, vectors)]
    odd = [(None, [1.0] * 8), (10_000, None), (10_002, [0.0] * 8), (10_004, [float("nan")] * 8), (10_006, [float("inf")] + [1.0] * 7), (10_008, []), (10_010, [None] + [1.0] * 7), (10_012, [1.0, 2.0])]
    table = spark.createDataFrame(rows + [(*o, 0, "") for o in odd], KIND)
    found = rows_of(nearest_vectors(table, F.col("vec_id") % 60 == 0, k=5))
    assert found == compared(ids, vectors, ids[ids % 60 == 0], 5)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0, ""), (1, [1.0, 1.0], 0, ""), (2, [0.0, -1.0], 0, "")], KIND)
    assert rows_of(nearest_vectors(table, F.lit(True))) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(("relax", "recall"), [(1.0, 1.0), (1.5, 0.9)])
def test_relaxed_pruning_keeps_most(relax, recall):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 6))
    vectors = centres[random.integers(0, 40, 4000)] + 0.2 * random.normal(size=(4000, 6))
    ids = np.arange(4000)
    query, item, _ = VantagePointTree(ids, vectors).search(ids[:200], vectors[:200], 5, relax)
    held = {(q, i) for q, _, i in compared(ids, vectors, ids[:200], 5)}
    assert len(held & set(zip(query.tolist(), item.tolist()))) >= recall * len(held)


def test_whole_table(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/embeddings.parquet", columns=["vec_id", "embedding"])
    ids = table.column("vec_id").to_numpy()
    vectors = np.stack(table.column("embedding").to_pylist()).astype(float)
    expected = compared(ids, vectors, np.sort(ids[ids % 50 == 0]), 5)
    assert rows_of(embedding_neighbours(spark, data_dir("sf0.01"))) == expected

"""Nearest vectors by cosine, with a vantage-point tree for each shard of the table.

On vectors of length one, the largest cosine is the smallest distance, so the
triangle inequality holds.  A tree halves its vectors again and again by their
distance from a vantage point; a search first descends to the leaf a query
belongs to, then visits every other part that can still hold something nearer.
``relax`` narrows that bound: 1 keeps the search exact, and larger factors skip parts
that probably hold nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 64  # vectors that are not divided further
SHARDS, SHARD = 128, 50_000  # least number of shards, and vectors in one beyond that
BLOCK = 1024  # queries compared at once
ROUNDING = 1e-9


def _chord(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class VantagePointTree:
    """A tree over the vectors of one shard; equal vectors are held once, with all their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        vectors = np.asarray(vectors, np.float64)
        self.vectors, place = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, place.reshape(-1)))
        self.ids = ids[order]
        self.count = np.bincount(place.reshape(-1), minlength=len(self.vectors))
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.first_id = np.cumsum(self.count) - self.count
        self.units = self.vectors / self.norms[:, None]
        self.random = np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(self.vectors)))

    def _grow(self, rows: np.ndarray) -> tuple:
        """A leaf (rows,), or a node (vantage point, radius, inside, outside)."""
        if len(rows) <= LEAF:
            return (rows,)
        point = self.units[self.random.choice(rows)]
        distance = _chord(self.units[rows] @ point)
        radius = float(np.median(distance))
        inside = distance < radius
        if not inside.any():  # more than half lie at the smallest distance
            inside = distance <= radius
            if inside.all():
                return (rows,)
            radius = float(distance[~inside].min())
        return point, radius, self._grow(rows[inside]), self._grow(rows[~inside])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, ...]:
        """(query index, id, cosine) of the ``k`` nearest vectors of each query other than its own id."""
        queries = np.asarray(queries, np.float64)
        norms = np.sqrt((queries**2).sum(axis=1))
        units = queries / norms[:, None]
        # One more than k, as a query may find itself.
        best = np.full((len(queries), k + 1), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        home: dict[int, np.ndarray] = {}

        def compare(rows: np.ndarray, at: np.ndarray) -> None:
            cosine = units[at] @ self.units[rows].T
            together = np.concatenate([best[at], cosine], axis=1)
            best[at] = np.partition(together, -(k + 1), axis=1)[:, -(k + 1) :]
            query, item = np.nonzero(cosine >= best[at].min(axis=1)[:, None] - ROUNDING)
            found.append((at[query], rows[item], cosine[query, item]))

        def descend(node: tuple, at: np.ndarray) -> None:
            if not len(at):
                return
            if len(node) == 1:
                home[id(node)] = at
                compare(node[0], at)
                return
            point, radius, inside, outside = node
            near = _chord(units[at] @ point) < radius
            descend(inside, at[near])
            descend(outside, at[~near])

        def visit(node: tuple, at: np.ndarray) -> None:
            if len(node) == 1:
                at = np.setdiff1d(at, home.get(id(node), at[:0]), assume_unique=True)
                if len(at):
                    compare(node[0], at)
                return
            if not len(at):
                return
            point, radius, inside, outside = node
            beyond = _chord(units[at] @ point) - radius
            visit(inside, at[beyond * relax <= self._reach(best[at]) + ROUNDING])
            visit(outside, at[-beyond * relax <= self._reach(best[at]) + ROUNDING])

        everyone = np.arange(len(queries))
        descend(self.root, everyone)
        visit(self.root, everyone)

        query, item, cosine = (np.concatenate(x) for x in zip(*found))
        kept = cosine >= best.min(axis=1)[query] - ROUNDING
        query, item = query[kept], item[kept]
        # Products of rows are summed alike for every pair, so equal vectors tie exactly.
        score = (queries[query] * self.vectors[item]).sum(axis=1) / (norms[query] * self.norms[item])
        copies = np.minimum(self.count[item], k + 1)
        step = np.arange(int(copies.sum())) - np.repeat(np.cumsum(copies) - copies, copies)
        ids = self.ids[np.repeat(self.first_id[item], copies) + step]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        other = ids != query_ids[query]
        query, ids, score = query[other], ids[other], score[other]
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[top], ids[top], score[top]

    @staticmethod
    def _reach(best: np.ndarray) -> np.ndarray:
        """Distance within which a vector would still be among the best."""
        return _chord(np.maximum(best.min(axis=1), -1))


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each length of the lists in a column."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, flat.reshape(len(rows), length)


def _search_shards(k: int, relax: float):
    def trees(parts: list[pa.RecordBatch]) -> dict[int, VantagePointTree]:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids = table.column("vec_id").to_numpy()
        first = np.append(True, ids[1:] != ids[:-1])
        table = table.filter(pa.array(first)).combine_chunks()
        return {m.shape[1]: VantagePointTree(ids[first][rows], m) for rows, m in _matrices(table.column("embedding").combine_chunks())}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, grown = None, [], {}
        for batch in batches:
            kind = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "is_query")])
            cuts = np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if kind[0, start] != shard:
                    shard, parts, grown = kind[0, start], [], {}
                if not kind[1, start]:
                    parts.append(part)
                    continue
                if parts:
                    grown, parts = trees(parts), []
                ids = part.column("vec_id").to_numpy()
                for rows, matrix in _matrices(part.column("embedding")):
                    tree = grown.get(matrix.shape[1])
                    for at in range(0, len(rows) if tree else 0, BLOCK):
                        own = ids[rows[at : at + BLOCK]]
                        query, found, score = tree.search(own, matrix[at : at + BLOCK], k, relax)
                        yield pa.record_batch({"query_id": pa.array(own[query]), "vec_id": pa.array(found), "score": pa.array(score)})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows of every row for which ``is_query`` holds, by cosine.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id.  Rows without an id and
    vectors that are null, empty, zero or hold null or non-finite components take
    no part.  Vectors of different lengths are not compared.  Of rows with one
    vec_id, only the smallest vector counts.

    Every shard gets all queries and keeps its ``k`` best for each; a task holds
    the tree of one shard and one batch of queries.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable).withColumn("is_query", is_query)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "is_query")
    shards = max(SHARDS, -(-vectors.count() // SHARD))
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "embedding")
    queries = vectors.where("is_query").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = queries.select(everywhere.alias("shard"), F.lit(True).alias("is_query"), "vec_id", "embedding")
    found = (
        stored.unionByName(asked)
        .repartition("shard")
        .sortWithinPartitions("shard", "is_query", "vec_id", "embedding")
        .mapInArrow(_search_shards(k, relax), "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every row whose vec_id is divisible by 50."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

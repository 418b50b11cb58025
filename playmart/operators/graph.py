"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate joins and aggregations; every iteration's result is
checkpointed to the cluster's checkpoint folder, so lineage stays one
iteration long and a lost executor recomputes one step, not the whole loop.
Only a scalar per iteration (a convergence measure) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import assign_identity


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (src, dst) with src < dst, self-loops and repeats removed."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("m").alias("src"), F.col("v").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    # In canonical form a node's smaller neighbours are the src of its edges.
    smallest = edges.groupBy("dst").agg(F.min("src").alias("m"))
    moved = (
        edges.join(smallest, "dst")
        .where(F.col("src") != F.col("m"))
        .select(F.col("m").alias("src"), F.col("src").alias("dst"))
    )
    centre = smallest.select(F.col("m").alias("src"), F.col("dst"))
    return moved.unionByName(centre).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Label each vertex with the smallest vertex of its connected component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of the
    same type, read as undirected.  Uses alternating large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), which converge in O(log^2 n) rounds whatever the graph's
    diameter, with no vertex's neighbourhood gathered in one place: each
    step is a grouped minimum (partially aggregated before the shuffle) and
    a join.  Returns (id, component, size).
    """
    current = _canonical(edges).checkpoint(eager=True)
    for _ in range(max_iterations):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        changed = (
            nxt.withColumn("_side", F.lit(1))
            .unionByName(current.withColumn("_side", F.lit(2)))
            .groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == 1)
            .limit(1)
            .count()
        )
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_iterations} rounds")
    # Converged: every component is a star whose centre is its smallest vertex.
    labels = current.select(F.col("dst").alias("id"), F.col("src").alias("component"))
    labelled = (
        vertices.select("id")
        .distinct()
        .join(labels, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank of weighted directed edges, with dangling mass spread evenly.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``.
    Iterates rank(v) = (1-d)/n + d * (sum_u rank(u) w(u,v)/out(u) + D/n),
    D the rank held by vertices without out-edges, until the L1 change of
    the rank vector falls below ``tolerance``.  Edges and ranks are hash
    partitioned on the source vertex once, so each iteration shuffles only
    the per-destination contributions.  Vertices are numbered for this, so
    that long ids are not moved and stored in every iteration.  Returns (id,
    rank), and raises if ``max_iterations`` do not suffice.
    """
    spark = vertices.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = assign_identity(vertices.select("id").distinct(), ["id"], name="node")
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    normalised = (
        edges.join(out, "src")
        .join(names.select(F.col("id").alias("src"), F.col("node").alias("_src")), "src")
        .join(names.select(F.col("id").alias("dst"), F.col("node").alias("_dst")), "dst")
        .select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), (F.col("weight") / F.col("_out")).alias("_p"))
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    nodes = (
        names.join(out.select(F.col("src").alias("id"), F.lit(False).alias("_dangling")), "id", "left")
        .select(F.col("node").alias("id"), F.coalesce("_dangling", F.lit(True)).alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank")).limit(0)
    ranks = (
        nodes.withColumn("rank", F.lit(1.0 / n)).repartition(parts, "id").checkpoint(eager=True)
    )
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        contributions = (
            normalised.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            ranks.select("id", "dangling", F.col("rank").alias("_old"))
            .join(contributions.withColumnRenamed("dst", "id"), "id", "left")
            .select(
                "id",
                "dangling",
                "_old",
                (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            )
            .checkpoint(eager=True)
        )
        change, dangling_mass = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.drop("_old")
        if change < tolerance:
            return names.join(ranks.select(F.col("id").alias("node"), "rank"), "node").select("id", "rank")
    raise RuntimeError(f"PageRank still changes by {change} after {max_iterations} iterations")

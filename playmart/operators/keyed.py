"""Keyed operators: first row per key, anti-joins, deletes and key checks.

"First" is always defined by explicit ordering columns, never by arrival, so
results do not depend on partitioning.  First-per-key is an aggregation of the
minimum ``struct(order..., payload)``: the partial aggregate runs before the
shuffle, so a key holding a third of all rows still sends at most one row per
map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per value of ``keys``: the row smallest in ``order`` (ascending).

    ``order`` must break ties between rows of one key for a deterministic
    result.  NULL keys form one group, as in ``GROUP BY``.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    first = df.groupBy(*keys).agg(F.min(ranked).alias("_first"))
    return first.select(*keys, *[F.col("_first._row").getField(c).alias(c) for c in payload]).select(
        *df.columns
    )


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition equating each (left, right) column pair, two NULLs equal."""
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def anti_join_null_safe(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` equal in ``columns`` (NULLs equal).

    ``other`` is never broadcast: a stored table takes many times its file size in memory.
    """
    other = other.select(*columns).hint("merge")
    return df.join(other, null_safe_condition(df, other, [(c, c) for c in columns]), "left_anti")


def delete_by_id(df: DataFrame, ids: DataFrame, id_column: str = "id") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, removed) by membership of ``id_column`` in ``ids``.

    Rows with a NULL id are always kept.
    """
    ids = ids.select(F.col(id_column)).where(F.col(id_column).isNotNull()).distinct()
    kept = df.join(ids, id_column, "left_anti")
    removed = df.join(ids, id_column, "left_semi")
    return kept, removed


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row count."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    return counted.where((F.col("occurrences") > 1) | any_null)


def require_unique_keys(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise if a key of ``df`` is NULL or repeated (one aggregation job)."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise ValueError(f"table {table}: key {list(keys)} is null or repeated: {shown}")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per value of ``keys``: the row largest in ``order``."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    last = df.groupBy(*keys).agg(F.max(ranked).alias("_last"))
    return last.select(*keys, *[F.col("_last._row").getField(c).alias(c) for c in payload]).select(
        *df.columns
    )

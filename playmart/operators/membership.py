"""Rows whose key is, or isn't, in a list of keys, for wide rows of which few are listed.

A join by a shuffle would move every row.  The keys are first marked in a table
of bits of bounded size, which every task receives.  A row without a mark isn't
listed; only rows with one are shuffled and compared with the keys themselves.
Longer lists leave more rows to compare, and the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25  # bits, in at most half a million rows of 64


def _marked(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """(key, row, likely): ``likely`` is false only where ``keys`` doesn't have the key."""
    slot = F.pmod(F.xxhash64("key"), F.lit(SLOTS))
    place = [F.shiftright(slot, 6).alias("word"), F.pmod(slot, F.lit(64)).cast("int").alias("bit")]
    marks = keys.toDF("key").select(*place).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    placed = rows.select(key.alias("key"), F.struct("*").alias("row")).select("key", "row", *place)
    likely = F.coalesce(F.getbit("bits", F.col("bit")) == 1, F.lit(False))
    return placed.join(F.broadcast(marks), "word", "left").select("key", "row", likely.alias("likely"))


def listed(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in the only column of ``keys``, a stored table."""
    return _marked(rows, key, keys).where("likely").join(keys.toDF("key"), "key", "left_semi").select("row.*")


def unlisted(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` isn't in the only column of ``keys``, a stored table."""
    marked = _marked(rows, key, keys)
    compared = marked.where("likely").join(keys.toDF("key"), "key", "left_anti")
    return marked.where("NOT likely").select("row.*").unionByName(compared.select("row.*"))

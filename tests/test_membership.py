"""Rows chosen by lists of keys, against plain joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.operators import membership


def test_rows_are_chosen_exactly(spark, monkeypatch):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 > 0, F.col("id") % 1000).alias("key"), F.col("id").alias("row"))
    keys = spark.range(0, 2000, 7).toDF("n")
    ids = lambda df: sorted(r["row"] for r in df.collect())
    expected = [i for i in range(3000) if i % 10 and i % 1000 % 7 == 0]
    for slots in (membership.SLOTS, 128):  # with few slots nearly every row has a mark
        monkeypatch.setattr(membership, "SLOTS", slots)
        assert ids(membership.listed(rows, F.col("key"), keys)) == expected
        assert ids(membership.unlisted(rows, F.col("key"), keys)) == sorted({*range(3000)} - {*expected})
    assert membership.unlisted(rows, F.col("key"), keys.limit(0)).columns == rows.columns
    assert membership.unlisted(rows, F.col("key"), keys.limit(0)).count() == 3000

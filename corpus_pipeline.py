"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  The filtering stages return
the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.contamination import contaminated_documents
from playmart.llm.encoding import vocabulary_file
from playmart.llm.learning import with_score
from playmart.llm.near_duplicates import near_duplicate_groups
from playmart.llm.packing import pack_documents
from playmart.llm.quality import fit_quality
from playmart.llm.storage import saved
from playmart.llm.toxicity import TOXIC, fit_toxicity
from playmart.operators.membership import listed, unlisted

POOR = 0.3  # documents of a lower quality score go


def _unused(name: str, docs: DataFrame) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _row() -> Column:
    """A name for a document by its id and text; rows without an id have one too."""
    return F.xxhash64("doc_id", "text")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from labelled documents."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused("score", docs)
    return with_score(docs, model, score).where(F.col(score) >= POOR).drop(score)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from labelled documents."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused("score", docs)
    return with_score(docs, model, score).where(F.col(score) < TOXIC).drop(score)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each repeated doc_id and text.

    The smallest doc_id of a group stays; a row without an id stays if no row of its group has one.
    """
    groups = near_duplicate_groups(docs.select(_row().alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    counted = groups.groupBy("row", "component_id", "n_shingles").agg(F.count(F.lit(1)).alias("n"))
    named = saved(counted.join(docs.select(_row().alias("row"), F.col("doc_id").cast("long").alias("doc_id")).distinct(), "row"), "named-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    stay = named.groupBy("component_id").agg(first.alias("first")).select("first.row", F.lit(True).alias("stays"))
    # Texts without words are in no group, so those without an id all stay.
    repeated = F.col("stays") & (F.col("n") > 1) & (F.col("doc_id").isNotNull() | (F.col("n_shingles") > 0))
    marked = named.join(stay, "row", "left").select("row", F.coalesce(repeated, F.lit(False)).alias("repeated"), "stays")
    marked = saved(marked.where("repeated OR stays IS NULL"), "rows-to-drop")
    again = listed(docs, _row(), marked.where("repeated").select("row")).dropDuplicates(["doc_id", "text"])
    return unlisted(docs, _row(), marked.select("row")).unionByName(again)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = contaminated_documents(docs.select(_row().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return unlisted(docs, _row(), saved(found.where("contaminated").select("doc_id").distinct(), "contaminated-rows"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all remaining documents in sequences of at most 2,048 tokens."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Documents that arrive add to the totals, deleted ones are subtracted, and a
revised count adds its difference, so no document is ever counted again to
refresh a total.  Changes are committed in named batches: the summed changes
are written first and the name after them, in a row of its own.  Totals count
the first commit of each name, so a batch that failed half-way counts for nothing
and one that is repeated counts once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.encoding import encode_batches, vocabulary_file
from playmart.session import new_run_dir

KEYS = ["source", "lang", "tokenizer"]
CHANGES = "source string, lang string, tokenizer string, n_documents long, n_tokens long"
COMMITS = "batch string, attempt string, committed_at long"


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of every row for each tokenizer (name and vocabulary file).

    A null text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, vocabulary in tokenizers.items():
                for part, offsets, _ in encode_batches([batch], vocabulary, None):
                    yield pa.record_batch(
                        {
                            **{c: part.column(c) for c in ("doc_id", "source", "lang")},
                            "tokenizer": pa.repeat(name, part.num_rows),
                            "n_tokens": pa.array(np.diff(offsets)),
                        }
                    )

    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(count, schema)


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    tokens = F.coalesce("n_tokens", F.lit(0)).cast("long") * sign
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("n_documents"), tokens.alias("n_tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has KEYS and n_tokens (null: none)."""
    return _signed(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take away documents counted before."""
    return _signed(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts; source, language and tokenizer may change with them."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals in the folder ``path``, which all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.changes, self.commits = spark, f"{path}/changes", f"{path}/commits"

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add ``changes`` under the name ``batch``; a name committed before leaves the totals as they are."""
        attempt = uuid.uuid4().hex
        summed = changes.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("n_documents", "n_tokens")])
        summed.where("n_documents != 0 OR n_tokens != 0").write.parquet(f"{self.changes}/attempt={attempt}")
        done = self.spark.createDataFrame([(batch, attempt, time.time_ns())], COMMITS)
        done.coalesce(1).write.mode("append").parquet(self.commits)

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_documents and n_tokens; combinations without documents or tokens are left out."""
        commits = self.spark.read.schema(COMMITS).parquet(self.commits)
        first = commits.groupBy("batch").agg(F.min(F.struct("committed_at", "attempt")).alias("first"))
        changes = self.spark.read.schema(f"{CHANGES}, attempt string").parquet(self.changes)
        valid = changes.join(first.select("first.attempt"), "attempt", "left_semi")
        summed = valid.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("n_documents", "n_tokens")])
        return summed.where("n_documents != 0 OR n_tokens != 0")


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all of ``documents`` for two tokenizers.

    Documents first enter with a quarter of their bytes as an estimate, which the
    second batch revises to the number of their tokens.
    """
    tokenizers = {name: vocabulary_file(f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k")}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    each = F.explode(F.array(*map(F.lit, tokenizers))).alias("tokenizer")
    estimates = docs.select("source", "lang", (F.octet_length("text") / 4).cast("long").alias("n_tokens"), each)
    totals = TokenTotals(spark, new_run_dir(spark, "token-totals"))
    totals.commit("arrivals", inserted(estimates))
    totals.commit("token counts", revised(estimates, count_tokens(docs, tokenizers)))
    return totals.totals()

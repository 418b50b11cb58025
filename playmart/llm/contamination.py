"""Benchmark passages in documents, by a prefix-filtered join of word windows.

An item's windows are its runs of ten consecutive words; a document contains a
window where those words stand consecutively.  Every word of a window has to
occur, so its rarest word in the corpus is a sufficient prefix: only places of a
document that hold the rarest word of some window are compared, and only
with the windows of that word, at the offset where the word stands in them.

All of it is DataFrame and SQL work.  Words of documents are exploded inside
one stage, so only matches leave it as long as the benchmark's windows are small
enough to be sent to every task; a larger benchmark is joined by a shuffle of
the places that hold one of its rarest words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than letters and digits end a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of windows that are still sent to every task: about 100 MB.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """Words of a text in order, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _sized(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= BROADCAST_WINDOWS else small


def item_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Distinct windows of the items: window_id, item_id (as text), window (its words).

    An item of fewer words, but not none, is one window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    first = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    cut = items.where("size(words) > 0").select("item_id", "words", F.explode(first).alias("at"))
    windows = cut.select("item_id", F.slice("words", F.col("at"), width).alias("window")).distinct()
    return windows.select(F.xxhash64("window").alias("window_id"), "item_id", "window")


def window_places(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Every place of a document that holds a window: doc_id, start (words before it), length, item_id."""
    windows = saved(item_windows(benchmark, width), "windows")
    texts = windows.select("window").distinct()
    vocabulary = texts.select(F.explode("window").alias("word")).distinct()
    n_windows, n_words = texts.count(), vocabulary.count()

    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    seen = split.select(F.explode("words").alias("word")).join(_sized(vocabulary, n_words), "word")
    frequency = saved(seen.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    # A word no document has rules its windows out; the rest are filed under their rarest word.
    in_window = texts.select("window", F.posexplode("window").alias("offset", "word"))
    filed = (
        in_window.join(frequency, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"))
    )
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    if n_windows <= BROADCAST_WINDOWS:
        places = split.select("doc_id", "words", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
        same = F.slice("words", start + 1, F.size("window")) == F.col("window")
        found = places.join(F.broadcast(filed), "word").where(fits).where(same)
    else:
        # The words around a place travel with it, so documents need not be joined again.
        reach = F.greatest(F.col("place") - width + 1, F.lit(0))
        around = (
            split.select("doc_id", "words", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
            .join(filed.select("word").distinct(), "word", "left_semi")
            .select("doc_id", "n_words", "place", "word", reach.alias("reach"), F.slice("words", reach + 1, 2 * width - 1).alias("near"))
        )
        same = F.slice("near", start - F.col("reach") + 1, F.size("window")) == F.col("window")
        found = around.join(filed, "word").where(fits).where(same)
    held = found.select("doc_id", start.alias("start"), F.size("window").alias("length"), F.xxhash64("window").alias("window_id"))
    return held.join(windows.select("window_id", "item_id"), "window_id").select("doc_id", "start", "length", "item_id")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Benchmark passages of every document, one row per input row.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items and items_sha256 (number and digest of the items with occurring
    windows: their ids as text, sorted and comma-joined) and contaminated.
    Null texts have no words.  Items without an id match like others but are
    not listed; rows without a doc_id are never matched.  Rows of one doc_id with
    different texts are matched each by its own text.
    """
    # Rows go by a hash of id and text, so that a repeated id does not share its passages.
    row = F.xxhash64("doc_id", "text")
    named = docs.where("doc_id IS NOT NULL").select(row.alias("doc_id"), "text")
    places = saved(window_places(named, benchmark, width).withColumnRenamed("doc_id", "row"), "window-places")
    hit = (
        places.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
        .distinct()
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    items = (
        places.select("row", "item_id")
        .distinct()
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    counted = docs.select("doc_id", F.when(F.col("doc_id").isNotNull(), row).alias("row"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (
        counted.join(hit, "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all ``benchmark`` items in all of ``documents``, by windows of ten words."""
    return contaminated_documents(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )

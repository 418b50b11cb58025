"""Token files: exact round trips of ids, against encoding every text in one go."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playmart.llm import simple8b, token_files
from playmart.llm.encoding import Encoder, vocabulary_file
from playmart.llm.token_files import read_token_files, token_file_index, write_token_files
from playmart.session import new_run_dir
from tests.conftest import data_dir

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def plain(vocabulary: str):
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [0] * 1000,
        [1] * 121,
        list(range(5000)),
        [2**60 - 2, 2**60 - 1, 2**60, 2**64 - 1, 0, 7],
        [2**k for k in range(64)] * 9,
    ],
    ids=["none", "zero", "zeros", "ones", "ascending", "escapes", "powers"],
)
def test_simple8b_round_trip(values):
    words, blocks, escapes = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words, blocks, escapes, len(values)).tolist() == values


def test_simple8b_packs_small_values_densely():
    values = np.random.default_rng(1).integers(0, 2**15, 24_000).astype(np.uint64)
    assert len(simple8b.encode(values)[0]) <= len(values) / 4 + 100


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_pieces_encode_as_whole_texts(vocabulary, odd_rows):
    texts = [text for _, text in odd_rows]
    for scale in ("odd", "sf0.001"):
        texts += pq.read_table(f"{data_dir(scale)}/documents.parquet", columns=["text"]).column("text").to_pylist()
    offsets, ids = Encoder(vocabulary_file(vocabulary)).encode(pa.array(texts, pa.string()))
    alone = plain(vocabulary)
    for k, text in enumerate(texts):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == alone(text), repr(text)[:200]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_plain_words_are_neither_normalised_nor_split(vocabulary):
    encoder, slow = Encoder(vocabulary_file(vocabulary)), []
    tokenizer = encoder.tokenizer

    class Watched:
        model = tokenizer.model

        def encode_batch_fast(self, pieces, **options):
            slow.extend(pieces)
            return tokenizer.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Watched()
    # The last words are changed or split by one tokenizer at least.
    words = ["rivers", "élève", "œuvre", "naïve", "ŝanĝo", "qzxvkjwàñÿ" * 9]
    odd = ["ÉLÈVE", "İz", "e\u0301te\u0301", "don't", "a1b2", "漢字", "ΣαΣ", "x\u0301"]
    texts = [" " + " ".join(words), " " + " ".join(odd), *words, *odd]
    offsets, ids = encoder.encode(pa.array(texts[:1]))
    assert not set(slow) - {""}
    offsets, ids = encoder.encode(pa.array(texts))
    alone = plain(vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [alone(text) for text in texts]


def test_files_return_what_was_written(spark, documents, odd_rows):
    path = new_run_dir(spark, "test-token-files")
    write_token_files(documents(odd_rows), path, vocabulary_file(VOCABULARIES[0]), end_id=2)
    found = [tuple(r) for r in read_token_files(spark, path).orderBy("start").collect()]
    alone, start, expected = plain(VOCABULARIES[0]), 0, []
    for doc_id, text in sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*alone(text), 2]
        expected.append((doc_id, start, len(ids), bytearray(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_ids_are_read_without_a_shuffle(spark, documents, odd_rows):
    path = new_run_dir(spark, "test-token-files")
    write_token_files(documents(odd_rows), path, vocabulary_file(VOCABULARIES[0]), end_id=2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = read_token_files(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(path" not in plan


def test_an_empty_table_gives_an_empty_result(spark, documents):
    path = new_run_dir(spark, "test-token-files")
    write_token_files(documents([]), path, vocabulary_file(VOCABULARIES[0]), end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_index_of_a_whole_table(spark):
    root = data_dir("sf0.001")
    rows = sorted(pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist(), key=lambda r: r["doc_id"])
    alone, start, expected = plain(VOCABULARIES[0]), 0, []
    for row in rows:
        ids = np.array([*alone(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_file_index(spark, root).orderBy("start").collect()] == expected


def test_order_over_many_files(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENTS_PER_FILE", 1)
    docs = spark.createDataFrame([(k, "word " * (k % 5)) for k in range(1500)], "doc_id long, text string")
    path = new_run_dir(spark, "test-token-files")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")  # a segment for each document
    try:
        write_token_files(docs, path, vocabulary_file("word_bpe_49k.json"), end_id=2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert spark.read.format("binaryFile").load(path).count() == 1500
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    before = 0
    for k, row in enumerate(rows):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (k, before, k % 5 + 1)
        before += row["n_tokens"]
    assert len(rows) == 1500

"""Every corpus query over the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from playmart.llm import contamination, licenses, near_duplicates, neighbours, packing, quality, token_files, toxicity, warc
from tests.conftest import data_dir


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (token_files.token_file_index, "documents"),
        (near_duplicates.near_duplicates, "documents"),
        (contamination.benchmark_contamination, "documents"),
        (toxicity.toxic_documents, "documents"),
        (licenses.document_licenses, "documents"),
        (quality.document_quality, "documents"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_one_row_for_every_row(spark, query, table):
    root = data_dir("odd")
    assert query(spark, root).count() == spark.read.parquet(f"{root}/{table}.parquet").count()


@pytest.mark.parametrize("query", [warc.archived_pages, neighbours.embedding_neighbours, packing.packed_sequences], ids=lambda q: q.__name__)
def test_runs_to_the_end(spark, query):
    assert query(spark, data_dir("odd")).count() > 0

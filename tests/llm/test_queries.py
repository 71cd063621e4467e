"""Tests comparing the built-in corpus queries with SQL or Python references on the sample tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgerline.llm import queries, statements
from tests.support import assert_same_table, count_rows_by_value, records


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def given(data) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=["search", "overlap", "archives"],
)
def test_query_matches_reference_sql(spark, data, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            conn.read_parquet(f"{data}/{table}.parquet").create_view(table)
        assert_same_table(query(spark, data).toArrow(), conn.sql(sql).to_arrow_table())


def test_shards_contain_each_document_exactly_once(spark, data, given):
    shards_df = queries.document_shards(spark, data)
    texts = {doc_id: (row["text"] or "").encode() for doc_id, row in given.items()}
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert count_rows_by_value(shards_df, "doc_id", "size", "text_crc32") == expected
    assert count_rows_by_value(shards_df, "shard") == {
        (shard,): len(given) // 8 for shard in range(8)
    }


def test_identifies_language_of_held_out_documents(spark, data, given):
    rows = records(queries.document_languages(spark, data))
    held_out = [row for row in rows if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in given if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    num_correct = sum(
        row["lang_pred"] == given[row["doc_id"]]["lang"] for row in held_out
    )
    assert len(rows) == len(given) and num_correct >= 0.98 * len(held_out)

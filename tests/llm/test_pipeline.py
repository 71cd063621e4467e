"""End-to-end corpus pipeline tests on synthetic data with bad records injected for each stage."""

import zlib

import numpy as np

import corpus_pipeline
from tests.llm.test_language import random_sentence
from tests.support import count_rows_by_value, write_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, row string, score string, id string, ids string"
ITEM_SCHEMA = "item_id long, text string"


def test_pipeline_drops_bad_documents_and_packs_clean_ones(spark, tmp_path, encode):
    clean_rows = [
        (doc_id, random_sentence(f"l{doc_id % 3}", doc_id, 400), f"l{doc_id % 3}")
        for doc_id in range(30)
    ]
    clean_rows += [
        (30, random_sentence("l1", 30, 400), None),
        (None, random_sentence("l2", 31, 400), "l2"),
    ]
    item = random_sentence("l0", 99, 12)
    bad_rows = [
        (40, None, "l0"),
        (41, "12 34", None),
        (42, clean_rows[0][1].upper(), "l0"),
        clean_rows[2],
    ]
    bad_rows += [
        (43, clean_rows[1][1] + " ba", "l1"),
        (44, f"{random_sentence('l0', 44, 200)} {item}.", "l0"),
    ]
    write_table(tmp_path / "documents.parquet", clean_rows + bad_rows, DOCUMENT_SCHEMA)
    write_table(tmp_path / "benchmark.parquet", [(1, item), (2, None)], ITEM_SCHEMA)

    expected = {
        (doc_id, zlib.crc32(np.array([*encode(text), 0], "<u4").tobytes())): 1
        for doc_id, text, _ in clean_rows
    }
    assert (
        count_rows_by_value(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids_crc32"
        )
        == expected
    )


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, tmp_path):
    write_table(tmp_path / "benchmark.parquet", [], ITEM_SCHEMA)
    docs_df = spark.read.parquet(
        write_table(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    )
    results = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 3

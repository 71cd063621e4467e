"""Tests comparing packing with naive best-fit, and token IDs with full-text tokenization."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.packing import (
    OpenBins,
    PackingRules,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import count_rows_by_value, make_df, records


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_search(limit):
    rng = random.Random(limit)
    bins = OpenBins(100, limit)
    open_loads = []
    load_by_bin = defaultdict(int)
    for length in (rng.randint(1, 100) for _ in range(2000)):
        best_load = max(
            (load for load in open_loads if load + length <= 100), default=0
        )
        if best_load:
            open_loads.remove(best_load)
        if best_load + length < 100:
            if len(open_loads) == limit:
                open_loads.remove(max(open_loads))
            open_loads.append(best_load + length)
        bin_id, offset = bins.place(length)
        assert offset == best_load == load_by_bin[bin_id]
        load_by_bin[bin_id] += length


@pytest.mark.parametrize("longest_first, least_fill", [(True, 0.995), (False, 0.98)])
def test_packs_every_token_exactly_once_with_high_fill_ratio(
    spark, encode, longest_first, least_fill
):
    texts = [random_text(seed, seed % 70) for seed in range(600)] + [
        " a" * 63,
        " a" * 64,
        *EDGE_CASE_TEXTS,
    ]
    rules = PackingRules(capacity=64, longest_first=longest_first)
    packed_df = pack_documents(make_documents_df(spark, texts, 2), rules)
    pieces = sorted(records(packed_df), key=lambda row: (row["doc_id"], row["piece"]))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in pieces:
        assert row["start"] == len(by_document[row["doc_id"]])
        assert row["length"] == len(unpack_token_ids(row["ids"])) and (
            row["length"] == 64 or not row["piece"]
        )
        by_document[row["doc_id"]] += unpack_token_ids(row["ids"])
    assert list(by_document.values()) == [[*encode(text), 0] for text in texts]
    for row in sorted(pieces, key=lambda row: row["offset"]):
        assert row["offset"] == len(by_sequence[row["sequence_id"]])
        by_sequence[row["sequence_id"]] += unpack_token_ids(row["ids"])
    sizes = list(map(len, by_sequence.values()))
    assert max(sizes) == 64 and np.mean(sizes) > least_fill * 64
    sequences = records(assemble_sequences(packed_df))
    assert {
        row["sequence_id"]: unpack_token_ids(row["ids"]) for row in sequences
    } == by_sequence


def test_handles_long_texts_duplicates_null_keys_conflicting_columns_and_empty_input(
    spark,
):
    rows = [("a", " word" * 600_000), ("b", "x"), ("b", "x"), (None, None)]
    df = make_df(spark, rows, "doc_id string, text string").withColumn(
        "length", F.lit("?")
    )
    assert count_rows_by_value(pack_documents(df), "doc_id", "length") == {
        ("a", 1985): 1,
        ("a", 2048): 292,
        ("b", 2): 2,
        (None, 1): 1,
    }
    assert pack_documents(df.limit(0)).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        word_bpe_path = tokenizer_path.replace("byte_bpe_50k", "word_bpe_49k")
        pack_documents(make_documents_df(spark, ["x"]), tokenizer_path=word_bpe_path)

"""Tests comparing suffix array search with a brute-force scan of every document-item pair."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import (
    OverlapRules,
    find_overlap,
    longest_matches,
    remove_contaminated,
)
from ledgerline.llm.suffix_array import SuffixArray
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import count_rows_by_value, make_df, records

ITEM_SCHEMA = "item_id long, text string"
TEXTS = (
    [random_text(seed, seed, vocabulary=3) for seed in range(40)]
    + ["w0 " * 30] * 2
    + EDGE_CASE_TEXTS
)
ITEMS = [
    (item_id, random_text(100 + item_id, random.Random(item_id).randint(3, 25), 3))
    for item_id in range(12)
]
ITEMS += [
    (20, "W0, " * 9),
    (21, "one, TWO"),
    (22, "ÉTÉ"),
    (23, "?!"),
    (24, None),
    (25, TEXTS[39]),
]
ITEMS += [(26, ITEMS[0][1]), (3, TEXTS[30]), ITEMS[1]]


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_all_matches(text: str | None, item: str | None):
    """Yield (length, start in text, start in item) for every match, measured in words."""
    doc_words, item_words = words(text), words(item)
    for start in range(len(doc_words)):
        for item_start in range(len(item_words)):
            pairs = zip(
                [*doc_words[start:], "end"], [*item_words[item_start:], "other end"]
            )
            if length := next(pos for pos, (a, b) in enumerate(pairs) if a != b):
                yield length, start, item_start


def compute_expected_contamination(text: str | None, window: int) -> dict:
    matches = [
        (-length, start, item_id, item_start)
        for item_id, item in ITEMS
        for length, start, item_start in find_all_matches(text, item)
        if length >= min(window, len(words(item)))
    ]
    matched = {
        pos
        for neg_length, start, *_ in matches
        for pos in range(start, start - neg_length)
    }
    longest = min(matches, default=None)
    starts = sorted(matched - {pos + 1 for pos in matched})
    ends = sorted({pos + 1 for pos in matched} - matched)
    return {
        "n_words": len(words(text)),
        "n_hit": len(matched),
        "contaminated": bool(matched),
        "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "item_ids": sorted({match[2] for match in matches}),
        "longest": longest
        and dict(
            zip(
                ("length", "start", "item_id", "item_start"),
                (-longest[0], *longest[1:]),
            )
        ),
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted(tokens):
    tokens.append(0)
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).positions.tolist() == expected


@pytest.mark.parametrize(
    "rules",
    [
        OverlapRules(6),
        OverlapRules(1),
        OverlapRules(6, shard_bytes=200, block_bytes=700),
    ],
    ids=["one shard", "single words", "many shards and blocks"],
)
def test_overlap_matches_brute_force(spark, rules):
    overlap_df = find_overlap(
        make_documents_df(spark, TEXTS, 2), make_df(spark, ITEMS, ITEM_SCHEMA), rules
    )
    rows = sorted(records(overlap_df), key=lambda row: row["doc_id"])
    assert rows == [
        {"doc_id": doc_id, "text": text}
        | compute_expected_contamination(text, rules.window)
        for doc_id, text in enumerate(TEXTS)
    ]


def test_finds_longest_match_per_benchmark_suffix_across_shards(spark):
    longest = {}
    for item_id, item in ITEMS:
        for doc_id, text in enumerate(TEXTS):
            for length, start, item_start in find_all_matches(text, item):
                match = (-length, doc_id, start)
                longest[item_id, item_start] = min(
                    longest.get((item_id, item_start), match), match
                )
    rules = OverlapRules(shard_bytes=300)
    matches_df = longest_matches(
        make_documents_df(spark, TEXTS, 3), make_df(spark, ITEMS, ITEM_SCHEMA), rules
    )
    assert count_rows_by_value(matches_df) == {
        (*key, -length, *location): 1 for key, (length, *location) in longest.items()
    }


def test_matches_at_end_of_long_document_but_not_across_documents(spark):
    item = random_text(1, 2000)
    item_words = item.split()
    texts = [
        random_text(2, 600_000) + " " + item,
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    overlap_df = find_overlap(
        make_documents_df(spark, texts), make_df(spark, [(None, item)], ITEM_SCHEMA)
    )
    assert count_rows_by_value(overlap_df, "n_hit", "longest.start") == {
        (2000, 600_000): 1,
        (0, None): 2,
    }
    assert overlap_df.filter(F.size("item_ids") > 0).isEmpty()


def test_remove_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, "a test item", "x"),
        (2, "clean", "y"),
        (2, "clean", "y"),
        (None, None, None),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, contaminated string")
    items_df = make_df(spark, [("q1", "Test item")], "item_id string, text string")
    assert count_rows_by_value(remove_contaminated(docs_df, items_df)) == {
        rows[1]: 2,
        rows[3]: 1,
    }
    assert count_rows_by_value(
        remove_contaminated(docs_df, items_df.limit(0))
    ) == count_rows_by_value(docs_df)
    assert remove_contaminated(docs_df.limit(0), items_df).isEmpty()
    assert count_rows_by_value(find_overlap(docs_df, items_df), "contaminated") == {
        (True,): 1,
        (False,): 3,
    }

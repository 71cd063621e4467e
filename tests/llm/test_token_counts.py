"""Test incremental token counts against fully re-encoding the edited text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import tokens
from ledgerline.llm.token_counts import (
    TokenTree,
    apply_edits,
    build_trees,
    count_tokens,
)
from ledgerline.plans.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import count_rows_by_value, make_df, records

EDIT_SCHEMA = "doc_id long, seq long, start long, length long, text string"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "'",
    "ll",
    "a",
    "é",
    "🙂",
    "1",
    ".",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, " it" * 40, " b" * 300]), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return tokens.Encoder(Path(tokenizer_path).read_text())


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_unit_encoding_matches_full_text_encoding(encoder, encode, texts):
    token_ids, offsets = tokens.EncodedTexts(pa.array(texts), encoder).ids()
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


@settings(deadline=None, max_examples=200)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.floats(0, 1), st.integers(0, 400), TEXT_STRATEGY), max_size=6
    ),
)
def test_tree_token_count_is_correct_after_arbitrary_edits(
    encoder, encode, text, edits
):
    (tree_row,) = build_trees(
        tokens.EncodedTexts(pa.array([text]), encoder)
    ).to_pylist()
    assert tree_row["n_tokens"] == len(encode(text))
    packed_tree = tree_row["tree"]
    for relative_start, length, replacement in edits:
        tree = TokenTree(text, packed_tree, encoder)
        start = round(relative_start * len(text))
        tree.replace(start, length, replacement)
        text = text[:start] + replacement + text[start + length :]
        packed_tree = tree.pack()
        assert (tree.text, tree.n_tokens) == (text, len(encode(text)))


@pytest.mark.parametrize(
    "length, new", [(0, "x"), (1, ""), (0, "\n"), (1, "\n"), (2, "'")]
)
def test_edit_reencodes_enough_context_at_every_position(encoder, encode, length, new):
    text = "the re\n\nsult é\nit s " * 14
    (tree_row,) = build_trees(
        tokens.EncodedTexts(pa.array([text]), encoder)
    ).to_pylist()
    for start in range(len(text) + 1):
        tree = TokenTree(text, tree_row["tree"], encoder)
        tree.replace(start, length, new)
        assert tree.n_tokens == len(encode(tree.text))


def test_edits_to_long_text_reencode_only_local_context(spark, encode):
    texts = [random_text(1, 100_000), *EDGE_CASE_TEXTS]
    first_edits_df = make_df(
        spark,
        [(0, 2, 3, 0, "later"), (0, 1, 0, 5, ""), (1, 1, 0, 0, "new")],
        EDIT_SCHEMA,
    )
    second_edits_df = make_df(spark, [(0, 1, 200_000, 7, "é")], EDIT_SCHEMA)
    edited_df = apply_edits(
        apply_edits(count_tokens(make_documents_df(spark, texts)), first_edits_df),
        second_edits_df,
    )
    rows = sorted(records(edited_df), key=lambda row: row["doc_id"])
    long_text = texts[0][5:8] + "later" + texts[0][8:]
    expected = [long_text[:200_000] + "é" + long_text[200_007:], "new", *texts[2:]]
    assert [row["text"] for row in rows] == expected
    assert [row["n_tokens"] for row in rows] == [len(encode(text)) for text in expected]
    assert [row["first_tokens"] for row in rows] == [
        len(encode(text)) for text in texts
    ]
    assert rows[0]["edits"] == 3 and 0 < rows[0]["reencoded_chars"] < 800


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(
    spark, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rows = [(1, "abc"), (1, "abc"), (1, "xyz"), (None, "kept"), (2, "same")]
    documents_df = (
        make_df(spark, rows, "doc_id long, text string")
        .withColumn("tree", F.lit(1))
        .coalesce(1)
    )
    edits = [(1, None, -5, 1, None), (1, 1, None, None, "!"), (1, 1, None, None, "!")]
    edits += [(1, 1, 99, 99, "?"), (None, 1, 0, 9, ""), (3, 1, 0, 0, "unknown")]
    edited_df = apply_edits(
        count_tokens(documents_df), make_df(spark, edits, EDIT_SCHEMA)
    )
    assert count_rows_by_value(edited_df, "doc_id", "text", "edits") == {
        (1, "bc!!?", 4): 2,
        (1, "yz!!?", 4): 1,
        (None, "kept", 0): 1,
        (2, "same", 0): 1,
    }
    assert apply_edits(
        count_tokens(documents_df.limit(0)), make_df(spark, edits, EDIT_SCHEMA)
    ).isEmpty()

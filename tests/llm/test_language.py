"""Tests for language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.language import (
    LanguageModel,
    LanguageRules,
    build_codewords,
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from tests.llm.support import make_documents_df, with_partitions
from tests.support import count_rows_by_value, make_df, records

LABELLED_TEXT_SCHEMA = "text string, lang string"
ALPHABETS = {f"l{i}": "aeioubdgklmnrst" for i in range(6)}
ALPHABETS |= {"cyrillic": "абвгдежзик", "han": "山川田人口日月火水木"}


def random_sentence(language: str, seed: int, num_words: int = 30) -> str:
    language_rng = random.Random(language)
    rng = random.Random(f"{language}{seed}")
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language], k=2)) for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_corpus(seeds: range) -> list[tuple[str, str]]:
    return [
        (random_sentence(language, seed), language)
        for language in ALPHABETS
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_corpus(range(60)) + [
        (None, "none"),
        ("123", "digits"),
        ("no label", None),
    ]
    return train_language_model(
        with_partitions(make_df(spark, rows, LABELLED_TEXT_SCHEMA), 2)
    )


@pytest.mark.parametrize(
    "languages, least", [(2, 1), (4, 4), (6, 16), (7, 7), (200, 10)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, least):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)
    assert distances[np.triu_indices(languages, 1)].min() >= least
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)

    def predict(margins: np.ndarray, reliability: np.ndarray) -> int:
        bit_weights = np.tile(reliability / reliability.sum(), (4, 1))
        model = LanguageModel(
            LanguageRules(), list("abcd"), codewords, bit_weights, np.empty(0)
        )
        return model.decode(margins[:, None]).argmax()

    for bit in range(7):
        assert (
            predict(
                3.0 * codewords[2] * np.where(np.arange(7) == bit, -1, 1), np.ones(7)
            )
            == 2
        )
    is_unreliable = np.isin(range(7), np.flatnonzero(codewords[2] != codewords[3])[:3])
    margins = 3.0 * np.where(is_unreliable, codewords[3], codewords[2])
    assert (
        predict(margins, np.ones(7)),
        predict(margins, np.where(is_unreliable, 0.1, 1)),
    ) == (3, 2)


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == sorted(ALPHABETS)
    held_out_df = with_partitions(
        make_df(spark, make_corpus(range(100, 125)), LABELLED_TEXT_SCHEMA), 2
    )
    rows = records(
        identify_languages(held_out_df.withColumn("text", F.upper("text")), model)
    )
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) >= 0.99
    assert np.mean([row["ambiguous"] for row in rows]) <= 0.01
    assert all(0 < row["score"] <= 1 for row in rows)


def test_scores_full_text_and_flags_unknown_or_non_alphabetic_texts(spark, model):
    long_text = (
        random_sentence("l0", 1, 20_000) + (" " + random_sentence("l1", 1, 1000)) * 500
    )
    texts = [long_text, "ωψ χφυ", None, "", "12 + 3 ½ … 🙂"]
    predictions = records(identify_languages(make_documents_df(spark, texts), model))
    assert (predictions[0]["lang_pred"], predictions[0]["ambiguous"]) == ("l1", False)
    assert predictions[1]["lang_pred"] in ALPHABETS and predictions[1]["ambiguous"]
    assert {
        (row["lang_pred"], row["score"], row["ambiguous"]) for row in predictions[2:]
    } == {("und", 0, False)}


def test_bounded_sample_is_independent_of_order_partitioning_and_duplicates(spark):
    rows = make_corpus(range(20))
    rules = LanguageRules(hash_bits=10, sample_documents=64, sample_snippets=80)
    baseline_model = train_language_model(
        with_partitions(make_df(spark, rows, LABELLED_TEXT_SCHEMA), 1), rules
    )
    reordered_model = train_language_model(
        with_partitions(
            make_df(spark, rows[::-1] + rows[:1] * 80, LABELLED_TEXT_SCHEMA), 3
        ),
        rules,
    )
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, reordered_model.weights
    )


def test_filter_preserves_row_values_and_conflicting_columns(spark, model):
    rows = [(random_sentence("l2", 500), None, "mine")] * 2 + [
        ("42", "l2", "x"),
        (None, None, None),
    ]
    df = with_partitions(
        make_df(spark, rows, LABELLED_TEXT_SCHEMA + ", score string"), 1
    )
    assert count_rows_by_value(filter_identified_languages(df, model)) == {rows[0]: 2}
    assert filter_identified_languages(df.limit(0), model).isEmpty()
    untrained_model = train_language_model(df)
    assert count_rows_by_value(
        identify_languages(df, untrained_model), "lang_pred", "score"
    ) == {("und", 0): 4}
    assert count_rows_by_value(filter_identified_languages(df, untrained_model)) == {
        rows[0]: 2
    }
    monolingual_model = train_language_model(df.withColumn("lang", F.lit("only")))
    assert count_rows_by_value(
        identify_languages(df, monolingual_model), "lang_pred"
    ) == {("only",): 2, ("und",): 2}

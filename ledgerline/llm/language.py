"""Identify languages with error-correcting output codes.

Every language has a binary codeword (Dietterich and Bakiri, 1995). Each bit is predicted by a
logistic classifier on hashed character n-grams. A text is assigned the language whose codeword is
nearest under loss-weighted decoding (Escalera, Pujol and Radeva, 2008): the loss of each bit is
weighted by that bit's validation accuracy for the language.

Training reads a bounded sample. Prediction reads every word of every text, with no shuffle.
"""

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import column_named
from ledgerline.llm import arrays
from ledgerline.llm.tasks import ship_library, with_struct_fields

UNDETERMINED = "und"

_TRANSLATION_TABLE = arrays.build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A training snippet: about 50 characters of one line, extended to the end of a word.
_SNIPPET = r"\S[^\n]{0,48}\S{0,24}"
# The n-gram count of a typical snippet. Margins of longer texts are normalised to this length.
_SNIPPET_GRAMS = 200
_MAX_LANGUAGES = 1000
_EPOCHS = 2
_BATCH_SNIPPETS = 256
_LEARNING_RATE = 0.7
# Every nth snippet is held out of training to measure the reliability of each bit.
_VALIDATION_EVERY = 8


@dataclass(frozen=True)
class LanguageRules:
    """Feature settings and training sample limits for a model.

    About `sample_documents` documents are sampled, the same number per language, and split in full
    into snippets. At most `sample_snippets` of those are passed to the classifiers.
    """

    longest_gram: int = 4
    hash_bits: int = 17
    sample_documents: int = 8_000
    sample_snippets: int = 32_000


@dataclass(frozen=True)
class LanguageModel:
    """Codewords of +1 and -1 and their `reliability` by `[language, bit]`, and n-gram `weights`."""

    rules: LanguageRules
    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the classifier margins, indexed by `[bit, text]`, and each text's n-gram count."""
        words = arrays.Words(texts, _TRANSLATION_TABLE)
        word_ids, vocabulary = words.numbered()
        ngrams, counts = _hash_char_ngrams(vocabulary, self.rules)
        ngram_counts = arrays.segment_sums(counts[word_ids], words.counts, np.int64)
        sums = np.zeros((len(self.weights), len(texts)))
        for bit, weights in enumerate(self.weights):
            word_scores = arrays.segment_sums(weights[ngrams], counts, np.float32)
            sums[bit] = arrays.segment_sums(
                word_scores[word_ids], words.counts, np.float64
            )
        return sums * _scale(ngram_counts), ngram_counts

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return probabilities from weighted codeword losses, indexed by `[language, text]`."""
        distances = (self.reliability * (self.codewords > 0)) @ np.logaddexp(
            0, -margins
        )
        distances += (self.reliability * (self.codewords < 0)) @ np.logaddexp(
            0, margins
        )
        # Two codewords differ in about half their bits, so this is the log odds of a typical bit.
        odds = np.exp(2 * (distances.min(axis=0) - distances))
        return odds / odds.sum(axis=0)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build codewords of +1 and -1, indexed by `[language, bit]`.

    For up to six languages, use the exhaustive code, with one bit per binary split. Otherwise use
    the best separated of 64 random codes of `6 * ceil(log2(num_languages))` bits.
    """
    if num_languages <= 6:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)), dtype=np.int64)
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        6 * (num_languages - 1).bit_length(),
    )
    rng = np.random.default_rng(num_languages)
    codes = (rng.permuted(balanced, axis=0) for _ in range(64))
    return min(codes, key=lambda code: np.triu(code @ code.T, 1).max()).astype(np.int64)


def train_language_model(
    labelled: DataFrame,
    rules: LanguageRules = LanguageRules(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on the deduplicated rows that have a label and a text containing a letter.

    Sampling is by text hash, so the model does not depend on row order or partitioning. If no rows
    qualify, the model has no languages.
    """
    df = labelled.select(
        column_named(label).cast("string").alias("label"),
        column_named(text).alias("text"),
    )
    sample = _sample_snippets(df.dropna().filter(F.col("text").rlike(r"\p{L}")), rules)
    languages, classes = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    codewords = build_codewords(len(languages))
    snippets = sample["text"].combine_chunks()
    held_out = sample["place"].to_numpy() % _VALIDATION_EVERY == 0
    weights = _fit_bits(
        snippets.filter(~held_out), codewords[classes[~held_out]], rules
    )

    unweighted = LanguageModel(
        rules, list(languages), codewords, np.ones(codewords.shape), weights
    )
    margins, _ = unweighted.margins(snippets.filter(held_out))
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts, classes[held_out], margins.T * codewords[classes[held_out]] > 0
    )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(rules, list(languages), codewords, reliability, weights)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.1,
    text: str = "text",
) -> DataFrame:
    """Add the columns `lang_pred`, `score` (from 0 to 1) and `ambiguous`.

    A text is ambiguous if its top two scores differ by less than `min_lead`; ties go to the first
    language in sorted order. If the text is null or has no letters, or the model has no languages,
    the prediction is `und`, with score 0 and not ambiguous.

    Each row is classified independently on its full text; duplicate and null rows are preserved.
    Existing columns with these three names are overwritten.
    """
    ship_library(documents.sparkSession)
    # Safe to broadcast: at most 60 bits of 2 ** hash_bits weights each, regardless of corpus size.
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        parts = arrays.text_slices(texts)
        return pa.concat_arrays(
            [_predict(texts[part], model_bc.value, min_lead) for part in parts]
        )

    return with_struct_fields(documents, predict_language(column_named(text)))


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.1,
    text: str = "text",
) -> DataFrame:
    """Keep documents whose language is neither `und` nor ambiguous, preserving the input columns.

    If the model has no languages it cannot classify, so only texts without a letter are dropped.
    """
    if not model.languages:
        return documents.filter(column_named(text).rlike(r"\p{L}"))
    wrapped = documents.select(
        F.struct("*").alias("row"), column_named(text).alias("text")
    )
    scored = identify_languages(wrapped, model, min_lead)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("row.*")


def _predict(texts: pa.Array, model: LanguageModel, min_lead: float) -> pa.StructArray:
    margins, ngram_counts = model.margins(texts)
    is_scorable = (ngram_counts > 0) & bool(model.languages)
    # Two rows of zeros are placeholders for `und` and for a missing runner-up.
    scores = np.zeros((len(model.languages) + 2, len(texts)))
    if is_scorable.any():
        scores[2:, is_scorable] = model.decode(margins[:, is_scorable])
    second_score, top_score = np.sort(scores, axis=0)[-2:]
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        scores.argmax(axis=0)
    )
    fields = [labels, top_score, is_scorable & (top_score - second_score < min_lead)]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])


def _sample_snippets(df: DataFrame, rules: LanguageRules) -> pa.Table:
    """Sample distinct snippets, interleaved by `label`. `place` is the hash rank within a label."""
    label_stats = df.groupBy("label").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts"),
        F.min(F.xxhash64("text")).alias("lowest"),
    )
    label_stats = label_stats.limit(_MAX_LANGUAGES + 1).collect()
    if len(label_stats) > _MAX_LANGUAGES:
        raise ValueError(
            f"more than {_MAX_LANGUAGES} distinct labels cannot all be languages"
        )
    num_languages = max(1, len(label_stats))
    cutoffs = []
    for label, num_texts, min_hash in label_stats:
        rate = min(1, rules.sample_documents / num_languages / max(1, num_texts))
        cutoffs += [
            F.lit(label),
            F.lit(max(min_hash, int(rate * 2**64) - 2**63 - 1)).cast("long"),
        ]
    cutoff = F.create_map(*cutoffs).cast("map<string, long>")[F.col("label")]
    sampled = df.filter(F.xxhash64("text") <= cutoff).distinct()
    snippet_col = F.explode(F.regexp_extract_all("text", F.lit(_SNIPPET), 0)).alias(
        "text"
    )
    snippets = (
        sampled.select("label", snippet_col)
        .filter(F.col("text").rlike(r"\p{L}"))
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    )
    max_per_label = max(1, rules.sample_snippets // num_languages)
    sample = (
        snippets.withColumn("place", rank)
        .filter(F.col("place") <= max_per_label)
        .toArrow()
    )
    return sample.sort_by([("place", "descending"), ("label", "ascending")])


def _fit_bits(
    snippets: pa.Array, targets: np.ndarray, rules: LanguageRules
) -> np.ndarray:
    """Fit a logistic classifier per target column with AdaGrad; return `[bit, n-gram]` weights."""
    weights = np.zeros((targets.shape[1], 1 << rules.hash_bits), np.float32)
    sum_squares = np.full_like(weights, 1e-2)
    batches = []
    for start in range(0, len(snippets), _BATCH_SNIPPETS):
        words = arrays.Words(
            snippets[start : start + _BATCH_SNIPPETS], _TRANSLATION_TABLE
        )
        ngrams, counts = _hash_char_ngrams(
            arrays.binary_array(words.data, words.offsets), rules
        )
        sizes = arrays.segment_sums(counts, words.counts, np.int64)
        active, inverse = np.unique(ngrams, return_inverse=True)
        batches.append(
            (
                active,
                inverse.astype(np.int32),
                sizes,
                targets[start : start + len(sizes)],
            )
        )
    # Run more epochs on a small sample so that it still gets enough gradient steps.
    for active, inverse, sizes, signs in batches * max(
        _EPOCHS, 24 // max(1, len(batches))
    ):
        scale = _scale(sizes)
        inverse = inverse.astype(np.intp)
        for bit, sign in enumerate(signs.T):
            margins = (
                arrays.segment_sums(weights[bit, active][inverse], sizes, np.float32)
                * scale
            )
            residuals = sign * scale * np.exp(-np.logaddexp(0, sign * margins))
            gradient = np.bincount(inverse, np.repeat(residuals, sizes), len(active))
            sum_squares[bit, active] += gradient**2
            weights[bit, active] += (
                _LEARNING_RATE * gradient / np.sqrt(sum_squares[bit, active])
            )
    return weights


def _scale(ngram_counts: np.ndarray) -> np.ndarray:
    """Return factors that make margins grow as sqrt(n-gram count), up to `_SNIPPET_GRAMS`."""
    return np.sqrt(np.minimum(ngram_counts, _SNIPPET_GRAMS)) / np.maximum(
        ngram_counts, 1
    )


@lru_cache(maxsize=1)
def _lower_case_letters() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = code_points[np.strings.isalpha(code_points.view("U1"))]
    table = np.full(len(code_points), 32, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _hash_char_ngrams(
    words: pa.Array, rules: LanguageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of space-terminated words, and the n-gram count of each word.

    Every letter starts one n-gram of each length, and so does the space before a word. An n-gram
    stops at the end of its word.
    """
    data, _ = arrays.text_bytes(words)
    padded_text = (
        " " + data.tobytes().decode(errors="replace") + " " * rules.longest_gram
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    letters = _lower_case_letters()[code_points]
    starts = np.flatnonzero((letters[:-1] != 32) | (letters[1:] != 32))
    ngrams = np.empty((len(starts), rules.longest_gram), np.intp)
    hashes = np.zeros(len(starts), np.uint64)
    word_ended = np.zeros(len(starts), bool)
    for offset in range(rules.longest_gram):
        letter = np.where(word_ended, 32, letters[starts + offset])
        hashes = (hashes + letter) * _MULTIPLIER
        ngrams[:, offset] = hashes >> (64 - rules.hash_bits)
        word_ended = (letter == 32) & (offset > 0)
    boundaries = np.flatnonzero(code_points == 32)[: len(words) + 1]
    return (
        ngrams.ravel(),
        np.diff(np.searchsorted(starts, boundaries)) * rules.longest_gram,
    )

"""Find and remove near-duplicate documents using SimHash over word shingles (Charikar, 2002).

Texts are scanned once for fingerprinting and are not shuffled. Documents are aggregated by
fingerprint before the search, so any number of exact duplicates reduces to a single hash code.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.functions.text import column_named
from ledgerline.llm import arrays
from ledgerline.llm.hamming import BITS, spanning_links
from ledgerline.llm.tasks import ship_library
from ledgerline.operators.components import connected_components
from ledgerline.plans.joins import join_lookup, estimate_size_bytes
from ledgerline.plans.scratch import materialize, release_materialized

_SHINGLE_BATCH_SIZE = 1 << 16
# Lookup table: row `b` holds the bits of byte `b`, least significant first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashRules:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and XXH64 seed.

    `groups` and `tile_rows` tune the search (see `hamming.spanning_links`) but not its results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    groups: int | None = None
    tile_rows: int = 1 << 15

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")


def near_duplicate_components(
    documents: DataFrame,
    rules: SimHashRules = SimHashRules(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer key, `fingerprint` and near-duplicate `component_id`.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
    forms a single shingle. A fingerprint bit is set if it is set in more than half of the shingle
    hashes, counting duplicates. The component id is the smallest key in the connected component.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Texts are
    never truncated. Duplicate rows are preserved, and rows that share a key share a component. A
    row with a null key creates no edges and has a null component id. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, rules, key, text)
    components = _with_components(
        fingerprints, _find_component_roots(fingerprints, rules)
    )
    return components.toDF(key, "fingerprint", "component_id")


def remove_near_duplicates(
    documents: DataFrame,
    rules: SimHashRules = SimHashRules(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each component, preserving the input columns.

    If several rows share that key, a content hash breaks the tie. Rows with a null key belong to
    no component and are always kept.
    """
    fingerprints = _compute_fingerprints(documents, rules, key, text)
    roots = _find_component_roots(fingerprints, rules)
    components = _with_components(fingerprints, roots).dropna()
    dup_flags = components.groupBy("id").agg(
        (F.min("component_id") < F.col("id")).alias("goes"),
        (F.count("*") > 1).alias("repeats"),
    )
    dup_flags = materialize(
        dup_flags.filter("goes OR repeats").select("id", "goes"), "verdicts"
    )
    release_materialized(fingerprints, roots)
    df = documents.select(
        column_named(key).cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduplicated = _join_materialized(
        df, dup_flags.select("id"), "id", "left_anti"
    ).select("row")
    duplicate_keys = dup_flags.filter(~F.col("goes")).select("id")
    if not duplicate_keys.isEmpty():
        tied_rows = _join_materialized(df, duplicate_keys, "id", "left_semi")
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("id").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def fingerprint_texts(texts: pa.Array, rules: SimHashRules) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = arrays.Words(texts, arrays.build_translation_table(b" \t\n\v\f\r"))
    widths = np.minimum(words.counts, rules.shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_words = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts)[:-1], shingle_counts
    )
    doc_idx = arrays.segment_ids(shingle_counts)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + widths[doc_idx]] - 1

    data, seed = words.data.tobytes(), rules.seed
    bit_counts = np.zeros((len(texts), BITS))
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:end], seed) for start, end in spans], "<u8"
        )
        # A per-text histogram of byte values is cheaper than counting each bit separately.
        first_doc, last_doc = doc_idx[batch][[0, -1]]
        bin_offsets = (doc_idx[batch] - first_doc) << 8
        for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                bin_offsets + values, minlength=(last_doc + 1 - first_doc) << 8
            )
            set_bits = histogram.reshape(-1, 256).astype(np.float64) @ _BYTE_BITS
            bit_counts[first_doc : last_doc + 1, 8 * byte : 8 * byte + 8] += set_bits
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _compute_fingerprints(
    documents: DataFrame, rules: SimHashRules, key: str, text: str
) -> DataFrame:
    ship_library(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        results = [
            fingerprint_texts(texts[batch], rules)
            for batch in arrays.text_slices(texts)
        ]
        return pa.array(np.concatenate(results))

    code = simhash(column_named(text))
    fingerprints = documents.select(
        column_named(key).cast("long").alias("id"), code.alias("code")
    )
    return materialize(fingerprints, "fingerprints")


def _find_component_roots(fingerprints: DataFrame, rules: SimHashRules) -> DataFrame:
    """Map each linked id (`node`) to its smaller `root`, given materialized `(id, code)` rows."""
    non_null = fingerprints.dropna()
    grouped = non_null.groupBy("code").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    codes = materialize(grouped, "codes")
    duplicates = codes.filter("copies > 1").select("code", F.col("id").alias("first"))
    exact_edges = _join_materialized(non_null, duplicates, "code", "inner").select(
        "id", "first"
    )
    near_edges = spanning_links(
        codes, rules.max_distance, rules.groups, rules.tile_rows
    )
    roots = connected_components(near_edges.union(exact_edges))
    release_materialized(codes, near_edges)
    return roots


def _with_components(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    joined = _join_materialized(fingerprints, roots.toDF("id", "root"), "id", "left")
    return joined.select("id", "code", F.coalesce("root", "id").alias("component_id"))


def _join_materialized(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join a lookup backed by materialized data, so its size can be estimated without a copy."""
    return join_lookup(
        df, lookup, [join_key], how, max_bytes=estimate_size_bytes(lookup)
    )

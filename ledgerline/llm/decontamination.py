"""Detect benchmark contamination with suffix arrays and remove the affected training documents.

Each task splits its documents into size-bounded shards, builds a word-level suffix array per shard,
and binary-searches it for every benchmark suffix. Words are compared exactly, not by hash.
Documents are not shuffled, so common passages and heavily duplicated documents cause no skew.

The benchmark is measured and broadcast in size-bounded blocks, with one pass per block.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A null text
has no words. Positions are zero-based word offsets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import column_named
from ledgerline.llm import arrays
from ledgerline.llm.suffix_array import END_OF_TEXT, NO_WORD, Runs, Step, SuffixArray
from ledgerline.llm.tasks import ship_library, unique_column_name, with_result_columns
from ledgerline.operators.ordered import with_running_totals
from ledgerline.plans.joins import BYTES_PER_CELL, join_with_size_estimate
from ledgerline.plans.scratch import materialize

_TRANSLATION_TABLE = arrays.build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPANS = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class OverlapRules:
    """N-gram size and memory limits for overlap detection. Only `window` affects the results.

    A window is an n-gram of `window` words from a benchmark item. A shorter item with at least one
    word counts as a single window.
    """

    window: int = 10
    shard_bytes: int = arrays.SLICE_BYTES
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if min(self.window, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("the window and the sizes must be positive")


def find_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: OverlapRules = OverlapRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of `item_id` and `text`.

    - `n_words`: the document's word count.
    - `n_hit`: the number of words covered by a matching window.
    - `contaminated`: whether any window matches.
    - `spans`: the position ranges `[start, end)` of the covered words.
    - `item_ids`: the sorted, distinct ids of items with a matching window. Items with a null id
      still match but are not listed.
    - `longest`: the longest exact match containing a window, as `length`, `start`, `item_id` and
      `item_start`. Ties are broken by those fields in ascending order. Null for clean documents.

    Results depend only on each row's text, so duplicate rows and null ids are preserved, and null
    or empty texts are clean. Texts are never truncated. With an empty benchmark, every document is
    clean. Input columns with the names above are overwritten.
    """
    ship_library(documents_df.sparkSession)
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    blocks = _broadcast_benchmark_blocks(benchmark_df, rules)
    overlap_col = unique_column_name(documents_df, "_overlap")
    df = documents_df.withColumn(
        overlap_col, _overlap(column_named(text_col), next(blocks), rules, id_type)
    )

    extra_hit_dfs = []
    for block in blocks:
        overlap = _overlap(F.col("text"), block, rules, id_type).alias("found")
        texts_df = documents_df.select(column_named(text_col).alias("text"))
        hits_df = texts_df.select("text", overlap).filter(F.isnotnull("found.longest"))
        extra_hit_dfs.append(
            materialize(
                hits_df.select(F.sha2("text", 256).alias("key"), "found"), "hits"
            )
        )
        block.destroy()
    if extra_hit_dfs:
        df = _merge_hits(
            df, overlap_col, text_col, reduce(DataFrame.union, extra_hit_dfs)
        )

    overlap = F.col(overlap_col)
    n_hit = F.aggregate(
        overlap["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    result_columns = {"n_words": overlap["n_words"], "n_hit": n_hit}
    result_columns["contaminated"] = F.size(overlap["spans"]) > 0
    result_columns |= {
        field: overlap[field] for field in ("spans", "item_ids", "longest")
    }
    return with_result_columns(df, result_columns).drop(overlap_col)


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: OverlapRules = OverlapRules(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that `find_overlap` flags as contaminated, keeping the input columns."""
    nested_df = documents_df.select(
        F.struct("*").alias("row"), column_named(text_col).alias("text")
    )
    return (
        find_overlap(nested_df, benchmark_df, rules)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def longest_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: OverlapRules = OverlapRules(),
) -> DataFrame:
    """Find the longest exact match of each benchmark suffix in documents of `doc_id` and `text`.

    Returns `item_id`, `item_start`, `length`, `doc_id` and `start`. Ties go to the smallest
    `doc_id`, then `start`. Suffixes whose first word is not in any document produce no row.
    Documents with a null id cannot be referenced and are skipped. Items with the same id are
    aggregated together.
    """
    ship_library(documents_df.sparkSession)
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, item_start long, length long, doc_id long, start long"
    texts_df = documents_df.select(F.col("doc_id").cast("long"), "text").dropna()
    partial_dfs = []
    for block in _broadcast_benchmark_blocks(benchmark_df, rules):
        matches_df = texts_df.mapInArrow(
            lambda batches: _best_per_suffix(batches, block.value, rules), schema
        )
        partial_dfs.append(materialize(matches_df, "matches"))
        block.destroy()
    match = F.struct("length", "doc_id", "start")
    best_match = F.min_by(match, F.struct(-F.col("length"), "doc_id", "start")).alias(
        "best"
    )
    by_suffix = reduce(DataFrame.union, partial_dfs).groupBy("item_id", "item_start")
    return by_suffix.agg(best_match).select("item_id", "item_start", "best.*")


class _Texts:
    """Texts encoded as one flat array of word ids, each text terminated by `END_OF_TEXT`."""

    def __init__(self, texts: pa.Array):
        words = arrays.Words(texts, _TRANSLATION_TABLE)
        word_ids, self.vocabulary = words.numbered()
        self.counts = words.counts
        self.words = np.insert(word_ids + 1, np.cumsum(self.counts), END_OF_TEXT)
        self.starts = arrays.lengths_to_offsets(self.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat positions to (text index, word offset within that text)."""
        text_idx = np.searchsorted(self.starts, positions, "right") - 1
        return text_idx, positions - self.starts[text_idx]

    def as_query(self, shard: "_Texts") -> np.ndarray:
        """Re-encode these texts using the shard's vocabulary."""
        shard_word_ids = pc.add(
            pc.index_in(self.vocabulary, shard.vocabulary), 1
        ).fill_null(NO_WORD)
        return np.append(NO_WORD, shard_word_ids.to_numpy())[self.words]


class _BenchmarkBlock(_Texts):
    """A block of benchmark items, sorted by id."""

    def __init__(self, items: pa.Table, window_size: int):
        sort_keys = [("item_id", "ascending"), ("text", "ascending")]
        items = items.sort_by(sort_keys, null_placement="at_start")
        super().__init__(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        item_idx, offset = self.locate(np.arange(len(self.words)))
        length = np.minimum(self.counts, window_size)[item_idx]
        # Length of the window starting at each position, or 0 if there is none.
        self.windows = np.where(
            offset + length <= self.counts[item_idx], length, 0
        ).astype(np.int32)
        # Index of the first item with the same id, used to deduplicate `item_ids`.
        self.namesakes = pc.index_in(self.ids, self.ids).to_numpy().astype(np.int64)
        # Tie-breaking rank for matches of equal length.
        self.preference = np.argsort(
            np.lexsort((offset, self.namesakes[item_idx]))
        ).astype(np.int32)


def _broadcast_benchmark_blocks(
    benchmark_df: DataFrame, rules: OverlapRules
) -> Iterator[Broadcast]:
    """Broadcast the benchmark in blocks of at most `block_bytes` plus one item.

    Always yields at least one block, even for an empty benchmark.
    """
    items_df = benchmark_df.select("item_id", "text").filter(F.length("text") > 0)
    item_bytes = F.octet_length("text").cast("long") + BYTES_PER_CELL
    block_dfs = [items_df]
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) > rules.block_bytes:
        totals_df = with_running_totals(
            items_df.distinct(), ["item_id", "text"], {"through": item_bytes}
        )
        block_id = F.floor(F.col("through") / rules.block_bytes).alias("block")
        assigned_df = materialize(
            totals_df.select("item_id", "text", block_id), "benchmark"
        )
        block_ids = sorted(
            row.block for row in assigned_df.select("block").distinct().collect()
        )
        block_dfs = [
            assigned_df.filter(F.col("block") == block_id) for block_id in block_ids
        ]
    for df in block_dfs:
        yield benchmark_df.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(df.toArrow(), rules.window)
        )


def _overlap(
    text: Column, block: Broadcast, rules: OverlapRules, id_type: str
) -> Column:
    match_type = (
        f"struct<length: long, start: long, item_id: {id_type}, item_start: long>"
    )

    @F.arrow_udf(
        f"n_words long, spans {_SPANS}, item_ids array<{id_type}>, longest {match_type}"
    )
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = (
            _Texts(texts[chunk])
            for chunk in arrays.text_slices(texts, rules.shard_bytes)
        )
        return pa.concat_arrays(
            [_ShardSearch(s, block.value, rules).findings() for s in shards]
        )

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return search_shards.asNondeterministic()(text)


class _ShardSearch:
    """Finds the matches of one benchmark block in one document shard."""

    def __init__(self, shard: _Texts, block: _BenchmarkBlock, rules: OverlapRules):
        self.shard, self.block = shard, block
        self.index = SuffixArray(shard.words)
        # Length and query position of the longest match starting at each shard position.
        self.lengths = np.zeros(len(shard.words), np.int64)
        self.queries = np.zeros(len(shard.words), np.int64)
        self.pairs = [np.empty(0, np.int64)]
        for step in self.index.search(block.as_query(shard), rules.window):
            window_sizes = block.windows[step.matched.query]
            if (window_sizes == step.length).any():
                self._note_items(step.matched.take(window_sizes == step.length))
            self._note_ended_matches(
                step, (0 < window_sizes) & (window_sizes <= step.length)
            )

    def _note_items(self, windows: Runs) -> None:
        """Record each (document, benchmark item) pair that shares one of the matched windows."""
        _, first_idx, window_idx = np.unique(
            windows.low, return_index=True, return_inverse=True
        )
        sizes = (windows.high - windows.low)[first_idx]
        doc_idx, _ = self.shard.locate(
            self.index.positions[arrays.concat_ranges(windows.low[first_idx], sizes)]
        )
        window_docs = np.unique(arrays.segment_ids(sizes) << 32 | doc_idx)
        item_idx = self.block.namesakes[self.block.locate(windows.query)[0]]
        window_items = np.unique(window_idx << 32 | item_idx)
        counts = np.bincount(window_docs >> 32)
        starts = arrays.lengths_to_offsets(counts)[window_items >> 32]
        counts = counts[window_items >> 32]
        for chunk in arrays.bounded_slices(counts, 1 << 20):
            doc_idx = (
                window_docs[arrays.concat_ranges(starts[chunk], counts[chunk])]
                & 0xFFFFFFFF
            )
            item_idx = np.repeat(window_items[chunk] & 0xFFFFFFFF, counts[chunk])
            self.pairs.append(np.unique(doc_idx << 32 | item_idx))

    def _note_ended_matches(self, step: Step, has_window: np.ndarray) -> None:
        """Record the matches that cannot be extended by the next query word."""
        matched, extended = step.matched, step.extended
        ended_mask = has_window & (
            extended.high - extended.low < matched.high - matched.low
        )
        if not ended_mask.any():
            return
        runs = matched.take(ended_mask)
        runs = runs.take(np.argsort(self.block.preference[runs.query]))
        runs = runs.take(np.unique(runs.low, return_index=True)[1])
        # This includes matches that do extend; they are overwritten at the step where they end.
        positions = self.index.positions[
            arrays.concat_ranges(runs.low, runs.high - runs.low)
        ]
        self.lengths[positions] = step.length
        self.queries[positions] = np.repeat(runs.query, runs.high - runs.low)

    def findings(self) -> pa.StructArray:
        fields = [
            pa.array(self.shard.counts),
            self._spans(),
            self._item_ids(),
            self._longest(),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_words", "spans", "item_ids", "longest"]
        )

    def _lists(self, doc_idx: np.ndarray, values: pa.Array) -> pa.ListArray:
        offsets = np.searchsorted(doc_idx, np.arange(len(self.shard.counts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def _spans(self) -> pa.ListArray:
        starts = np.flatnonzero(self.lengths)
        max_ends = np.maximum.accumulate(starts + self.lengths[starts])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > max_ends[:-1]
        doc_idx, offsets = self.shard.locate(starts[is_boundary[:-1]])
        ends = max_ends[is_boundary[1:]] - self.shard.starts[doc_idx]
        return self._lists(
            doc_idx, pa.StructArray.from_arrays([offsets, ends], ["start", "end"])
        )

    def _item_ids(self) -> pa.ListArray:
        pairs = np.unique(np.concatenate(self.pairs))
        ids = self.block.ids.take(pairs & 0xFFFFFFFF)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        return self._lists(pairs[has_id] >> 32, ids.drop_null())

    def _longest(self) -> pa.StructArray:
        starts = np.flatnonzero(self.lengths)
        starts = starts[np.argsort(-self.lengths[starts], kind="stable")]
        doc_idx, first_idx = np.unique(self.shard.locate(starts)[0], return_index=True)
        best = starts[first_idx]
        item_idx, item_starts = self.block.locate(self.queries[best])
        fields = [
            self.lengths[best],
            self.shard.locate(best)[1],
            self.block.ids.take(item_idx),
        ]
        matches = pa.StructArray.from_arrays(
            [*fields, item_starts], ["length", "start", "item_id", "item_start"]
        )
        return matches.take(
            pc.index_in(np.arange(len(self.shard.counts)), pa.array(doc_idx))
        )


def _merge_hits(
    df: DataFrame, overlap_col: str, text_col: str, hits_df: DataFrame
) -> DataFrame:
    """Merge hits from the remaining benchmark blocks into `overlap_col`, joining on text hash."""
    join_key = unique_column_name(df, "_key")
    hits_col = unique_column_name(df, "_more")
    lookup_df = hits_df.groupBy(F.col("key").alias(join_key)).agg(
        F.collect_set("found").alias(hits_col)
    )
    df = join_with_size_estimate(
        df.withColumn(join_key, F.sha2(column_named(text_col), 256)),
        lookup_df,
        [join_key],
    )
    hits = F.array_append(F.coalesce(hits_col, F.array()), F.col(overlap_col))

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        updated_acc = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], updated_acc).otherwise(
            F.array_append(acc, span)
        )

    def with_sort_key(match: Column) -> Column:
        return F.struct(-match["length"], match.alias("match"))

    spans = F.aggregate(
        F.array_sort(F.flatten(hits["spans"])), F.array().cast(_SPANS), merge_span
    )
    merged = F.struct(
        F.col(overlap_col)["n_words"].alias("n_words"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(hits["item_ids"]))).alias("item_ids"),
        F.array_min(F.transform(F.array_compact(hits["longest"]), with_sort_key))[
            "match"
        ].alias("longest"),
    )
    return df.withColumn(overlap_col, merged).drop(join_key, hits_col)


def _best_per_suffix(
    batches: Iterator[pa.RecordBatch], block: _BenchmarkBlock, rules: OverlapRules
) -> Iterator[pa.RecordBatch]:
    """Find the longest match for each suffix in the block across all shards of one partition."""
    best = np.zeros((3, len(block.words)), np.int64)
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], rules.shard_bytes):
            rows = batch[chunk].sort_by("doc_id")
            shard = _Texts(rows["text"])
            length, position = _longest_in_shard(
                SuffixArray(shard.words), block.as_query(shard)
            )
            doc_idx, start = shard.locate(position)
            doc_id = rows["doc_id"].to_numpy()[doc_idx]
            is_earlier = (doc_id < best[1]) | (doc_id == best[1]) & (start < best[2])
            is_better = (length > best[0]) | (length == best[0]) & is_earlier
            best = np.where(is_better, [length, doc_id, start], best)
    suffixes = np.flatnonzero(best[0])
    item_idx, item_starts = block.locate(suffixes)
    columns = ["item_id", "item_start", "length", "doc_id", "start"]
    yield pa.record_batch(
        [block.ids.take(item_idx), item_starts, *best[:, suffixes]], columns
    )


def _longest_in_shard(
    index: SuffixArray, query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and first position of each query suffix's longest match."""
    lengths, positions = np.zeros((2, len(query)), np.int64)
    padded_positions = np.append(index.positions, 0)
    for length, matched, extended in index.search(query):
        runs = matched.take(extended.low == extended.high)
        if len(runs.query):
            low, first_idx, run_idx = np.unique(
                runs.low, return_index=True, return_inverse=True
            )
            bounds = np.column_stack([low, runs.high[first_idx]]).ravel()
            positions[runs.query] = np.minimum.reduceat(padded_positions, bounds)[::2][
                run_idx
            ]
            lengths[runs.query] = length
    # A suffix pruned from the search matches the tail of an earlier (anchor) suffix's match.
    suffixes = np.arange(len(query))
    anchor = np.maximum.accumulate(suffixes * ((lengths > 0) | (query == NO_WORD)))
    return lengths[anchor] - (suffixes - anchor), positions[anchor] + (
        suffixes - anchor
    )

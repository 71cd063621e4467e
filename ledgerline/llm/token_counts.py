"""Incremental token counting for edited documents.

Each document stores a segment tree whose leaves are short runs of whole pre-tokens, and whose nodes
hold the code point and token counts of their subtree. An edit re-encodes only the leaves that it
overlaps, including one character of context on either side, and updates their ancestors.
The count at the root always matches a full re-encoding of the text.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays, tokens
from ledgerline.llm.tasks import get_block_count, map_rows, ship_library
from ledgerline.plans.joins import join_lookup, can_broadcast, estimate_size_bytes
from ledgerline.plans.scratch import materialize

# A leaf starts with at most this many units and is split once it exceeds four times as many.
_LEAF_UNITS = 32
_SUM_DTYPE = np.dtype("<u4")
_COUNTER_COLUMNS = ("first_tokens", "edits", "reencoded_chars")


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, adding `n_tokens` and the `tree` used by `apply_edits`.

    Also adds three counters: `first_tokens` (initial token count), `edits` (edits applied since)
    and `reencoded_chars` (characters re-encoded by those edits). Null text is treated as empty, and
    text is never truncated. All rows are kept, including those with null or duplicate ids. Other
    columns are ignored.
    """
    ship_library(documents.sparkSession)
    tokenizer = tokens.broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("tree binary, n_tokens long")
    def build_token_trees(texts: pa.Array) -> pa.Array:
        encoder = tokens.encoder_for(tokenizer.value)
        slices = arrays.text_slices(texts)
        return pa.concat_arrays(
            [build_trees(tokens.EncodedTexts(texts[s], encoder)) for s in slices]
        )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts_df = documents.select("doc_id", text.alias("text"))
    trees_df = texts_df.withColumn("built", build_token_trees("text")).select(
        "doc_id", "text", "built.*"
    )
    zero = F.lit(0).cast("long")
    return trees_df.withColumns(
        dict(zip(_COUNTER_COLUMNS, (F.col("n_tokens"), zero, zero)))
    )


def apply_edits(
    documents: DataFrame, edits: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or `apply_edits`, returning the same columns.

    Each edit replaces `length` code points at `start` in document `doc_id` with `text`. Edits are
    applied sequentially in `seq` order, with ties broken by start, length and text, and are not
    deduplicated. Positions are clamped to the text. A null start means the end of the text, a null
    length is 0, null text is empty, and a null `seq` sorts first. Edits with a null or unknown id
    are ignored, and documents that share an id all receive its edits.

    Edits are order-dependent, so a single task streams all edits for a document. Unedited documents
    skip the shuffle when the edited ids can be broadcast.
    """
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer = tokens.broadcast_tokenizer(spark, tokenizer_path)
    documents = documents.select(
        "doc_id", "text", "tree", "n_tokens", *_COUNTER_COLUMNS
    )
    edits = edits.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType),
        *(F.col(name).cast("long") for name in ("seq", "start", "length")),
        F.make_valid_utf8("text").alias("text"),
    )
    edited_ids = materialize(edits.select("doc_id").distinct(), "edited")
    size_bytes = estimate_size_bytes(edited_ids)
    if can_broadcast(spark, size_bytes):
        candidate_df = join_lookup(
            documents, edited_ids, ["doc_id"], "left_semi", max_bytes=size_bytes
        )
        unchanged_df = join_lookup(
            documents, edited_ids, ["doc_id"], "left_anti", max_bytes=size_bytes
        )
    else:
        candidate_df = documents.dropna(subset="doc_id")
        unchanged_df = documents.filter(F.isnull("doc_id"))

    combined_df = candidate_df.unionByName(edits, allowMissingColumns=True).repartition(
        "doc_id"
    )
    combined_df = combined_df.sortWithinPartitions(
        "doc_id", F.isnull("tree"), "seq", "start", "length", "text"
    )
    updated_df = map_rows(
        combined_df.select(
            "doc_id", "start", "length", "text", "tree", *_COUNTER_COLUMNS
        ),
        lambda rows: _replay_edits(rows, tokens.encoder_for(tokenizer.value)),
        documents.schema.toNullable(),
    )
    return updated_df.union(unchanged_df)


class TokenTree:
    """A text and its segment tree. The root is node 1; node `i` has children `2i` and `2i + 1`."""

    def __init__(self, text: str, packed_tree: bytes, encoder: tokens.Encoder):
        self.text, self._encoder = text, encoder
        self._chars, self._tokens = (
            np.frombuffer(packed_tree, _SUM_DTYPE).reshape(-1, 2).T.tolist()
        )
        self.reencoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def pack(self) -> bytes:
        return np.array([self._chars, self._tokens], _SUM_DTYPE).T.tobytes()

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace `length` code points at `start` with `replacement` and update the counts."""
        text = self.text
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        # A leaf boundary depends only on the two adjacent characters.
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_leaf_start = self._leaf_at(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_leaf_start + self._chars[last]]
        )
        self.text = text[:start] + replacement + text[end:]
        self.reencoded_chars += len(region)

        units = tokens.UNIT_PATTERN.findall(region)
        encoded = self._encoder.encode_units(list(map(str.encode, units)))
        num_slots = last + 1 - first
        fits_in_place = len(units) <= 4 * _LEAF_UNITS * num_slots
        num_leaves = (
            num_slots if fits_in_place else get_block_count(len(units), _LEAF_UNITS)
        )
        boundaries = [len(units) * leaf // num_leaves for leaf in range(num_leaves + 1)]
        leaf_offset = len(self._chars) // 2
        for sums, parts, item_size in (
            (self._chars, units, 1),
            (self._tokens, encoded, _SUM_DTYPE.itemsize),
        ):
            prefix_sums = list(accumulate(map(len, parts), initial=0))
            sums[first : last + 1] = [
                (prefix_sums[b] - prefix_sums[a]) // item_size
                for a, b in pairwise(boundaries)
            ]
        if num_leaves > num_slots:
            first, last = self._regrow(leaf_offset)
        self._sum_above(first, last)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the code point at `position`."""
        node, offset, chars = 1, 0, self._chars
        while 2 * node < len(chars):
            node *= 2
            if position >= offset + chars[node]:
                offset, node = offset + chars[node], node + 1
        return node, offset

    def _sum_above(self, first: int, last: int) -> None:
        char_counts = self._chars
        token_counts = self._tokens
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                char_counts[node] = char_counts[2 * node] + char_counts[2 * node + 1]
                token_counts[node] = token_counts[2 * node] + token_counts[2 * node + 1]

    def _regrow(self, leaf_offset: int) -> tuple[int, int]:
        """Resize the tree to fit its non-empty leaves and return their first and last indices."""
        non_empty = [
            leaf for leaf in range(leaf_offset, len(self._chars)) if self._chars[leaf]
        ]
        size = 1 << (len(non_empty) - 1).bit_length()
        for sums in (self._chars, self._tokens):
            sums[:] = (
                [0] * size
                + [sums[leaf] for leaf in non_empty]
                + [0] * (size - len(non_empty))
            )
        return size, size + len(non_empty) - 1


def build_trees(encoded: tokens.EncodedTexts) -> pa.StructArray:
    """Build a packed segment tree for each text, distributing its units evenly across leaves."""
    unit_counts = np.diff(encoded.first_units)
    node_counts = (
        np.int64(2) << np.frexp(np.maximum(unit_counts - 1, 0) // _LEAF_UNITS)[1]
    )
    text_ids = arrays.segment_ids(node_counts)
    node_ids = np.maximum(arrays.concat_ranges(0 * node_counts, node_counts), 1)
    level_widths = np.int64(1) << (np.frexp(node_ids)[1] - 1)
    boundaries = (
        encoded.first_units[text_ids]
        + unit_counts[text_ids] * (node_ids - level_widths + [[0], [1]]) // level_widths
    )

    byte_offsets = encoded.unit_offsets[boundaries]
    continuation_offsets = np.flatnonzero(encoded.data & 0xC0 == 0x80)
    char_offsets = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    token_offsets = arrays.lengths_to_offsets(encoded.unit_tokens)
    sums = np.column_stack(
        [
            char_offsets[1] - char_offsets[0],
            token_offsets[boundaries[1]] - token_offsets[boundaries[0]],
        ]
    )
    packed_trees = arrays.binary_array(
        sums.astype(_SUM_DTYPE).ravel(), 2 * arrays.lengths_to_offsets(node_counts)
    )
    fields = [
        packed_trees.cast(pa.binary()),
        np.diff(token_offsets[encoded.first_units]),
    ]
    return pa.StructArray.from_arrays(fields, ["tree", "n_tokens"])


def _replay_edits(rows: Iterator[tuple], encoder: tokens.Encoder) -> Iterator[tuple]:
    """Apply edits per id. Documents must precede their edits; duplicate documents share a tree."""
    for doc_id, group in groupby(rows, itemgetter(0)):
        row_counts, trees, num_edits = Counter(), {}, 0
        for _, start, length, *document in group:
            text, packed_tree, *_ = document = tuple(document)
            if packed_tree is not None:
                row_counts[document] += 1
                trees[document] = TokenTree(text, packed_tree, encoder)
                continue
            num_edits += 1
            for tree in trees.values():
                tree.replace(
                    len(tree.text) if start is None else start, length or 0, text or ""
                )
        for document, tree in trees.items():
            first_tokens, prior_edits, prior_reencoded = document[2:]
            counters = (
                first_tokens,
                prior_edits + num_edits,
                prior_reencoded + tree.reencoded_chars,
            )
            row = (doc_id, tree.text, tree.pack(), tree.n_tokens, *counters)
            yield from (row for _ in range(row_counts[document]))

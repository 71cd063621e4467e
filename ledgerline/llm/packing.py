"""Pack documents into training sequences using bounded-space online best-fit bin packing.

See Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001).
Each task tokenizes and packs its documents in one streaming pass, with a limit on open bins.
Bins only track their free space, since each piece is emitted as soon as it is assigned. There is
no shuffle, so a large source or group of duplicates cannot become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import column_named
from ledgerline.llm import arrays, tokens
from ledgerline.llm.tasks import ship_library
from ledgerline.plans.scratch import materialize

_PIECE_COLUMNS = {
    "piece": "int",
    "start": "long",
    "length": "long",
    "sequence_id": "long",
    "offset": "long",
    "ids": "binary",
}
# Number of low bits of a sequence id that hold the bin id. The high bits hold the partition id.
_BIN_BITS = 36


@dataclass(frozen=True)
class PackingRules:
    """Packing settings: tokens per sequence, open bins per task, and the end-of-document token id.

    Texts are tokenized in batches of about 2 MB. With `longest_first`, each batch's pieces are
    packed by descending length, which wastes less space; otherwise they are packed in input order.
    """

    capacity: int = 2048
    open_bins: int = 4096
    end_id: int = 0
    longest_first: bool = True

    def __post_init__(self):
        if self.capacity < 1 or self.open_bins < 1:
            raise ValueError(
                "the capacity and the number of open bins must be positive"
            )


class OpenBins:
    """A pool of at most `limit` open bins, indexed by free space.

    Bit `n` of the bitset is set if an open bin has room for exactly `n` tokens. The best fit for a
    piece is the lowest set bit at or above its length; the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin and return `(bin_id, offset)`."""
        fit_mask = self._bitset >> length
        if fit_mask:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_bit(self._bitset))
            self._by_free_space[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    rules: PackingRules = PackingRules(),
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are the key, `piece`, `start`, `length`, `sequence_id`, `offset` and `ids`.
    Each document is encoded as its token ids followed by `end_id`. It is split only if it exceeds
    the capacity: the first piece holds the remainder and all others are full. `start` is the
    piece's token offset in the document, `offset` is its token offset in the sequence, and `ids`
    holds little-endian uint32 values.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null key. Other columns are ignored, and empty input gives empty output. Each
    sequence is built by a single task, so a retried task replaces only its own sequences.
    """
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer = tokens.broadcast_tokenizer(spark, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(rules.capacity, rules.open_bins)
        base_id = TaskContext.get().partitionId() << _BIN_BITS
        for batch in batches:
            encoder = tokens.encoder_for(tokenizer.value)
            for row_slice in arrays.text_slices(batch["text"]):
                yield _place_pieces(batch[row_slice], encoder, bins, base_id, rules)

    input_df = documents.select(
        column_named(key).alias("key"),
        F.make_valid_utf8(column_named(text)).alias("text"),
    )
    column_types = {
        "key": input_df.schema["key"].dataType.simpleString(),
        **_PIECE_COLUMNS,
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return input_df.mapInArrow(pack_partition, schema).withColumnRenamed("key", key)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `ids` and piece `offsets`.

    The pieces are materialized first, because a retried task may pack them differently.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = materialize(pieces, "pieces").groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _place_pieces(
    batch: pa.RecordBatch,
    encoder: tokens.Encoder,
    bins: OpenBins,
    base_id: int,
    rules: PackingRules,
) -> pa.RecordBatch:
    ids, doc_offsets = tokens.EncodedTexts(batch["text"], encoder).ids()
    ids = np.insert(ids, doc_offsets[1:], rules.end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    counts = -(-doc_lengths // rules.capacity)
    doc_idx = arrays.segment_ids(counts)
    piece = arrays.concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece) * rules.capacity
    lengths = np.minimum(ends, rules.capacity)
    order = (
        np.argsort(-lengths, kind="stable")
        if rules.longest_first
        else np.arange(len(lengths))
    )
    assignments = np.array([bins.place(length) for length in lengths[order].tolist()])
    bin_ids, offsets = assignments[np.argsort(order)].T
    packed = arrays.binary_array(ids, arrays.lengths_to_offsets(lengths)).cast(
        pa.binary()
    )
    columns = [
        piece.astype(np.int32),
        ends - lengths,
        lengths,
        base_id + bin_ids,
        offsets,
        packed,
    ]
    return pa.record_batch(
        [batch["key"].take(doc_idx), *columns], ["key", *_PIECE_COLUMNS]
    )

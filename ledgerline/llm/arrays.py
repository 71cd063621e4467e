"""Vectorised handling of the Arrow batches that a task receives."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of this size, which keeps a worker's memory small and in cache.
SLICE_BYTES = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start <= i < start + length`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray, dtype: type) -> np.ndarray:
    """The sums of consecutive runs along the last axis; zero for an empty run."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), dtype)
    filled = lengths > 0
    sums[..., filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], -1, dtype
    )
    return sums


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs of at most `limit` in total size. A larger item is a run of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts with about `limit` bytes."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of `data` between the offsets as binary values, without a copy."""
    in_bytes = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(in_bytes), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_translation_table(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns every separator into a space."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


class Words:
    """The words of several texts end to end, each followed by one space.

    Word `i` with its space is `data[offsets[i]:offsets[i + 1]]`, and text `t` has `counts[t]`
    words.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        raw, borders = text_bytes(texts)
        spaced = np.insert(raw, borders[1:], 32).tobytes().translate(alphabet)
        spaced = np.frombuffer(spaced, np.uint8)
        inside = spaced != 32
        after_word = np.zeros_like(inside)
        after_word[1:] = inside[:-1]
        ends = np.flatnonzero(after_word & ~inside)
        self.data = spaced[inside | after_word]
        self.offsets = lengths_to_offsets(
            ends + 1 - np.flatnonzero(inside & ~after_word)
        )
        self.counts = np.diff(np.searchsorted(ends, borders + np.arange(len(borders))))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number in the list of distinct words, and that list."""
        encoded = binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

"""Byte-level BPE encoding with per-word deduplication and caching.

A byte-level pre-token never contains whitespace after a non-whitespace character, so text can be
split wherever whitespace follows a visible character. The resulting "units" consist of whole
pre-tokens and produce the same tokens in isolation as they do in context.
"""

import json
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerline.llm import arrays

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")
# A unit ends where a space, tab or line feed follows a non-whitespace character.
UNIT_PATTERN = re.compile(r".+?(?:(?<=\S)(?=[ \t\n])|\Z)", re.DOTALL)

_MAX_FILE_BYTES = 64 << 20
_MAX_CACHED_UNITS = 600_000
_MAX_CACHED_UNIT_LENGTH = 48
_UNITS_PER_CALL = 4096
# Second-to-last bytes of the multi-byte UTF-8 whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `tokenizers` file, by default `DEFAULT_TOKENIZER_FILE` in `TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    if not _supports_unit_splitting(json.loads(definition)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


def _supports_unit_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(definition[key] for key in ("normalizer", "truncation", "padding"))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """A tokenizer with a bounded cache of encoded units."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level vocabulary entries use one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache: dict[bytes, bytes] = {}

    def encode_units(self, units: list[bytes]) -> list[bytes]:
        """Return the token ids of each unit, packed as `TOKEN_DTYPE` values."""
        cache = self._cache
        ids = list(map(cache.get, units))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _UNITS_PER_CALL):
            if len(cache) > _MAX_CACHED_UNITS:
                # Evict the newest entries, since frequent units tend to be cached early.
                for unit in list(islice(reversed(cache), _MAX_CACHED_UNITS // 4)):
                    del cache[unit]
            indices = cache_misses[start : start + _UNITS_PER_CALL]
            for index, encoded in zip(
                indices, self._encode([units[i] for i in indices])
            ):
                ids[index] = encoded
                if len(units[index]) <= _MAX_CACHED_UNIT_LENGTH:
                    cache[units[index]] = encoded
        return ids

    def _encode(self, units: list[bytes]) -> list[bytes]:
        """Batch-encode units, concatenating adjacent ones whose boundary is a valid split point."""
        runs = [[units[0]]]
        for prev_unit, unit in zip(units, units[1:]):
            if unit[0] in b" \t\n" and 32 < prev_unit[-1] < 127:
                runs[-1].append(unit)
            else:
                runs.append([unit])
        texts = [b"".join(run).decode() for run in runs]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        if len(units) == 1:
            return [ids.tobytes()]
        byte_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        boundaries = np.searchsorted(
            byte_offsets, arrays.lengths_to_offsets(list(map(len, units)))
        )
        packed_ids, boundaries = (
            ids.tobytes(),
            (boundaries * TOKEN_DTYPE.itemsize).tolist(),
        )
        return [packed_ids[start:end] for start, end in zip(boundaries, boundaries[1:])]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    return Encoder(definition)


class EncodedTexts:
    """A batch of texts split into units and encoded. Null text is treated as empty.

    Unit `u` is `data[unit_offsets[u]:unit_offsets[u + 1]]` and has `unit_tokens[u]` tokens.
    Text `t` spans units `first_units[t]` (inclusive) to `first_units[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, encoder: Encoder):
        data, text_offsets = arrays.text_bytes(texts)
        is_whitespace = (data == 32) | (data == 10) | (data == 9)
        split_points = np.flatnonzero(is_whitespace[1:] & (data[:-1] > 32)) + 1
        after_multibyte = split_points[data[split_points - 1] >= 0x80]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = True
        is_boundary[
            after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
        ] = False
        is_boundary[text_offsets] = True
        self.data = data
        self.unit_offsets = np.flatnonzero(is_boundary)
        self.first_units = np.searchsorted(self.unit_offsets, text_offsets)

        units = arrays.binary_array(data, self.unit_offsets).dictionary_encode()
        encoded = encoder.encode_units(
            units.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_DTYPE.itemsize
        )
        dictionary_indices = units.indices.to_numpy()
        self.unit_tokens = token_counts[dictionary_indices]
        self._pool = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)
        self._pool_starts = arrays.lengths_to_offsets(token_counts)[dictionary_indices]

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        ids = self._pool[arrays.concat_ranges(self._pool_starts, self.unit_tokens)]
        return ids, arrays.lengths_to_offsets(self.unit_tokens)[self.first_units]

"""Vectorised word splitting and n-gram hashing for batches of texts inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from demandcast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    to_binary,
    whole,
)

WHITE_SPACE = b" \t\n\v\f\r"
_LOWER_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_mask(byte_values: bytes | range) -> np.ndarray:
    """Return a 256-entry lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return splitmix64(ngram_hashes * _HASH_MULTIPLIER + word_hashes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace. ``codes`` index into the vocabulary in ``spellings``."""

    codes: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split each text into words. A NULL text has no words."""
        parts = pc.ascii_split_whitespace(whole(texts).fill_null(""))
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(parts).to_numpy())
        ]
        return cls(codes[is_word], offsets, encoded.dictionary)

    @classmethod
    def alphanumeric(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split each text into runs of ASCII letters, digits and non-ASCII characters, lower-casing A to Z."""
        data, offsets = from_binary(texts)
        normalized = np.frombuffer(data.tobytes().translate(_LOWER_OR_SPACE), np.uint8)
        return cls.of(to_binary(normalized, offsets).view(pa.string()))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.spellings)[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their offsets. A shorter text yields one, if it has words."""
        counts = self.counts
        padded_offsets = lengths_to_offsets(counts + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        shingle_starts = concat_ranges(padded_offsets[:-1], n_shingles)
        ngram_hashes = padded[shingle_starts]
        for step in range(1, width):
            ngram_hashes = extend(ngram_hashes, padded[step:][shingle_starts])
        return ngram_hashes, lengths_to_offsets(n_shingles)

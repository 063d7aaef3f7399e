"""Compute each text's set of word shingles as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from shelfwork.llm.words import map_texts, split_words

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in text order, and the index of the text each belongs to."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)

    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    positions = np.arange(len(words.ids))
    padded_positions = positions + (width - 1) * words.owners
    padded = np.zeros(len(positions) + (width - 1) * (len(texts) + 1), np.uint64)
    padded[padded_positions] = word_hashes[words.ids]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]

    last_starts = np.cumsum(words.counts) - np.minimum(words.counts, width)
    is_start = positions <= last_starts[words.owners]
    return hashes[padded_positions[is_start]], words.owners[is_start]


def _build_sorted_sets(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> pa.Array:
    boundary_indices = np.arange(num_texts + 1)
    for text_values in np.split(
        values, np.searchsorted(text_indices, boundary_indices)
    ):
        text_values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_indices[1:] != text_indices[:-1])
    offsets = np.searchsorted(text_indices[is_first], boundary_indices).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[is_first])


def shingle_set(text: Column, width: int, share: float = 1.0) -> Column:
    """Return the distinct hashes of a text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle, and a null or wordless text yields none. A `share`
    below 1 samples the shingles in that fraction of the hash range, using the same range for every
    text.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, text_indices = _hash_shingles(texts, width)
        mask = hashes <= max_hash
        return _build_sorted_sets(
            hashes[mask].view(np.int64), text_indices[mask], len(texts)
        )

    return map_texts(text, shingle_batch, "array<bigint>")

"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsignals.llm.batches import lengths_to_offsets, find_run_starts, mix_hashes


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    word_counts = np.diff(
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
    )
    return words.dictionary_encode().filter(is_non_empty), word_counts


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle of all its words. A text with no words
    produces an empty set.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that a short text's shingle never includes words from the next text.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[
        np.arange(len(words)) + width * np.repeat(np.arange(len(texts)), word_counts)
    ] = word_hashes[words.indices.to_numpy()]
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles = mix_hashes(shingles + padded[offset : offset + len(shingles)])

    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(word_counts + width).tolist(), word_counts.tolist()
    ):
        sorted_hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))].view(
                np.int64
            )
        )
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets

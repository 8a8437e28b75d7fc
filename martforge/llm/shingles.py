"""Hashes of the word sequences in texts, computed for a whole Arrow array at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS_A_SHINGLE = 5


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (the finalizer of splitmix64)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """White-space separated words: where each text's begin, a code for each word, the distinct words."""
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))  # blanks at an end may come out as a word
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    bounds = split.offsets.to_numpy()
    coded = words.filter(real).dictionary_encode()
    return before[bounds - bounds[0]], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def shingle_hashes(texts: pa.Array, width: int = WORDS_A_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's shingles begin, and a hash for each run of ``width`` words, case ignored.

    A text of fewer words is one shingle; a text without words has none.
    """
    return sized_shingles(texts, width)[:2]


def sized_shingles(texts: pa.Array, width: int = WORDS_A_SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``shingle_hashes``, and the bytes in each shingle's words."""
    starts, codes, words = word_codes(pc.utf8_lower(texts))
    hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    sizes = np.diff(starts)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], counts)
    last = np.repeat(starts[1:], counts)
    padded = np.concatenate([hashed[codes] if len(codes) else np.empty(0, np.uint64), np.zeros(width, np.uint64)])
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(lengths[codes] if len(codes) else np.empty(0, np.int64))])
    rolled = np.zeros(len(at), np.uint64)
    for k in range(width):
        rolled = mix(rolled + np.where(at + k < last, padded[at + k], np.uint64(0)))
    return ends, rolled, before[np.minimum(at + width, last)] - before[at]

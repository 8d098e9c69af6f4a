"""Vectorised word tokenisation, with array helpers for processing the result."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Matches a character from a script written without spaces (captured), or a non-ASCII separator.
_NON_ASCII_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)
_ASCII_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits else 0x20
    for byte in range(256)
)


@dataclass(frozen=True)
class WordBatch:
    """Flattened words from a batch of texts. `codes` index into `vocabulary`; `owners` index into the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase runs of letters, digits and marks. Scripts without spaces are split per character."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PATTERN, r" \1 "
    )
    _, offsets, content = normalised.buffers()
    content = pa.py_buffer(content.to_pybytes().translate(_ASCII_TO_SPACES))
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            normalised.type, len(normalised), [None, offsets, content]
        )
    )
    words = word_lists.flatten()
    # Leading or trailing whitespace produces empty tokens.
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    lengths = np.bincount(text_indices, minlength=len(texts))
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], text_indices, lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixer whose output bits appear independent."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices whose sizes sum to `target_size`, to within one item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )

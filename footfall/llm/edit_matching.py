"""Approximate passage matching that tolerates a few word insertions, deletions or substitutions.

A passage that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match contains at
least one segment exactly. Only windows around exact segment hits are verified, using the bit-parallel algorithm
of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).

Thousands of questions may share a prefix, and a text containing it hits them all, so hits are prefiltered. Each
passage word missing near a hit costs one edit, a lower bound that word bitsets compute for many hits at once.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.words import (
    GOLDEN_GAMMA,
    chunk_by_size,
    lengths_to_offsets,
    positions_within_runs,
    split_words,
)

# Longer segments are looked up by a prefix of this many words, which can add hits but never miss one.
_LOOKUP_WORDS = 5

# Size of a word bitset. There is one per passage and one per `_BLOCK_WORDS` words of text.
WORD_SET_BYTES = 64
_BLOCK_WORDS = 16
_HIT_BATCH_SIZE = 2**15


class Match(NamedTuple):
    """The closest match of a passage in a text. `end` is the exclusive end offset in the text, in words."""

    text: int
    passage: int
    distance: int
    end: int


class PieceIndex:
    """Index of hashed passage words, with segments sorted by hash. Passages under `min_words` have no segments."""

    def __init__(self, passages: pa.Array, error_rate: float, min_words: int):
        words = split_words(passages)
        self.words = words.hashes()
        self.lengths = words.lengths
        self.bounds = lengths_to_offsets(words.lengths)
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)

        segment_counts = np.where(self.lengths >= min_words, self.budgets + 1, 0)
        passage_ids = np.repeat(np.arange(len(passages)), segment_counts)
        starts, ends = (
            (positions_within_runs(segment_counts) + offset)
            * self.lengths[passage_ids]
            // segment_counts[passage_ids]
            for offset in (0, 1)
        )
        ngram_sizes = np.minimum(ends - starts, _LOOKUP_WORDS)
        self.sizes = set(ngram_sizes.tolist())
        keys = np.zeros(len(passage_ids), np.uint64)
        for size, ngram_hashes in self._run_hashes(self.words):
            keys[ngram_sizes == size] = ngram_hashes[
                (self.bounds[passage_ids] + starts)[ngram_sizes == size]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = passage_ids[order]
        self.starts = starts[order]

        # A presence table indexed by the top hash bits rules out nearly all positions without a binary search.
        prefix_bits = len(keys).bit_length() + 6
        self.shift = np.uint64(64 - prefix_bits)
        self.present = np.zeros(2**prefix_bits, bool)
        self.present[keys >> self.shift] = True

        # Maximum distance a match can extend from a hit, across all passages with that key.
        _, first_indices, key_counts = np.unique(
            self.keys, return_index=True, return_counts=True
        )
        self.reach = np.repeat(
            np.maximum.reduceat(
                (self.lengths + self.budgets)[self.owners], first_indices
            ),
            key_counts,
        )
        self.word_sets = _build_word_bitsets(self.words, words.owners, len(passages))

    def matches(self, texts: pa.Array) -> list[Match]:
        """Return the closest match per text and passage within the passage's edit limit. Ties resolve to the first."""
        words = split_words(texts)
        word_hashes = words.hashes()
        text_offsets = lengths_to_offsets(words.lengths).tolist()
        candidate_starts = defaultdict(list)
        for position, segment_id in self._hits(word_hashes):
            candidate_starts[
                int(words.owners[position]), int(self.owners[segment_id])
            ].append(position - int(self.starts[segment_id]))

        best_matches = []
        for (text_id, passage_id), starts in candidate_starts.items():
            pattern = self.words[self.bounds[passage_id] : self.bounds[passage_id + 1]]
            max_edits = int(self.budgets[passage_id])
            window_matches = []
            for low, high in _merge_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            ):
                low = max(low, text_offsets[text_id])
                high = min(high, text_offsets[text_id + 1])
                distance, end = closest_match(
                    pattern.tolist(), word_hashes[low:high].tolist()
                )
                window_matches.append(
                    Match(
                        text_id, passage_id, distance, low + end - text_offsets[text_id]
                    )
                )
            if min(window_matches).distance <= max_edits:
                best_matches.append(min(window_matches))
        return best_matches

    def _run_hashes(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed n-gram size with the hashes of the n-grams starting at every position."""
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for size in range(1, max(self.sizes, default=0) + 1):
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[size - 1 :]
            if size in self.sizes:
                yield size, ngram_hashes

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the position and segment ID of each exact hit with enough of its passage's words nearby."""
        block_bitsets = _build_word_bitsets(
            word_hashes,
            np.arange(len(word_hashes)) // _BLOCK_WORDS,
            len(word_hashes) // _BLOCK_WORDS + 2,
        )
        for _, ngram_hashes in self._run_hashes(word_hashes):
            positions = np.flatnonzero(
                self.present[(ngram_hashes >> self.shift).view(np.int64)]
            )
            left, right = (
                np.searchsorted(self.keys, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            positions, left, hit_counts = (
                column[right > left] for column in (positions, left, right - left)
            )
            missing_bits = ~_union_nearby_bitsets(
                block_bitsets, positions, self.reach[left]
            )
            for batch in chunk_by_size(hit_counts, _HIT_BATCH_SIZE):
                hit_indices = np.repeat(
                    np.arange(batch.start, batch.stop), hit_counts[batch]
                )
                segment_ids = left[hit_indices] + positions_within_runs(
                    hit_counts[batch]
                )
                passage_ids = self.owners[segment_ids]
                min_edits = np.bitwise_count(
                    self.word_sets[passage_ids] & missing_bits[hit_indices]
                ).sum(axis=1)
                is_candidate = min_edits <= self.budgets[passage_ids]
                yield from zip(
                    positions[hit_indices[is_candidate]].tolist(),
                    segment_ids[is_candidate].tolist(),
                )


def closest_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the end offset of the first such span.

    Each column of the distance matrix is encoded as two bit vectors marking its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _build_word_bitsets(
    word_hashes: np.ndarray, group_ids: np.ndarray, count: int
) -> np.ndarray:
    """Build a bitset (a row of 64-bit integers) for each of `count` groups, setting one bit per word hash."""
    bitsets = np.zeros((count, WORD_SET_BYTES // 8), np.uint64)
    columns, bit_offsets = np.divmod(
        word_hashes % np.uint64(8 * WORD_SET_BYTES), np.uint64(64)
    )
    np.bitwise_or.at(
        bitsets.reshape(-1),
        group_ids * bitsets.shape[1] + columns.view(np.int64),
        np.uint64(1) << bit_offsets,
    )
    return bitsets


def _union_nearby_bitsets(
    block_bitsets: np.ndarray, positions: np.ndarray, radius: np.ndarray
) -> np.ndarray:
    """Union the block bitsets within `radius` words of each position. The last block is a sentinel past the text."""
    low = np.maximum(positions - radius, 0) // _BLOCK_WORDS
    high = np.minimum((positions + radius) // _BLOCK_WORDS + 1, len(block_bitsets) - 1)
    return np.bitwise_or.reduceat(
        block_bitsets, np.column_stack([low, high]).reshape(-1)
    )[::2]


def _merge_windows(
    starts: Sequence[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield windows around sorted start positions, merging overlaps so repetitive text is scanned only once."""
    low, high = starts[0] - before, starts[0] + after
    for start in starts[1:]:
        if start - before > high:
            yield low, high
            low = start - before
        high = start + after
    yield low, high

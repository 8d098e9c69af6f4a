"""Single-pass matching of many wildcard patterns, using the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

Each character position of each pattern maps to one bit of a state vector, stored in as many 64-bit words as
needed. A bit is set while the input read so far matches the pattern up to that position. Each input character
shifts and masks the state, and a star adds a self-loop that keeps its bit set. There is no backtracking.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from footfall.llm.words import lengths_to_offsets

# Texts are matched in vectorised batches, sized so that their state fits in this many 64-bit words.
_STATE_WORDS = 2**16
_ONE, _TOP = np.uint64(1), np.uint64(63)


class Step(NamedTuple):
    """A character class (inclusive `ranges` minus `excluded`), matched once, or zero or more times if `repeated`."""

    ranges: Sequence[tuple[str, str]] = (("\0", chr(sys.maxunicode)),)
    excluded: Sequence[tuple[str, str]] = ()
    repeated: bool = False


def literal_steps(text: str) -> list[Step]:
    return [Step([(char, char)]) for char in text]


class Automaton:
    """A set of patterns compiled to bitmasks. Patterns match the full text and must not contain consecutive stars."""

    def __init__(self, patterns: Sequence[Sequence[Step]]):
        char_ranges = [
            span
            for pattern in patterns
            for step in pattern
            for span in (*step.ranges, *step.excluded)
        ]
        # Characters between two adjacent cut points form an equivalence class and share the same masks.
        self.cuts = np.unique(
            [
                0,
                *(ord(low) for low, _ in char_ranges),
                *(ord(high) + 1 for _, high in char_ranges),
            ]
        )
        offsets = lengths_to_offsets(
            [1 + sum(not step.repeated for step in pattern) for pattern in patterns]
        )
        num_words = offsets[-1] // 64 + 1
        self.ends = offsets[1:] - 1
        self.initial, self.accepting = _pack_bitmask(
            offsets[:-1], num_words
        ), _pack_bitmask(self.ends, num_words)
        self.advance, self.stay = np.zeros((2, len(self.cuts), num_words), np.uint64)
        for bit, pattern in zip(offsets.tolist(), patterns):
            for step in pattern:
                bit += not step.repeated
                masks = self.stay if step.repeated else self.advance
                masks[
                    self._within(step.ranges) & ~self._within(step.excluded), bit // 64
                ] |= np.uint64(1 << bit % 64)

    @property
    def size(self) -> int:
        """Size of the transition masks in bytes."""
        return self.advance.nbytes + self.stay.nbytes

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        batch_size = max(_STATE_WORDS // len(self.initial), 1)
        pattern_indices = np.full(len(texts), -1)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self.accepting
            )
            matched = np.flatnonzero(accepted.any(axis=1))
            word_index = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, word_index]
            pattern_indices[start + matched] = np.searchsorted(
                self.ends, word_index * 64 + np.bitwise_count(~bits & (bits - _ONE))
            )
        return pattern_indices

    def _final_states(self, texts: Sequence[str]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        symbols = (
            np.searchsorted(
                self.cuts,
                np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
                "right",
            )
            - 1
        )
        # Sort by descending length so that the texts still being read always form a prefix of the batch.
        order = np.argsort(-lengths)
        offsets = lengths_to_offsets(lengths)[order]
        states = np.tile(self.initial, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            state = states[:num_active]
            symbol = symbols[offsets[:num_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP
            state[:] = (shifted & self.advance[symbol]) | (state & self.stay[symbol])
        return states[np.argsort(order)]

    def _within(self, ranges: Sequence[tuple[str, str]]) -> np.ndarray:
        in_range = np.zeros(len(self.cuts), bool)
        for low, high in ranges:
            in_range |= (self.cuts >= ord(low)) & (self.cuts <= ord(high))
        return in_range


def _pack_bitmask(positions: np.ndarray, num_words: int) -> np.ndarray:
    flags = np.zeros(num_words * 64, bool)
    flags[positions] = True
    return np.packbits(flags, bitorder="little").view("<u8")

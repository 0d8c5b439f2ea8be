"""Match multiple glob patterns at once with a bit-parallel Shift-And automaton.

A pattern must match the entire string. `*` matches any sequence of characters except `/`, `**` matches any
sequence, `?` matches a single character except `/`, and a backslash escapes the next character.

Each pattern has one state bit for its start and one for each literal byte or `?`. A bit is set while the input
consumed so far matches the pattern up to that state. The bits of all patterns are packed into 64-bit words. Each
input byte advances a bit by one position if the pattern allows that byte, and also keeps the bit set if a wildcard
consumes the byte.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabulon.llm.arrays import flatten_bytes

# The two mask tables use 64 bytes per state, so this limits an automaton to 64 MB.
MAX_STATES = 1 << 20

_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\\.|.", re.DOTALL)
_BYTES = np.arange(256)
_NOTHING = _BYTES < 0
_ANYTHING = _BYTES >= 0
_NO_SLASH = _BYTES != ord("/")
_UTF8_CONTINUATION_MASK = _BYTES >> 6 == 0b10


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


def most_states(pattern: str) -> int:
    """Return an upper bound on the number of state bits a pattern requires."""
    return len(pattern.encode()) + 1


def _iter_state_transitions(pattern: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for each state's incoming transition and self-loop."""
    enter_mask, stay_mask = _NOTHING, _NOTHING
    for token in _GLOB_TOKEN_PATTERN.findall(pattern):
        if token.startswith("*"):
            stay_mask = _NO_SLASH if token == "*" else _ANYTHING
        elif token == "?":
            yield enter_mask, stay_mask
            enter_mask = _NO_SLASH & ~_UTF8_CONTINUATION_MASK
            stay_mask = _UTF8_CONTINUATION_MASK
        else:
            for byte in token[-1].encode():
                yield enter_mask, stay_mask
                enter_mask, stay_mask = _BYTES == byte, _NOTHING
    yield enter_mask, stay_mask


@dataclass(frozen=True)
class GlobAutomaton:
    """Compiled bitmasks for a list of patterns. `enter` and `stay` have one row of 64-bit words per byte value."""

    enter: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    accept: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> "GlobAutomaton":
        """Compile the patterns into a single automaton, preserving their order."""
        n_words = sum(map(most_states, patterns)) // 64 + 1
        enter, stay = np.zeros((2, 256, n_words), np.uint64)
        start, accept = np.zeros((2, n_words), np.uint64)
        last_bits, first_bit = [], 0
        for pattern in patterns:
            start[first_bit // 64] |= np.uint64(1 << first_bit % 64)
            for bit, (enter_mask, stay_mask) in enumerate(
                _iter_state_transitions(pattern), first_bit
            ):
                word_index = bit // 64
                bit_mask = np.uint64(1 << bit % 64)
                enter[enter_mask, word_index] |= bit_mask
                stay[stay_mask, word_index] |= bit_mask
            accept[word_index] |= bit_mask
            last_bits.append(bit)
            first_bit = bit + 1
        return cls(enter, stay, start, accept, np.array(last_bits, np.int64))

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string's first matching pattern, or -1. Matching is vectorized across strings."""
        data, offsets = flatten_bytes(strings)
        longest_first = np.argsort(-np.diff(offsets))
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        states = np.tile(self.start, (len(strings), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            active_states = states[:n_active]
            input_bytes = data[starts[:n_active] + position]
            shifted = active_states << np.uint64(1)
            shifted[:, 1:] |= active_states[:, :-1] >> np.uint64(63)
            states[:n_active] = (
                shifted & self.enter[input_bytes]
                | active_states & self.stay[input_bytes]
            )
        accepted = states[np.argsort(longest_first)] & self.accept
        word_indices = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(strings)), word_indices]
        lowest_bit = np.bitwise_count(~bits & bits - np.uint64(1))
        return np.where(
            bits != 0,
            np.searchsorted(self.last_bits, 64 * word_indices + lowest_bit),
            -1,
        )

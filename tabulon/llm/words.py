"""Split a block of texts into ASCII-lowercased words, operating directly on the UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tabulon.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a block. Text n has the words at `offsets[n]:offsets[n + 1]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    text_begins: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks."""
        return hash_strings(self.distinct)[self.codes]

    def at(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        return self.distinct.take(self.codes[indices])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split each text on runs of the given ASCII separator bytes."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_mask = np.frombuffer(raw.translate(is_word_byte.tobytes()), bool)
    boundary_mask = np.zeros(len(raw) + 1, bool)
    boundary_mask[1:-1] = word_mask[1:] != word_mask[:-1]
    boundary_mask[text_offsets] = True
    starts = np.flatnonzero(boundary_mask[:-1] & word_mask)
    ends = np.flatnonzero(boundary_mask[1:] & word_mask) + 1
    encoded = to_binary_array(
        raw.translate(_LOWERCASE_TABLE, separators), sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        text_offsets[:-1],
    )

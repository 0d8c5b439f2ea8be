"""Ragged and sliding-window NumPy helpers for the work inside a task."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several sequences laid end to end begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions `start` to `start + size - 1` of every range, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def merge_spans(
    begins: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the half-open spans of one owner that overlap or touch. Owners must lie one after another."""
    order = np.argsort(begins, kind="stable")
    begins = begins[order]
    reach = np.maximum.accumulate(ends[order])
    owners = owners[order]
    first = run_start_mask(owners)
    first[1:] |= begins[1:] > reach[:-1]
    return begins[first], reach[np.roll(first, -1)], owners[first]


def mix64(values: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values."""
    mixed = values + np.uint64(seed)
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _doubling_steps(width: int) -> list[int]:
    """The shifts by which windows of one value grow to `width`, each at most doubling them."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive unsigned 64-bit values."""
    for seed, step in enumerate(_doubling_steps(width), 1):
        values = mix64(values[:-step], seed << 32) + values[step:]
    return mix64(values, width)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list of values per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_lists(
    begins: np.ndarray, ends: np.ndarray, owners: np.ndarray, n_owners: int
) -> pa.Array:
    """One list of `(begin, end)` per owner, from spans in order of owner."""
    spans = pa.StructArray.from_arrays(
        [pa.array(begins, pa.int32()), pa.array(ends, pa.int32())], ["begin", "end"]
    )
    return to_list_array(spans, np.searchsorted(owners, np.arange(n_owners + 1)))

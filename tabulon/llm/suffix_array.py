"""Build the suffix array and longest common prefix (LCP) array for a block of bytes.

Uses the two-stage sort from Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

import numpy as np

from tabulon.llm.arrays import sizes_to_offsets, run_start_mask

# Suffixes are compared this many bytes at a time. The eighth byte of a sort key stores the number of valid bytes.
_STRIDE = 7
_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(_STRIDE, dtype=np.uint64)


def _compute_sort_keys(text: np.ndarray) -> np.ndarray:
    """Return an integer sort key from the first `_STRIDE` bytes of each suffix, including the empty suffix."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    prefixes = np.ndarray(n + 1, ">u8", padded, strides=(1,)).astype(np.uint64)
    return prefixes & ~np.uint64(255) | np.minimum(
        np.arange(n, -1, -1), _STRIDE
    ).astype(np.uint64)


def s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which sort before their successor as the next distinct byte is larger."""
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_type = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_s_type, np.diff(run_starts, append=len(text)))


def _sort_directly(keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by direct byte comparison, reading further bytes only for groups that are still tied."""
    suffixes = suffixes[np.argsort(keys[suffixes])]
    ranks = np.arange(len(suffixes))
    positions = suffixes
    is_first = run_start_mask(keys[suffixes])
    depth = 0
    while len(tied := np.flatnonzero(~(is_first & np.roll(is_first, -1)))):
        ranks = ranks[tied]
        positions = positions[tied] + _STRIDE
        is_first = is_first[tied]
        depth = depth + _STRIDE
        next_keys = keys[positions]
        group_ids = np.cumsum(is_first)
        out_of_order = np.zeros(group_ids[-1] + 1, bool)
        out_of_order[
            group_ids[1:][(next_keys[1:] < next_keys[:-1]) & ~is_first[1:]]
        ] = True
        unsorted = np.flatnonzero(out_of_order[group_ids])
        order = unsorted[np.lexsort((next_keys[unsorted], group_ids[unsorted]))]
        positions[unsorted], next_keys[unsorted] = positions[order], next_keys[order]
        suffixes[ranks[unsorted]] = positions[unsorted] - depth
        is_first |= run_start_mask(next_keys)
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the sorted S-type suffixes in one scan over the first-byte buckets.

    An L-type suffix (one larger than its successor) is queued in its bucket when the scan reaches that successor.
    Within a bucket, all L-type suffixes precede the S-type suffixes.
    """
    sorted_chunks = []
    queues = [[] for _ in range(256)]

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        first_bytes = text[predecessors]
        predecessors = predecessors[np.argsort(first_bytes, kind="stable")]
        counts = np.bincount(first_bytes)
        offsets = sizes_to_offsets(counts).tolist()
        for byte in np.flatnonzero(counts).tolist():
            queues[byte].append(predecessors[offsets[byte] : offsets[byte + 1]])

    scan(np.array([len(text)]))
    s_buckets = np.split(
        sorted_s_suffixes, np.searchsorted(text[sorted_s_suffixes], np.arange(1, 256))
    )
    for queue, s_bucket in zip(queues, s_buckets, strict=True):
        while queue:
            pending = np.concatenate(queue)
            queue.clear()
            scan(pending)
        if len(s_bucket):
            scan(s_bucket)
    return np.concatenate(sorted_chunks[1:])


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes of a byte array, in lexicographic order."""
    if not len(text):
        return np.empty(0, np.int64)
    is_s_type = s_type_mask(text)
    return _induced_sort(
        text,
        is_s_type,
        _sort_directly(_compute_sort_keys(text), np.flatnonzero(is_s_type)),
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length between each suffix array entry and the previous entry.

    If a pair of suffixes is another pair advanced by one byte, its LCP is that pair's minus one. Only the irreducible
    pairs are compared (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    n, keys = len(text), _compute_sort_keys(text)
    previous = np.full(n, n)
    previous[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == text[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    pos = irreducible.copy()
    prev_pos = previous[irreducible]
    matching = np.arange(len(irreducible))
    while len(matching := matching[keys[pos[matching]] == keys[prev_pos[matching]]]):
        pos[matching] += _STRIDE
        prev_pos[matching] += _STRIDE
    differing_bytes = np.searchsorted(
        _BYTE_PLACE_VALUES, (keys[pos] ^ keys[prev_pos]) >> np.uint64(8), "right"
    )
    match_ends = pos + np.minimum(
        _STRIDE - differing_bytes, n - np.maximum(pos, prev_pos)
    )
    return (np.repeat(match_ends, np.diff(irreducible, append=n)) - np.arange(n))[
        suffixes
    ]

"""Vectorized, rank-synchronous BPE merging for batches of byte strings.

The strings are concatenated into a single symbol array. Each iteration merges all occurrences of each string's
lowest-ranked pair and removes strings with no mergeable pairs from the batch. The iteration count depends on the
maximum number of distinct merges in any one string, not on the number of strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulon.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_parent_indices,
    run_start_mask,
)
from tabulon.llm.vocabulary import NO_MERGE, Vocabulary


def dictionary_encode_pieces(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into pieces and return the distinct pieces, each piece's dictionary index and per-text offsets."""
    starts = np.flatnonzero(split_mask)
    encoded = to_binary_array(data, starts).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def _init_symbols(
    strings: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial symbols (one per byte, or one per special token) and the string index of each."""
    data, offsets = flatten_bytes(strings)
    symbols = vocabulary.byte_ids[data]
    string_indices = offsets_to_parent_indices(offsets).astype(np.int32)
    special_tokens = pa.array(list(vocabulary.special_ids), strings.type)
    special_indices = pc.index_in(strings, special_tokens).fill_null(-1).to_numpy()
    is_special = special_indices >= 0
    symbols[offsets[:-1][is_special]] = np.array(
        list(vocabulary.special_ids.values()), np.int32
    )[special_indices[is_special]]
    keep_mask = run_start_mask(string_indices) | ~is_special[string_indices]
    return symbols[keep_mask], string_indices[keep_mask]


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair, starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - np.arange(len(positions))), positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def apply_bpe_merges(
    strings: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges, yielding token IDs and their string indices for the strings completed in each iteration."""
    symbols, string_indices = _init_symbols(strings, vocabulary)
    ranks = np.empty(len(symbols), np.int32)
    changed = np.ones(len(symbols), bool)
    while len(symbols):
        is_start = run_start_mask(string_indices)
        stale_positions = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_start[1:])
        ranks[stale_positions] = vocabulary.ranks(
            symbols[stale_positions], symbols[stale_positions + 1]
        )
        starts = np.flatnonzero(is_start)
        ranks[starts - 1] = NO_MERGE
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
        )
        is_active = min_ranks != NO_MERGE
        yield symbols[~is_active], string_indices[~is_active]

        merge_positions = _select_non_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[merge_positions] = vocabulary.merged_ids[ranks[merge_positions]]
        changed = np.zeros(len(symbols), bool)
        changed[merge_positions], is_active[merge_positions + 1] = True, False
        remaining = np.flatnonzero(is_active)
        symbols = symbols[remaining]
        string_indices = string_indices[remaining]
        ranks = ranks[remaining]
        changed = changed[remaining]

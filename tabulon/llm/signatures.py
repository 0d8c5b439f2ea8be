"""Shingling and prefix-filter signatures for exact set similarity joins.

A token is the 64-bit hash of one shingle. Tokens are globally ordered, rarest first, and split into three
frequency classes. A set is indexed by a prefix in that order: rare tokens individually, frequent tokens in pairs
and the most frequent in triples, since combinations are far more selective than their individual tokens
(Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Why there are no false negatives: combinations are formed within hash groups of a class, and m tokens of a group
combined k at a time have *coverage* m - k + 1. They yield at least that many signatures, and removing a token
reduces coverage by at most one. A prefix is extended until its coverage is `1 + spare` above the number of tokens
that a similar set may lack. Given two similar sets, take the one whose prefix ends first: each of its prefix tokens
that occurs in the other set is also in the other's prefix, so the two share at least `1 + spare` signatures.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from tabulon.llm.arrays import run_start_mask, mix64

# Tier t holds sets with sizes in [2**t, 2**(t + 1)). A signature's low bits encode its tier.
N_TIERS = 32


def reduce_shingles(
    values: np.ndarray,
    offsets: np.ndarray,
    width: int,
    reducer: Callable[[np.ndarray, int], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield each text's word values reduced per shingle. A text with fewer than `width` words forms one shingle."""
    reduced = reducer(values, width)
    for begin, end in pairwise(offsets.tolist()):
        if end - begin >= width:
            yield reduced[begin : end - width + 1]
        else:
            yield reducer(values[begin:end], max(1, end - begin))


@dataclass(frozen=True)
class SignatureScheme:
    """Signature scheme for a Jaccard `threshold`. Tokens with counts above `class_limits` form pairs or triples."""

    threshold: Fraction
    class_limits: tuple[int, int]

    def n_groups(self, tier: int) -> int:
        """Return the number of hash groups per class, scaled with set size to keep combinations per token constant."""
        return self._least_overlap(1 << tier) // 4

    def spare(self, tier: int) -> int:
        """Return the extra prefix coverage: two similar sets still match if each drops this many signatures."""
        min_size = 1 << tier
        min_overlap = self._least_overlap(min_size)
        # The combined coverage of a pair group and a triple group is three less than their token count.
        return min(
            3 * (min_size - min_overlap) // 4 + 2,
            min_overlap - 3 * self.n_groups(tier) - 1,
        )

    def signatures(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute a set's signatures from its tokens, sorted ascending, and their frequencies.

        Two sets are matched in the smaller set's tier, so a set is also indexed in the tiers of smaller candidates.
        """
        size = len(tokens)
        if not size:
            return np.empty(0, np.int64)
        tiers = range(self._least_overlap(size).bit_length() - 1, size.bit_length())
        tier_signatures = [
            mix64(self._prefix_combinations(tokens, counts, tier), tier)
            * np.uint64(N_TIERS)
            + np.uint64(tier)
            for tier in tiers
        ]
        return np.concatenate(tier_signatures).view(np.int64)

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _prefix_combinations(
        self, tokens: np.ndarray, counts: np.ndarray, tier: int
    ) -> np.ndarray:
        n_groups = self.n_groups(tier)
        remaining_coverage = (
            len(tokens) - self._least_overlap(len(tokens)) + 1 + self.spare(tier)
        )
        rare_indices = np.flatnonzero(
            counts <= (self.class_limits[0] if n_groups else math.inf)
        )
        hashes = [
            tokens[
                rare_indices[
                    np.argsort(counts[rare_indices], kind="stable")[:remaining_coverage]
                ]
            ]
        ]
        remaining_coverage -= len(hashes[0])
        groups = self._frequent_groups(tokens, counts, n_groups)
        while remaining_coverage:
            arity, group = next(groups)
            group = group[: remaining_coverage + arity - 1]
            hashes.append(
                np.array(list(combinations(group.tolist(), arity)), np.uint64).sum(
                    axis=1
                )
            )
            remaining_coverage -= len(group) - arity + 1
        return np.concatenate(hashes)

    def _frequent_groups(
        self, tokens: np.ndarray, counts: np.ndarray, n_groups: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(arity, tokens)` in prefix order for each hash group large enough to form a combination."""
        arities = 1 + np.searchsorted(self.class_limits, counts)
        for arity in (2, 3):
            class_tokens = tokens[arities == arity]
            group_ids = (class_tokens >> np.uint64(32)) * np.uint64(
                n_groups
            ) >> np.uint64(32)
            for begin, end in pairwise(
                [*np.flatnonzero(run_start_mask(group_ids)).tolist(), len(class_tokens)]
            ):
                if end - begin >= arity:
                    yield arity, class_tokens[begin:end]

"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def _lower(text):
    return (text or "").encode().lower().decode()


def find_flagged_spans(flags):
    spans, start = [], 0
    for flag, run in groupby(flags):
        size = len(list(run))
        spans += [(start, start + size)] * flag
        start += size
    return spans


def repeated_substrings(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = [True] * length
        yield find_flagged_spans(mask), bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    )


def find_jaccard_pairs(rows, width, threshold):
    min_similarity = Fraction(str(threshold))
    shingle_sets = sorted(
        (
            (doc_id, shingles(text, width))
            for doc_id, text in rows
            if doc_id is not None
        ),
        key=lambda s: s[0],
    )
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if not x.isdisjoint(y) and len(x & y) >= min_similarity * len(x | y)
    }


def connected_components(edges):
    """Map each node in the edge list to the smallest node ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def measure_contamination(texts, items, width=13):
    """Yield the word count, matched word count and matched benchmark item IDs for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            ngram_index[words[start : start + width]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        yield len(words), len(matched_positions), sorted(matched_ids - {None})


def without_repeated_lines(rows, min_lines, min_bytes, max_run_length=12):
    """Return each document's text after line deduplication, checking every run of up to `max_run_length` lines."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        nonblank_indices, removed = [
            n for n, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")
        ], set()
        for first in range(len(nonblank_indices)):
            for last in range(
                first, min(first + max_run_length, len(nonblank_indices))
            ):
                run = tuple(lines[n] for n in nonblank_indices[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                ):
                    removed.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        deduplicated[doc_id, text] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return deduplicated


def base_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )

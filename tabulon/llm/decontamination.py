"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased, so matching ignores
ASCII case and punctuation. A window is `width` consecutive words of a benchmark item; a shorter item with at least
one word forms a single window. Window hashes are broadcast, documents are scanned within their partitions, and
each hash match is verified against the actual words. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tabulon.llm.arrays import (
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    to_span_lists,
    window_hashes,
)
from tabulon.llm.columns import pack_passthrough_columns, columns_except, text_bytes
from tabulon.llm.spans import SPANS_SCHEMA, cut_out, flatten_spans
from tabulon.llm.tasks import map_blocks, share
from tabulon.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from tabulon.sources.scratch import LoopState


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A document is contaminated if it matches at least one benchmark window of `width` words and the matches cover
    at least `min_percent` percent of its words.

    Each broadcast covers at most `max_broadcast_bytes` of benchmark text, or a single item. A larger benchmark
    requires multiple scans but produces the same result.
    """

    width: int = 13
    min_percent: int = 5
    max_broadcast_bytes: int = 8 << 20


DEFAULT_CONTAMINATION_RULE = ContaminationRule()


class WindowSet:
    """Distinct benchmark windows of a single width, sorted by hash and mapped to the items that contain them."""

    def __init__(
        self,
        words: Words,
        word_hashes: np.ndarray,
        width: int,
        item_indices: np.ndarray,
    ) -> None:
        counts = np.diff(words.offsets)[item_indices] - width + 1
        positions = concat_ranges(words.offsets[item_indices], counts)
        window_items = np.repeat(item_indices, counts)
        hashes = window_hashes(word_hashes, width)[positions]
        order = np.argsort(hashes, kind="stable")
        positions, is_new = positions[order], np.arange(len(positions)) == 0
        for offset in range(width):
            is_new[1:] |= np.diff(words.codes[positions + offset]) != 0
        self.width = width
        self.hashes = hashes[order][is_new]
        self.places = positions[is_new]
        self.items = window_items[order]
        self.item_offsets = np.append(np.flatnonzero(is_new), len(positions))
        # This sparse table is a prefilter that rejects most document windows with a single lookup.
        self.occupied = np.zeros(16 << len(self.hashes).bit_length(), bool)
        self.occupied[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)

    def find(
        self, benchmark: Words, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start position, text index and window index of each verified match in `words`."""
        hashes = window_hashes(word_hashes, self.width)
        positions = np.flatnonzero(self.occupied[self._slots(hashes)])
        left, right = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        positions, windows = np.repeat(positions, right - left), concat_ranges(
            left, right - left
        )
        texts = np.searchsorted(words.offsets, positions, "right") - 1
        is_match = positions + self.width <= words.offsets[texts + 1]
        for offset in range(self.width):
            is_match &= np.asarray(
                pc.equal(
                    words.at(positions + offset),
                    benchmark.at(self.places[windows] + offset),
                )
            )
        return positions[is_match], texts[is_match], windows[is_match]

    def items_of(self, texts: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return (text index, item index) pairs for the benchmark items that contain each matched window."""
        texts, windows = np.unique(np.column_stack((texts, windows)), axis=0).T
        counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        return np.column_stack(
            (
                np.repeat(texts, counts),
                self.items[concat_ranges(self.item_offsets[windows], counts)],
            )
        )


class BenchmarkIndex:
    """Index of the windows in a table of `(data, item_id)` benchmark items."""

    def __init__(self, items: pa.Table, width: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.words = split_words(items["data"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        widths = np.minimum(np.diff(self.words.offsets), width)
        hashes = self.words.hashes()
        self.window_sets = [
            WindowSet(self.words, hashes, n, np.flatnonzero(widths == n))
            for n in np.unique(widths).tolist()
            if n
        ]

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> list:
        """Return each text's word count, matched word count, matched byte spans and matched item IDs.

        The matched word counts and spans include `previous_spans`.
        """
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        hashes = words.hashes()
        spans = [flatten_spans(previous_spans, words.text_begins)]
        matches = [np.empty((0, 2), int)]
        for window_set in self.window_sets:
            positions, text_indices, windows = window_set.find(
                self.words, words, hashes
            )
            spans.append(
                (
                    words.begins[positions],
                    words.ends[positions + window_set.width - 1],
                    text_indices,
                )
            )
            matches.append(window_set.items_of(text_indices, windows))
        starts, ends, text_indices = merge_spans(
            *map(np.concatenate, zip(*spans, strict=True))
        )
        words_per_span = np.searchsorted(words.begins, ends) - np.searchsorted(
            words.begins, starts
        )
        matched_texts, matched_items = np.unique(np.concatenate(matches), axis=0).T
        return [
            np.diff(words.offsets),
            np.bincount(text_indices, words_per_span, len(texts)).astype(np.int64),
            to_span_lists(
                starts - words.text_begins[text_indices],
                ends - words.text_begins[text_indices],
                text_indices,
                len(texts),
            ),
            to_list_array(
                self.item_ids.take(matched_items),
                sizes_to_offsets(np.bincount(matched_texts, minlength=len(texts))),
            ),
        ]


def _partition_by_size(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition distinct items until each partition fits in `max_bytes` or holds a single item."""
    n_items, n_bytes = items.agg(count("*"), F.sum(length("data") + 1)).first()
    if n_items <= 1 or n_bytes <= max_bytes:
        if n_items or not depth:
            yield items
        return
    n_partitions = min(n_items, math.ceil(1.25 * n_bytes / max_bytes))
    partition_key = pmod(
        xxhash64(lit(depth), isnull("item_id"), "item_id", "data"), lit(n_partitions)
    )
    for partition_id in range(n_partitions):
        yield from _partition_by_size(
            items.filter(partition_key == partition_id), max_bytes, depth + 1
        )


def _scan(rows: DataFrame, items: DataFrame, width: int) -> DataFrame:
    get_index = share(rows.sparkSession, BenchmarkIndex(items.toArrow(), width))
    result_schema = f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, found {rows.schema['item_ids'].dataType.simpleString()}"
    scanned = map_blocks(
        rows,
        lambda *block: get_index().scan(*block),
        [text_bytes(), col("hit_spans")],
        result_schema,
    )
    merged_item_ids = sort_array(array_compact(array_union("item_ids", "found")))
    return scanned.withColumn("item_ids", merged_item_ids).drop("found")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_CONTAMINATION_RULE,
) -> DataFrame:
    """Annotate each document with its window matches against `benchmark` (`item_id`, `text`).

    Adds `n_words`, `n_hit`, `hit_spans` (half-open byte ranges), `item_ids` (matched items in ascending order) and
    `contaminated`. Rows are evaluated independently, regardless of `doc_id`. Null text in either input has no
    words. Duplicate item IDs are listed once; items with a null ID still match but are omitted from `item_ids`.
    """
    if rule.width < 1:
        raise ValueError("width must be positive")
    items = benchmark.select(text_bytes().alias("data"), "item_id").distinct()
    result_columns = ("n_words", "n_hit", "hit_spans", "item_ids")
    rows = docs.select(
        pack_passthrough_columns(docs, "text", "contaminated", *result_columns),
        col("text").cast("string"),
        array().cast(SPANS_SCHEMA).alias("hit_spans"),
        array()
        .cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")
        .alias("item_ids"),
    )
    scan_state = LoopState()
    for scan_index, partition in enumerate(
        _partition_by_size(items, rule.max_broadcast_bytes)
    ):
        rows = _scan(
            scan_state.save(rows)[0] if scan_index else rows, partition, rule.width
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.min_percent * col("n_words")
    )
    return rows.select(
        "row.*", "text", *result_columns, is_contaminated.alias("contaminated")
    )


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    return find_contamination(
        docs.select(pack_passthrough_columns(docs, "text"), "text"), benchmark, rule
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_CONTAMINATION_RULE,
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    clean_docs = _flag_contamination(docs, benchmark, rule).filter(~col("contaminated"))
    return clean_docs.select("row.*", "text").select(*columns_except(docs))


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_CONTAMINATION_RULE,
) -> DataFrame:
    """Remove each matched window from `text`, from its first word through its last.

    All rows are retained, and null text remains null.
    """
    flagged_docs = _flag_contamination(docs, benchmark, rule).select(
        "row", "text", "hit_spans", isnotnull("text").alias("has_text")
    )
    input_columns = [text_bytes(), col("hit_spans")]
    result_schema = f"hit_spans {SPANS_SCHEMA}, text binary"
    clean_docs = map_blocks(flagged_docs, cut_out, input_columns, result_schema)
    clean_text = when(col("has_text"), col("text").cast("string"))
    return clean_docs.select("row.*", clean_text.alias("text")).select(
        *columns_except(docs)
    )

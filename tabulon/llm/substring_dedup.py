"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

A corpus-wide suffix array does not fit in one task, so the corpus is partitioned into blocks such that equal
strings are always in the same block:

1. Each window of `min_bytes` gets an anchor (a minimizer): the minimum hash of its shorter substrings. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a piece.
2. A piece with a unique anchor cannot contain a duplicate. The rest are hash-partitioned into blocks by anchor;
   identical pieces are deduplicated first and carry an occurrence count.
3. Each block builds a suffix array and a longest common prefix (LCP) array. A run of entries with a common prefix
   of at least `min_bytes` lists all occurrences of one window.

An anchor shared by very many distinct pieces, such as one inside a common line, would skew its block. These
pieces are reprocessed with the whole window as the anchor, which distributes them evenly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tabulon.llm.arrays import (
    flatten_bytes,
    merge_spans,
    offsets_to_parent_indices,
    run_start_mask,
    window_hashes,
    window_minima,
)
from tabulon.llm.columns import pack_passthrough_columns, text_bytes
from tabulon.llm.spans import SPANS_SCHEMA, cut_out
from tabulon.llm.staging import staged
from tabulon.llm.suffix_array import build_lcp_array, build_suffix_array
from tabulon.llm.tasks import blocks, map_blocks
from tabulon.operators.rows import union_all
from tabulon.operators.skew import find_hot_keys, skew_join
from tabulon.sources.scratch import materialize, materialize_with_metrics

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_PIECES_PER_BATCH = 4096
_WINDOWS_PER_JOINED_PIECE = 1024
# Number of id bytes appended to each piece as a separator, so comparisons do not continue into the next piece.
_TAG_BYTES = 4


def _digest(value: Column) -> Column:
    return unhex(substring(sha2(value, 256), 1, 32))


def _find_anchor_runs(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows sharing an anchor. Ties use the leftmost minimum."""
    starts, anchors = [], []
    for begin in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = window_hashes(
            data[begin : begin + _CHUNK_SIZE + length - 1].astype(np.uint64),
            anchor_length,
        )
        hashes_with_position = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = window_minima(hashes_with_position, length - anchor_length + 1)
        run_starts = np.flatnonzero(run_start_mask(minima))
        starts.append(begin + run_starts)
        anchors.append(hashes[minima[run_starts] & _POSITION_MASK])
    return np.concatenate(starts), np.concatenate(anchors).view(np.int64)


def _find_unmerged_pieces(
    begins: np.ndarray, text_indices: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the indices of pieces that are not merged into their predecessor.

    Periodic text such as `-----` produces one piece per period, all with the same anchor. These are merged into
    longer pieces, but the first two stay separate so that the anchor still counts as shared.
    """
    is_first = run_start_mask(text_indices) | run_start_mask(anchors)
    return np.flatnonzero(
        is_first
        | np.roll(is_first, 1)
        | run_start_mask(begins // _WINDOWS_PER_JOINED_PIECE)
    )


def _pieces(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the offset, size and anchor of each text's pieces. Every window belongs to exactly one piece."""

    def find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = flatten_bytes(block["data"])
            starts, anchors = _find_anchor_runs(data, length, anchor_length)
            splits = np.unique(
                np.concatenate((starts, offsets[:-1], offsets[1:] - length + 1))
            )
            text_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
            in_bounds = splits[:-1] + length <= offsets[text_indices + 1]
            begins = splits[:-1][in_bounds]
            n_windows = np.diff(splits)[in_bounds]
            text_indices = text_indices[in_bounds]
            anchors = anchors[np.searchsorted(starts, begins, "right") - 1]
            begins = begins - offsets[text_indices]
            unmerged = _find_unmerged_pieces(begins, text_indices, anchors)
            yield pa.record_batch(
                {
                    "text_id": block["text_id"].take(text_indices[unmerged]),
                    "start": begins[unmerged].astype(np.int32),
                    "size": (np.add.reduceat(n_windows, unmerged) + length - 1).astype(
                        np.int32
                    ),
                    "anchor": anchors[unmerged],
                }
            )

    eligible_texts = texts.filter(F.length("data") >= length).select("data", "text_id")
    return eligible_texts.mapInArrow(
        find_pieces, "text_id binary, start int, size int, anchor long"
    )


def _slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        pieces = batch["pieces"].flatten()
        all_text_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
        for batch_start in range(0, len(pieces), _PIECES_PER_BATCH):
            start, size, anchor = pieces[
                batch_start : batch_start + _PIECES_PER_BATCH
            ].flatten()
            text_indices = all_text_indices[
                batch_start : batch_start + _PIECES_PER_BATCH
            ]
            ranges = zip(
                (offsets[text_indices] + start.to_numpy()).tolist(),
                size.to_numpy().tolist(),
                strict=True,
            )
            piece_bytes = pa.array(
                [data[begin : begin + n].tobytes() for begin, n in ranges], pa.binary()
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(text_indices),
                    "start": start,
                    "anchor": anchor,
                    "data": piece_bytes,
                }
            )


@staged
def _candidate_pieces(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the pieces that share an anchor with another piece, with their bytes and a content hash `piece_id`."""
    pieces = materialize(_pieces(texts, length, anchor_length))
    shared_anchors = materialize(
        pieces.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates = skew_join(pieces, shared_anchors, "anchor", "left_semi")
    per_text = candidates.groupBy("text_id").agg(
        collect_set(struct("start", "size", "anchor")).alias("pieces")
    )
    sliced = texts.join(per_text, "text_id").mapInArrow(
        _slice_pieces, "text_id binary, start int, anchor long, data binary"
    )
    return sliced.withColumn("piece_id", _digest(col("data")))


def _search_blocks(pieces: DataFrame, length: int, n_blocks: int) -> DataFrame:
    """Return the spans covered by repeated windows within each distinct piece."""

    def search_block(block: pa.Table) -> pa.Table:
        tagged = pc.binary_join_element_wise(
            block["data"], pc.binary_slice(block["piece_id"], 0, _TAG_BYTES), b""
        )
        data, offsets = flatten_bytes(tagged.combine_chunks())
        piece_indices = offsets_to_parent_indices(offsets)
        suffixes = build_suffix_array(data)
        # A suffix counts as an occurrence only if its first window ends within its own piece.
        in_bounds = (
            np.arange(len(data)) + length <= offsets[piece_indices + 1] - _TAG_BYTES
        )
        copies = (block["copies"].to_numpy()[piece_indices] * in_bounds)[suffixes]
        window_ids = np.cumsum(build_lcp_array(data, suffixes) < length)
        repeat_starts = np.sort(
            suffixes[(copies > 0) & (np.bincount(window_ids, copies)[window_ids] > 1)]
        )
        begins, ends, span_pieces = merge_spans(
            repeat_starts, repeat_starts + length, piece_indices[repeat_starts]
        )
        return pa.table(
            {
                "piece_id": block["piece_id"].take(span_pieces),
                "begin": (begins - offsets[span_pieces]).astype(np.int32),
                "end": (ends - offsets[span_pieces]).astype(np.int32),
            }
        )

    bucketed = pieces.withColumn("block", pmod(xxhash64("anchor"), lit(n_blocks)))
    return bucketed.groupBy("block").applyInArrow(
        search_block, "piece_id binary, begin int, end int"
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, block_bytes: int
) -> DataFrame:
    """Return `(text_id, begin, end)` spans that cover exactly the repeated windows in `(text_id, data)` rows."""
    occurrences = _candidate_pieces(texts, length, anchor_length)
    pieces, metrics = materialize_with_metrics(
        occurrences.groupBy("anchor", "piece_id", "data")
        .agg(count("*").alias("copies"))
        .withColumn("size", F.length("data")),
        size=F.sum("size"),
    )
    skewed_spans = []
    if anchor_length < length:
        anchor_sizes = pieces.groupBy("anchor").agg(F.sum("size").alias("size"))
        skewed_anchors = materialize(
            anchor_sizes.filter(col("size") > 4 * block_bytes).select("anchor")
        )
        if not skewed_anchors.isEmpty():
            hot_keys = find_hot_keys(pieces, "anchor")
            skewed_pieces = materialize(
                skew_join(pieces, skewed_anchors, "anchor", "left_semi", hot_keys)
            )
            pieces = skew_join(pieces, skewed_anchors, "anchor", "left_anti", hot_keys)
            inner_spans = _find_repeated_spans(
                skewed_pieces.selectExpr("piece_id AS text_id", "data"),
                length,
                length,
                block_bytes,
            )
            whole_piece_spans = skewed_pieces.filter(col("copies") > 1).select(
                "piece_id", lit(0), "size"
            )
            skewed_spans = [
                spans.toDF("piece_id", "begin", "end")
                for spans in (inner_spans, whole_piece_spans)
            ]
    n_blocks = (metrics["size"] or 0) // block_bytes + 1
    piece_spans = materialize(
        union_all(_search_blocks(pieces, length, n_blocks), *skewed_spans)
    )
    joined = skew_join(
        occurrences.select("text_id", "start", "piece_id"), piece_spans, "piece_id"
    )
    return joined.select(
        "text_id",
        *((col("start") + col(name)).alias(name) for name in ("begin", "end")),
    )


@staged
def _spans_per_text(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    spans = _find_repeated_spans(texts, length, max(1, length // 4), block_bytes)
    return spans.groupBy("text_id").agg(
        collect_set(struct("begin", "end")).alias("spans")
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. `block_bytes` is the mean size of one suffix array and does not affect the result.

    Adds `n_bytes` (original size), `n_removed`, `removed` (merged, half-open byte ranges) and `kept_bytes`.
    `text` is replaced by the remaining text, with U+FFFD for any partially removed character.
    Nothing is removed from texts that are null or shorter than `min_bytes`. Each row is a separate document
    regardless of its `doc_id`, even if null, so duplicate rows count as copies of each other.
    """
    if not 1 <= min_bytes <= _CHUNK_SIZE:
        raise ValueError(f"min_bytes must be between 1 and {_CHUNK_SIZE}")
    keyed_docs = docs.select(
        pack_passthrough_columns(
            docs, "text", "n_bytes", "n_removed", "removed", "kept_bytes"
        ),
        _digest(concat_ws(":", col("doc_id").cast("string"), xxhash64("text"))).alias(
            "text_id"
        ),
        text_bytes().alias("data"),
    )
    spans = _spans_per_text(keyed_docs.drop("row"), min_bytes, block_bytes)
    docs_with_spans = keyed_docs.join(spans, "text_id", "left").withColumn(
        "n_bytes", F.length("data").cast("long")
    )
    inputs = [col("data"), col("spans")]
    result_ddl = f"removed {SPANS_SCHEMA}, kept_bytes binary"
    return map_blocks(
        docs_with_spans, cut_out, inputs, result_ddl, drop=["text_id", "data", "spans"]
    ).select(
        "row.*",
        make_valid_utf8(col("kept_bytes").cast("string")).alias("text"),
        "n_bytes",
        (col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        "removed",
        "kept_bytes",
    )
